"""Reading raw feeds and writing mart tables: Parquet, CSV, JSON and versioned folders."""
