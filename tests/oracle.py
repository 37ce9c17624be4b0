"""Run a query's reference SQL in DuckDB over the raw Parquet feeds."""

from __future__ import annotations

import os

import duckdb

from gridmart.reference_sql import reference_sql
from gridmart.schemas import RAW_TABLES


def duckdb_rows(data_dir: str, name: str):
    con = duckdb.connect()
    for table in RAW_TABLES:
        path = os.path.join(data_dir, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
