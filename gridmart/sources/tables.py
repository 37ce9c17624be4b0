"""Raw feed access with declared schemas.

Raw feeds are Parquet datasets named after the feed (``<dir>/<feed>.parquet``).
Columns bind by name after trimming and lower-casing the stored names, so
header case, padding and column order do not matter; each column is then
cast to its declared type. A feed missing a declared column fails loudly
instead of silently yielding NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridmart.schemas import RAW_TABLES


def standardize_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names (not values), so headers bind by name."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def bind_to_schema(df: DataFrame, schema: StructType, what: str = "input") -> DataFrame:
    """Select the declared columns by (standardised) name and cast them to their types."""
    df = standardize_columns(df)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks declared columns: {missing}")
    return df.select([
        (F.col(f.name) if df.schema[f.name].dataType == f.dataType
         else F.col(f.name).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def read_raw(spark: SparkSession, data_dir: str, feed: str, bind_headers: bool = False) -> DataFrame:
    """One raw feed as delivered (source column names, text fields unparsed).

    By default the declared schema is handed to the Parquet reader, which
    matches stored columns by name (ignoring case) without opening file
    footers. With ``bind_headers`` the stored names are read first and bound
    after trimming and lower-casing, for feeds whose headers may be padded.
    """
    path = f"{data_dir.rstrip('/')}/{feed}.parquet"
    if bind_headers:
        return bind_to_schema(spark.read.parquet(path), RAW_TABLES[feed], feed)
    return spark.read.schema(RAW_TABLES[feed]).parquet(path)


def conform(raw: DataFrame) -> DataFrame:
    """Rename the source system's ``company`` column to ``company_name``.

    Values are left exactly as delivered.
    """
    return raw.withColumnRenamed("company", "company_name") if "company" in raw.columns else raw


@dataclass(frozen=True)
class RawFeeds:
    """The seven raw feeds of one load, each a lazy DataFrame with source names."""

    feeder_master: DataFrame
    customer_master: DataFrame
    scada_events: DataFrame
    oms_reports: DataFrame
    energy_balance: DataFrame
    billing_collection: DataFrame
    meter_quality: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, bind_headers: bool = False) -> "RawFeeds":
        return cls(**{name: read_raw(spark, data_dir, name, bind_headers) for name in RAW_TABLES})

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLES}
