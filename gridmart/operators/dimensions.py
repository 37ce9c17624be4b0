"""Feeder and company dimensions, and the customer base behind reliability indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmart.functions import sum_or_zero
from gridmart.schemas import DIM_FEEDER
from gridmart.sources.tables import conform


def dim_feeder(feeder_master: DataFrame) -> DataFrame:
    """The feeder dimension: one row per distinct feeder master row.

    Exact repeats collapse, so a repeated master row never counts twice in
    any query that matches to feeders. Values are kept as delivered.
    """
    return conform(feeder_master).select(*DIM_FEEDER.fieldNames()).distinct()


LOOKUP_COLUMNS = ("feeder_id", "company_name", "region_type", "connected_customers")


def feeder_lookup(feeder_master: DataFrame) -> DataFrame:
    """The feeder dimension narrowed to the columns that joins and the customer base use.

    Repeated master rows of one feeder are exact copies, so de-duplicating
    the narrow projection gives the same rows as projecting the full
    dimension, while the scan reads four columns instead of nine.
    """
    return conform(feeder_master).select(*LOOKUP_COLUMNS).distinct()


def dim_company(feeder_master: DataFrame) -> DataFrame:
    """Company dimension: distinct (company_name, region_type), numbered from 1 by name.

    Numbering uses an unpartitioned window, which is safe because the input
    has already been reduced to one row per company and region.
    """
    pairs = conform(feeder_master).select("company_name", "region_type").distinct()
    order = Window.orderBy(F.col("company_name").asc_nulls_first(),
                           F.col("region_type").asc_nulls_first())
    return pairs.select(
        F.row_number().over(order).cast("bigint").alias("company_id"),
        "company_name",
        "region_type",
    )


def customer_base(feeders: DataFrame) -> DataFrame:
    """Connected customers and feeder count per company and region type.

    ``feeders`` is the feeder dimension. Negative counts are kept; a group
    whose counts are all NULL has 0 customers.
    """
    return (
        feeders.where(F.col("company_name").isNotNull() & F.col("region_type").isNotNull())
        .groupBy("company_name", "region_type")
        .agg(
            sum_or_zero("connected_customers").cast("bigint").alias("total_customers"),
            F.count(F.lit(1)).alias("feeder_count"),
        )
    )
