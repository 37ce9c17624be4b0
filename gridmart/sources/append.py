"""Appending batches to a declared raw table.

A batch binds to the table's columns by name, in any order. It is rejected
whole, leaving the table unchanged, when a column is missing or unknown or
when a value does not fit its column's type; otherwise it is appended in one
Spark write, whose job commit makes all of its files visible together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FRACTIONAL = (FloatType, DoubleType, DecimalType)


class BatchRejected(ValueError):
    """A batch does not fit the declared table and was not appended."""


def create_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty table with the declared schema at ``path``, which must not exist yet."""
    spark.createDataFrame([], schema).write.parquet(path)


def conform_batch(batch: DataFrame, schema: StructType) -> DataFrame:
    """Bind ``batch`` to ``schema`` by column name, or raise :class:`BatchRejected`.

    Type checks run as one aggregate over the batch (only for columns whose
    type differs from the declared one).
    """
    have, want = set(batch.columns), set(schema.fieldNames())
    if have != want:
        raise BatchRejected(
            f"missing columns {sorted(want - have)}, unknown columns {sorted(have - want)}"
        )
    out, misfits = [], []
    for field in schema.fields:
        src = batch.schema[field.name].dataType
        col = F.col(field.name)
        if src == field.dataType:
            out.append(col)
            continue
        cast = col.try_cast(field.dataType)
        lost = col.isNotNull() & cast.isNull()
        if isinstance(field.dataType, _INTEGRAL) and isinstance(src, _FRACTIONAL):
            lost = lost | (col.isNotNull() & (cast.cast(src) != col))
        misfits.append(F.count_if(lost).alias(field.name))
        out.append(cast.alias(field.name))
    if misfits:
        counts = batch.agg(*misfits).first().asDict()
        bad = {c: n for c, n in counts.items() if n}
        if bad:
            raise BatchRejected(f"values that do not fit their column type: {bad}")
    return batch.select(out)


def append_batch(spark: SparkSession, batch: DataFrame, path: str, schema: StructType) -> None:
    """Append a conforming batch to the table at ``path``; reject it whole otherwise."""
    conform_batch(batch, schema).write.mode("append").parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)
