"""Validated events in stored tables laid out by event month, loaded delivery by delivery.

Each load writes a folder of its own, ``<root>/loads/<delivery>/<load>/month=...``, and then
a commit marker. Readers take the newest committed load of every delivery. So a repeated
delivery replaces the rows it brought before, a load that stopped half-way or ran twice
is never seen, and nothing is deleted. Late rows go to the month of their event.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridmart.rules import VALID
from gridmart.sources.storage import VersionedFolder, list_names, write_by_month


class EventStore:
    """One stored table of validated events; ``schema`` has the column ``month``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _loads(self, delivery: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/loads/{delivery}")

    def load(self, delivery: str, rows: DataFrame) -> None:
        """Add a delivery, or replace it if it was loaded before."""
        folder = self._loads(delivery)
        version = folder.new_version()
        write_by_month(rows.select(self.schema.fieldNames()), folder.path(version))
        folder.commit(version)

    def read(self) -> DataFrame:
        """All rows of the table; a filter on ``month`` opens that month's folders alone."""
        deliveries = [self._loads(name) for name in list_names(self.spark, f"{self.root}/loads")]
        current = [f.path(f.current()) for f in deliveries if f.current()]
        parts = [self.spark.read.schema(self.schema).parquet(path).select(self.schema.fieldNames()) for path in current]
        return reduce(DataFrame.unionAll, parts) if parts else self.spark.createDataFrame([], self.schema)


def month_summary(table_name: str, events: DataFrame) -> DataFrame:
    """Rows, valid rows and last arrival of each month of a stored table; rows without a month are one group."""
    return events.groupBy("month").agg(
        F.count("*").alias("row_count"), F.count_if(F.col("validation_flag") == VALID).alias("valid_rows"),
        F.max("received_at").alias("last_received_at"),
    ).select(F.lit(table_name).alias("table_name"), "month", "row_count", "valid_rows", "last_received_at")
