"""Report rows as JSON records for the reporting service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def json_records(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One JSON object per row holding every column, NULLs kept as ``null``.

    ``keep`` columns are also copied out beside the ``json`` column.
    Non-ASCII text is written as is, not escaped.
    """
    doc = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(*keep, doc.alias("json"))
