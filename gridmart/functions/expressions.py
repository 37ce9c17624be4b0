"""Built-in Spark column expressions for parsing, rules and ranks.

Everything here stays inside the JVM and whole-stage codegen: no UDFs.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

# Accepted text forms, checked on the trimmed value before casting, so that
# lenient casts (single-digit months, fractional seconds, exponents, NaN)
# never slip through.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (or with ``T``) to timestamp_ntz; anything else is NULL.

    Impossible dates and times (``2025-02-30``, hour 24) are NULL too.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` naming a real day to date; anything else is NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_number(c: str | Column) -> Column:
    """A signed decimal numeral to double; blanks, ``NaN``, units or exponents are NULL."""
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def month_of_text(text: str | Column, parsed: Column) -> Column:
    """``yyyy-MM`` of a date or timestamp text that parsed, NULL when it did not.

    The accepted text forms start with ``yyyy-MM``, so the month is the first
    seven characters of the trimmed text: no date formatting per row.
    """
    return F.when(parsed.isNotNull(), F.substring(F.trim(_col(text)), 1, 7))


def first_match(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Label of the first rule whose condition is true, else ``default``.

    A condition that evaluates to NULL (a comparison with a missing value)
    does not match.
    """
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def pct(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100``; NULL when either is NULL or the divisor is 0."""
    return F.try_divide(numerator, denominator) * F.lit(100.0)


def sum_or_zero(c: str | Column) -> Column:
    """Sum skipping NULL that is 0 rather than NULL when nothing is summed."""
    return F.coalesce(F.sum(_col(c)), F.lit(0))


def average_rank(c: str | Column, ascending: bool = True, partition_by: Sequence[str] = ()) -> Column:
    """Rank in which ties share the mean of the positions they span.

    Values 1, 1, 2 rank 1.5, 1.5, 3. NULL values get a NULL rank and take no
    position. ``rank()`` gives the first position of a tie and a running
    ``count`` over the default RANGE frame (which includes peers) gives the
    last; their mean is the tie's average position.

    Without ``partition_by`` use it only on tables with one row per company (a
    few thousand rows at most); with it, one task ranks each partition.
    """
    col = _col(c)
    order = col.asc_nulls_last() if ascending else col.desc_nulls_last()
    w = Window.partitionBy(*partition_by).orderBy(order) if partition_by else Window.orderBy(order)
    return F.when(col.isNotNull(), (F.rank().over(w) + F.count(col).over(w)) / F.lit(2.0))


def mean_of_present(cols: Iterable[str | Column]) -> Column:
    """Row-wise mean of the non-NULL values; NULL when all are NULL."""
    cols = [_col(c) for c in cols]
    total = None
    present = None
    for c in cols:
        part = F.coalesce(c, F.lit(0.0))
        flag = c.isNotNull().cast("int")
        total = part if total is None else total + part
        present = flag if present is None else present + flag
    return F.try_divide(total, present.cast("double"))
