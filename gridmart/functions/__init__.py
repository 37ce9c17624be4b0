"""Column expressions shared by the operators: parsing, labelling, ranking."""

from gridmart.functions.expressions import (
    average_rank,
    first_match,
    mean_of_present,
    month_of_text,
    parse_date,
    parse_number,
    parse_timestamp,
    pct,
    sum_or_zero,
)

__all__ = [
    "average_rank",
    "first_match",
    "mean_of_present",
    "month_of_text",
    "parse_date",
    "parse_number",
    "parse_timestamp",
    "pct",
    "sum_or_zero",
]
