"""Row-level validation of SCADA events and OMS outage reports.

Validation keeps every row: it parses the text fields, labels each row with
the first rule it fails (or ``valid``) and adds the month the row belongs
to. It is a narrow, per-row projection, so it runs unchanged on batch and
streaming DataFrames and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmart.functions import first_match, month_of_text, parse_date, parse_number, parse_timestamp
from gridmart.rules import DEFAULT_RULES, VALID, MartRules
from gridmart.schemas import OMS_REPORTS_VALIDATED, SCADA_EVENTS_VALIDATED
from gridmart.sources.tables import conform


def scada_flag(start: Column, end: Column, duration: Column, rules: MartRules = DEFAULT_RULES) -> Column:
    """First failing SCADA rule, checked in priority order."""
    return first_match(
        [
            (end.isNull(), "missing_end_time"),
            (duration > rules.max_duration_min, "duration_above_24h"),
            (duration <= 0, "negative_or_zero_duration"),
            (duration.isNull(), "missing_duration"),
            (start.isNull(), "missing_start_time"),
        ],
        VALID,
    )


def oms_flag(outage_date: Column, customers: Column, duration: Column,
             rules: MartRules = DEFAULT_RULES) -> Column:
    """First failing OMS rule, checked in priority order.

    ``customers`` is the parsed (unrounded) value: a count of -0.5 is invalid.
    """
    return first_match(
        [
            (duration > rules.max_duration_min, "duration_above_24h"),
            (duration.isNull() | (duration <= 0), "invalid_duration"),
            (customers.isNull() | (customers < 0), "invalid_customer_count"),
            (outage_date.isNull(), "missing_outage_date"),
        ],
        VALID,
    )


def validate_scada(scada_events: DataFrame, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Parsed and labelled SCADA events, one row per input row."""
    df = conform(scada_events)
    start = parse_timestamp("event_start")
    end = parse_timestamp("event_end")
    duration = parse_number("duration_min")
    parsed = df.withColumns({
        "event_start": start, "event_end": end, "duration_min": duration,
        "month": month_of_text("event_start", start),
    })
    labelled = parsed.withColumn(
        "validation_flag",
        scada_flag(F.col("event_start"), F.col("event_end"), F.col("duration_min"), rules),
    )
    return labelled.select(*SCADA_EVENTS_VALIDATED.fieldNames())


def validate_oms(oms_reports: DataFrame, rules: MartRules = DEFAULT_RULES) -> DataFrame:
    """Parsed and labelled OMS reports, one row per input row.

    The customer count is stored as a whole number (fraction dropped) but the
    rules see the parsed value.
    """
    df = conform(oms_reports)
    outage_date = parse_date("outage_date")
    parsed = df.withColumns({
        "outage_date": outage_date,
        "_customers": parse_number("customers_interrupted"),
        "reported_duration_min": parse_number("reported_duration_min"),
        "month": month_of_text("outage_date", outage_date),
    })
    labelled = parsed.withColumns({
        "validation_flag": oms_flag(F.col("outage_date"), F.col("_customers"),
                                    F.col("reported_duration_min"), rules),
        "customers_interrupted": F.col("_customers").try_cast("bigint"),
    })
    return labelled.select(*OMS_REPORTS_VALIDATED.fieldNames())
