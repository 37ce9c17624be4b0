"""Declared schemas of the raw feeds and of every derived table.

Raw feeds arrive with the source systems' column names (``company`` is the
company name). Inside the mart the column is ``company_name``; the rename
happens once, when a raw table is conformed.

The six parsed columns (event times, durations, outage date, customer
counts) stay text in the raw layer so that malformed values remain visible
to the audits; they are typed only by validation.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D = StringType(), LongType(), DoubleType()
TS, DT = TimestampNTZType(), DateType()

# ---------------------------------------------------------------- raw feeds
FEEDER_MASTER = _struct(
    ("feeder_id", S), ("company", S), ("region_type", S), ("voltage_level", S),
    ("feeder_name", S), ("connected_customers", L), ("line_length_km", D),
    ("transformer_count", L), ("technical_loss_factor", D),
)
CUSTOMER_MASTER = _struct(
    ("customer_id", S), ("feeder_id", S), ("company", S), ("customer_type", S),
    ("meter_type", S), ("active", L),
)
SCADA_EVENTS = _struct(
    ("scada_event_id", S), ("source_system", S), ("company", S), ("feeder_id", S),
    ("event_start", S), ("event_end", S), ("duration_min", S), ("cause", S),
    ("breaker_status", S), ("voltage_before_kv", D), ("voltage_after_kv", D),
    ("received_at", TS),
)
OMS_REPORTS = _struct(
    ("oms_report_id", S), ("linked_scada_event_id", S), ("source_system", S),
    ("company", S), ("feeder_id", S), ("outage_date", S), ("customers_interrupted", S),
    ("reported_duration_min", S), ("planned_flag", L), ("complaints_count", L),
    ("received_at", TS),
)
ENERGY_BALANCE = _struct(
    ("month", S), ("company", S), ("feeder_id", S), ("energy_injected_mwh", D),
    ("energy_billed_mwh", D), ("estimated_technical_loss_mwh", D),
)
BILLING_COLLECTION = _struct(
    ("month", S), ("company", S), ("feeder_id", S), ("revenue_billed_egp_m", D),
    ("revenue_collected_egp_m", D), ("billing_records_count", L), ("billing_error_count", L),
)
METER_QUALITY = _struct(
    ("month", S), ("company", S), ("feeder_id", S), ("expected_meter_reads", L),
    ("actual_meter_reads", L), ("estimated_reads", L), ("manual_corrections", L),
)

#: Raw feed name -> declared schema, as delivered by the source systems.
RAW_TABLES: dict[str, StructType] = {
    "feeder_master": FEEDER_MASTER,
    "customer_master": CUSTOMER_MASTER,
    "scada_events": SCADA_EVENTS,
    "oms_reports": OMS_REPORTS,
    "energy_balance": ENERGY_BALANCE,
    "billing_collection": BILLING_COLLECTION,
    "meter_quality": METER_QUALITY,
}


def conformed(schema: StructType) -> StructType:
    """The schema with ``company`` renamed to ``company_name``."""
    return StructType([
        StructField("company_name" if f.name == "company" else f.name, f.dataType, True)
        for f in schema.fields
    ])


# ------------------------------------------------------------ derived tables
SCADA_EVENTS_VALIDATED = _struct(
    ("scada_event_id", S), ("source_system", S), ("company_name", S), ("feeder_id", S),
    ("event_start", TS), ("event_end", TS), ("duration_min", D), ("cause", S),
    ("breaker_status", S), ("voltage_before_kv", D), ("voltage_after_kv", D),
    ("received_at", TS), ("validation_flag", S), ("month", S),
)
OMS_REPORTS_VALIDATED = _struct(
    ("oms_report_id", S), ("linked_scada_event_id", S), ("source_system", S),
    ("company_name", S), ("feeder_id", S), ("outage_date", DT), ("customers_interrupted", L),
    ("reported_duration_min", D), ("planned_flag", L), ("complaints_count", L),
    ("received_at", TS), ("validation_flag", S), ("month", S),
)
DIM_COMPANY = _struct(("company_id", L), ("company_name", S), ("region_type", S))
DIM_FEEDER = conformed(FEEDER_MASTER)

OUTAGE_MEASURES = (
    ("outage_events", L), ("interrupted_customers", L), ("customer_minutes_interrupted", D),
    ("planned_events", L), ("complaints_count", L),
)
COMMERCIAL_MEASURES = (
    ("energy_injected_mwh", D), ("energy_billed_mwh", D), ("estimated_technical_loss_mwh", D),
    ("revenue_billed_egp_m", D), ("revenue_collected_egp_m", D),
    ("expected_meter_reads", L), ("actual_meter_reads", L), ("estimated_reads", L),
    ("manual_corrections", L), ("billing_records_count", L), ("billing_error_count", L),
)
FACT_MONTHLY_OUTAGES = _struct(
    ("month", S), ("company_name", S), ("region_type", S), *OUTAGE_MEASURES,
    ("total_customers", L), ("feeder_count", L),
)
FACT_MONTHLY_COMMERCIAL = _struct(
    ("month", S), ("company_name", S), ("region_type", S), *COMMERCIAL_MEASURES,
    ("total_customers", L),
)
KPI_MEASURES = (
    ("saidi_hours_per_customer", D), ("saifi_interruptions_per_customer", D),
    ("caidi_minutes_per_interruption", D), ("total_loss_pct", D), ("technical_loss_pct", D),
    ("non_technical_loss_pct", D), ("collection_efficiency_pct", D),
    ("meter_read_completeness_pct", D), ("billing_error_rate_pct", D),
    ("scada_validity_pct", D), ("oms_validity_pct", D), ("data_quality_score_pct", D),
    ("management_flag", S),
)
KPI_MONTHLY_COMPANY = _struct(
    *[(f.name, f.dataType) for f in FACT_MONTHLY_OUTAGES.fields],
    *COMMERCIAL_MEASURES,
    *KPI_MEASURES,
)
BENCHMARK_DISTRIBUTION_COMPANIES = _struct(
    ("company_name", S), ("region_type", S), ("saidi_ytd", D), ("saifi_avg", D),
    ("caidi_avg", D), ("total_loss_pct_avg", D), ("non_technical_loss_pct_avg", D),
    ("collection_efficiency_pct_avg", D), ("meter_read_completeness_pct_avg", D),
    ("data_quality_score_pct_avg", D), ("saidi_ytd_rank", D), ("total_loss_pct_avg_rank", D),
    ("non_technical_loss_pct_avg_rank", D), ("collection_efficiency_pct_avg_rank", D),
    ("data_quality_score_pct_avg_rank", D), ("benchmark_score", D), ("overall_rank", L),
)

#: The six tables a batch run derives, in dependency order.
DERIVED_TABLES: dict[str, StructType] = {
    "scada_events_validated": SCADA_EVENTS_VALIDATED,
    "oms_reports_validated": OMS_REPORTS_VALIDATED,
    "fact_monthly_outages": FACT_MONTHLY_OUTAGES,
    "fact_monthly_commercial": FACT_MONTHLY_COMMERCIAL,
    "kpi_monthly_company": KPI_MONTHLY_COMPANY,
    "benchmark_distribution_companies": BENCHMARK_DISTRIBUTION_COMPANIES,
}

#: Mart table name of each raw feed once conformed.
RAW_MART_NAMES: dict[str, str] = {
    "customer_master": "customer_master_sample",
    "scada_events": "scada_events_raw",
    "oms_reports": "oms_outage_reports_raw",
    "energy_balance": "monthly_energy_balance_raw",
    "billing_collection": "billing_collection_raw",
    "meter_quality": "meter_reading_quality_raw",
}

#: Every published mart table and its schema (fourteen in all).
MART_TABLES: dict[str, StructType] = {
    "dim_company": DIM_COMPANY,
    "dim_feeder": DIM_FEEDER,
    **{mart: conformed(RAW_TABLES[raw]) for raw, mart in RAW_MART_NAMES.items()},
    **DERIVED_TABLES,
}
