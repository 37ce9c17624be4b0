"""Business thresholds of the KPI mart, kept in one place.

These values define what counts as a valid event, what the quality score
weighs and when a company-month needs management attention.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class MartRules:
    # Longest outage accepted as one event, in minutes (24 hours; exactly 1440 is valid).
    max_duration_min: float = 1440.0
    # Quality score weights: SCADA validity, OMS validity, meter completeness, billing accuracy.
    weight_scada_validity: float = 0.30
    weight_oms_validity: float = 0.30
    weight_meter_completeness: float = 0.25
    weight_billing_accuracy: float = 0.15
    # Management flag thresholds, checked in this order.
    min_quality_score_pct: float = 92.0
    max_saidi_hours: float = 1.2
    max_total_loss_pct: float = 18.0


DEFAULT_RULES = MartRules()

# Validation flag labels.
VALID = "valid"
SCADA_FLAGS = (
    "missing_end_time",
    "duration_above_24h",
    "negative_or_zero_duration",
    "missing_duration",
    "missing_start_time",
)
OMS_FLAGS = (
    "duration_above_24h",
    "invalid_duration",
    "invalid_customer_count",
    "missing_outage_date",
)

# Management flag labels, in priority order, and the label when none applies.
FLAG_DATA_QUALITY = "Data quality risk"
FLAG_RELIABILITY = "Reliability concern"
FLAG_HIGH_LOSSES = "High losses"
FLAG_OK = "OK"

# Region types a company may have.
REGION_TYPES = ("Urban", "Mixed", "Rural")
