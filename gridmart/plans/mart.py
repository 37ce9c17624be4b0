"""The KPI mart as one lazy plan over the raw feeds.

``KpiMart`` wires the operators together. Each property is a lazy
DataFrame; nothing runs until a report or a sink asks for rows. A single
query recomputes whatever it needs from the raw feeds, pruned to the columns
it uses. The batch build instead writes each intermediate once and builds the
next stage from the written copy, and the audits read the company-level tables
from written copies (see ``plans.batch``).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gridmart.operators import benchmark, dimensions, facts, kpis, validation
from gridmart.rules import DEFAULT_RULES, MartRules
from gridmart.sources.tables import RawFeeds, conform
from gridmart.schemas import RAW_MART_NAMES


@dataclass
class KpiMart:
    raw: RawFeeds
    rules: MartRules = field(default=DEFAULT_RULES)

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, rules: MartRules = DEFAULT_RULES,
             bind_headers: bool = False) -> "KpiMart":
        return cls(RawFeeds.load(spark, data_dir, bind_headers), rules)

    # dimensions
    @cached_property
    def dim_feeder(self) -> DataFrame:
        return dimensions.dim_feeder(self.raw.feeder_master)

    @cached_property
    def feeder_lookup(self) -> DataFrame:
        return dimensions.feeder_lookup(self.raw.feeder_master)

    @cached_property
    def dim_company(self) -> DataFrame:
        return dimensions.dim_company(self.raw.feeder_master)

    @cached_property
    def customer_base(self) -> DataFrame:
        return dimensions.customer_base(self.feeder_lookup)

    # validated events
    @cached_property
    def scada_validated(self) -> DataFrame:
        return validation.validate_scada(self.raw.scada_events, self.rules)

    @cached_property
    def oms_validated(self) -> DataFrame:
        return validation.validate_oms(self.raw.oms_reports, self.rules)

    @cached_property
    def scada_validity(self) -> DataFrame:
        return kpis.scada_validity(self.scada_validated)

    @cached_property
    def oms_validity(self) -> DataFrame:
        return kpis.oms_validity(self.oms_validated)

    # facts
    @cached_property
    def oms_rollup(self) -> DataFrame:
        """Reports per feeder and month: the one pass that the outage fact and the mart share."""
        return facts.oms_feeder_rollup(self.oms_validated)

    @cached_property
    def fact_monthly_outages(self) -> DataFrame:
        return facts.fact_monthly_outages_from_rollup(self.oms_rollup, self.feeder_lookup, self.customer_base)

    @cached_property
    def fact_monthly_commercial(self) -> DataFrame:
        return facts.fact_monthly_commercial(
            self.raw.energy_balance, self.raw.billing_collection, self.raw.meter_quality,
            self.feeder_lookup,
        )

    @cached_property
    def feeder_monthly_outages(self) -> DataFrame:
        return facts.feeder_monthly_outages(self.oms_validated, self.feeder_lookup)

    @cached_property
    def reliability_indices(self) -> DataFrame:
        return kpis.reliability_indices(self.fact_monthly_outages)

    # mart and ranking
    @cached_property
    def kpi_monthly_company(self) -> DataFrame:
        return kpis.kpi_monthly_company(
            self.fact_monthly_outages, self.fact_monthly_commercial,
            self.scada_validity, kpis.oms_validity_from_rollup(self.oms_rollup), self.rules,
        )

    @cached_property
    def company_benchmark(self) -> DataFrame:
        return benchmark.company_benchmark(self.kpi_monthly_company)

    def derived_tables(self) -> dict[str, DataFrame]:
        """The six tables a batch run writes, in dependency order."""
        return {
            "scada_events_validated": self.scada_validated,
            "oms_reports_validated": self.oms_validated,
            "fact_monthly_outages": self.fact_monthly_outages,
            "fact_monthly_commercial": self.fact_monthly_commercial,
            "kpi_monthly_company": self.kpi_monthly_company,
            "benchmark_distribution_companies": self.company_benchmark,
        }

    def mart_tables(self) -> dict[str, DataFrame]:
        """All fourteen published tables under their mart names."""
        raw = self.raw.as_dict()
        return {
            "dim_company": self.dim_company,
            "dim_feeder": self.dim_feeder,
            **{mart: conform(raw[name]) for name, mart in RAW_MART_NAMES.items()},
            **self.derived_tables(),
        }
