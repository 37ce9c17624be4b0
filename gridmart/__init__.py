"""gridmart: an electricity-distribution KPI mart built on Spark DataFrames.

It validates SCADA trip events and OMS outage reports, rolls feeder-level
outage, energy, billing and metering feeds up to company x month facts,
computes reliability (SAIDI, SAIFI, CAIDI), loss, collection and
data-quality KPIs, ranks companies, audits table integrity and serves the
results as reports, views, CSV, JSON and partitioned Parquet.
"""

__version__ = "0.1.0"
