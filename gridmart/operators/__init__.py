"""DataFrame -> DataFrame operators of the KPI mart."""
