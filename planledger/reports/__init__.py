"""Standard reports: KPIs, trends, BI charts, dashboard datasets and load validation checks."""
