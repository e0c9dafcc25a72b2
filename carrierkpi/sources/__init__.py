"""Reading the operational tables and writing the KPI outputs."""
