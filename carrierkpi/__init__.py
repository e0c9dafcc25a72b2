"""Monthly subscription KPIs for services sold through mobile carriers, on Spark.

The package turns three operational tables (carrier accounts, their
subscription periods and app users) into exact monthly counts of subscribers,
per month or per phone prefix, plus rosters, data-quality checks, history
maintenance, streaming and approximate variants. Every job is declared with
the DataFrame API so Catalyst can push filters into the scans, prune columns
and pick join strategies; nothing passes whole tables through the driver.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
