"""Plain SQL statements (DuckDB dialect) of the KPI-history queries, as an independent check.

``{S}`` is the report month's first day where a statement needs one.
"""

from .metrics_sql import LONG_REPORT

PREFIX_KPI_PIVOT = """
WITH v AS (
  SELECT month, prefix, metric, sum(subscribers) AS value
  FROM (SELECT DISTINCT * FROM prefix_kpi_history) d
  GROUP BY month, prefix, metric)
SELECT month, prefix,
  max(value) FILTER (WHERE metric = 'Cumilative Users') AS cumulative_users,
  max(value) FILTER (WHERE metric = 'Confirmed Email') AS confirmed_email,
  max(value) FILTER (WHERE metric = 'New Subscribers') AS new_subscribers,
  max(value) FILTER (WHERE metric = 'Cancelled Users') AS cancelled,
  max(value) FILTER (WHERE metric = 'Unconfirmed Email Address') AS unconfirmed_email,
  max(value) FILTER (WHERE metric = 'Active Users') AS active,
  max(value) FILTER (WHERE metric = 'Inactive/ Not Opened') AS inactive,
  max(value) FILTER (WHERE metric = 'Chargeable Users') AS chargeable
FROM v
WHERE metric IN ('Cumilative Users', 'Confirmed Email', 'New Subscribers', 'Cancelled Users',
                 'Unconfirmed Email Address', 'Active Users', 'Inactive/ Not Opened', 'Chargeable Users')
GROUP BY month, prefix
"""

KPI_MONTH_OVER_MONTH = """
WITH v AS (
  SELECT month, prefix, metric, sum(subscribers) AS value
  FROM (SELECT DISTINCT * FROM prefix_kpi_history) d
  GROUP BY month, prefix, metric)
SELECT c.month, c.prefix, c.metric, c.value AS subscribers, p.value AS previous, c.value - p.value AS change
FROM v c LEFT JOIN v p
  ON p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
 AND p.prefix IS NOT DISTINCT FROM c.prefix AND p.metric = c.metric
"""

KPI_HISTORY_DEDUP = """
WITH d AS (SELECT DISTINCT * FROM wide_kpi_history)
SELECT d.*, count(*) OVER (PARTITION BY month) >= 2 AS conflict FROM d
"""

PREFIX_HISTORY_DEDUP = """
WITH d AS (SELECT DISTINCT * FROM prefix_kpi_history)
SELECT month, prefix, subscribers, metric,
       count(*) OVER (PARTITION BY month, prefix, metric) >= 2 AS conflict
FROM d
"""

KPI_HISTORY_GAPS = """
WITH w AS (SELECT DISTINCT month FROM wide_kpi_history),
     p AS (SELECT DISTINCT month FROM prefix_kpi_history),
     wr AS (SELECT CAST(generate_series AS DATE) AS month
            FROM generate_series((SELECT min(month) FROM w), (SELECT max(month) FROM w), INTERVAL 1 MONTH)),
     pr AS (SELECT CAST(generate_series AS DATE) AS month
            FROM generate_series((SELECT min(month) FROM p), (SELECT max(month) FROM p), INTERVAL 1 MONTH))
SELECT 'wide_kpi_history' AS table_name, month FROM wr WHERE month NOT IN (SELECT month FROM w)
UNION ALL
SELECT 'prefix_kpi_history', month FROM pr WHERE month NOT IN (SELECT month FROM p)
"""

KPI_RESTATEMENT_DIFF = (
    "WITH computed AS (" + LONG_REPORT + """),
stored AS (
  SELECT CASE WHEN prefix = 'None' THEN NULL ELSE prefix END AS prefix, metric, sum(subscribers) AS subscribers
  FROM (SELECT DISTINCT * FROM prefix_kpi_history WHERE month = DATE '{S}') d
  GROUP BY 1, 2)
SELECT CASE WHEN c.metric IS NOT NULL THEN c.prefix ELSE s.prefix END AS prefix,
       coalesce(c.metric, s.metric) AS metric, s.subscribers AS stored, c.subscribers AS computed
FROM computed c FULL OUTER JOIN stored s
  ON c.prefix IS NOT DISTINCT FROM s.prefix AND c.metric = s.metric
WHERE c.metric IS NULL OR s.metric IS NULL OR c.subscribers IS DISTINCT FROM s.subscribers
"""
)
