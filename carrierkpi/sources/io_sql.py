"""Plain SQL statements (DuckDB dialect) of what the snapshot and publishing jobs return."""

from ..plans.metrics_sql import LONG_REPORT

SOURCE_SNAPSHOT = """
SELECT 'mobile_accounts' AS table_name, count(*) AS row_count FROM mobile_accounts
UNION ALL SELECT 'mobile_subscriptions', count(*) FROM mobile_subscriptions
UNION ALL SELECT 'app_users', count(*) FROM app_users
"""

PUBLISH_REPORT_CSV = (
    "SELECT strftime(month, '%Y-%m-%d') AS month, coalesce(prefix, 'None') AS prefix, "
    "CAST(subscribers AS VARCHAR) AS subscribers, metric FROM (" + LONG_REPORT + ")"
)
