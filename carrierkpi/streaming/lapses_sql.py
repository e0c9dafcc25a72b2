"""A plain-SQL statement of the lapse alerts, over the source tables."""

LAPSE_ALERTS = """
WITH r AS (SELECT DISTINCT msisdn, "end" AS e, created FROM mobile_accounts a JOIN mobile_subscriptions s ON s.mpaid = a.id
           WHERE msisdn IS NOT NULL)
SELECT DISTINCT msisdn, e AS cover_ended, e + INTERVAL 3 DAY AS alert_at FROM r
WHERE created < e + INTERVAL 3 DAY AND e + INTERVAL 3 DAY <= (SELECT max(created) FROM mobile_subscriptions)
  AND NOT EXISTS (SELECT 1 FROM r l WHERE l.msisdn = r.msisdn AND l.created < r.e + INTERVAL 3 DAY AND (l.e > r.e OR l.e IS NULL))
"""
