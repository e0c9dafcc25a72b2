"""Plain SQL statements (DuckDB dialect) of the validation queries, as an independent check."""

SOURCE_QUALITY_REPORT = """
WITH a AS (SELECT * FROM mobile_accounts),
shared AS (SELECT msisdn FROM mobile_accounts WHERE msisdn IS NOT NULL GROUP BY msisdn HAVING count(*) >= 2),
s AS (SELECT id, count(*) AS copies, any_value(mpaid) AS mpaid, any_value("start") AS "start",
             any_value("end") AS "end", any_value(provider_plan) AS provider_plan, any_value(created) AS created
      FROM mobile_subscriptions GROUP BY id)
SELECT 'mobile_accounts' AS table_name, 'null_msisdn' AS check_name, count(*) FILTER (WHERE msisdn IS NULL) AS bad_rows FROM a
UNION ALL SELECT 'mobile_accounts', 'msisdn_not_digits', count(*) FILTER (WHERE msisdn IS NOT NULL AND NOT regexp_full_match(msisdn, '[0-9]+')) FROM a
UNION ALL SELECT 'mobile_accounts', 'null_partner', count(*) FILTER (WHERE partner IS NULL) FROM a
UNION ALL SELECT 'mobile_accounts', 'partner_not_lower_code', count(*) FILTER (WHERE partner IS NOT NULL AND partner NOT IN ('alpha', 'beta', 'gamma', 'delta')) FROM a
UNION ALL SELECT 'mobile_accounts', 'uid_without_user', count(*) FROM a WHERE uid IS NOT NULL AND uid NOT IN (SELECT uid FROM app_users)
UNION ALL SELECT 'mobile_accounts', 'shared_msisdn', count(*) FROM a WHERE msisdn IN (SELECT msisdn FROM shared)
UNION ALL SELECT 'mobile_subscriptions', 'repeated_ids', count(*) FILTER (WHERE copies > 1) FROM s
UNION ALL SELECT 'mobile_subscriptions', 'orphan_rows', count(*) FROM s WHERE NOT EXISTS (SELECT 1 FROM mobile_accounts x WHERE x.id = s.mpaid)
UNION ALL SELECT 'mobile_subscriptions', 'null_end', count(*) FILTER (WHERE "end" IS NULL) FROM s
UNION ALL SELECT 'mobile_subscriptions', 'end_before_start', count(*) FILTER (WHERE "end" < "start") FROM s
UNION ALL SELECT 'mobile_subscriptions', 'null_plan', count(*) FILTER (WHERE provider_plan IS NULL) FROM s
UNION ALL SELECT 'mobile_subscriptions', 'late_rows', count(*) FILTER (WHERE created > "start" + INTERVAL 1 DAY) FROM s
UNION ALL SELECT 'app_users', 'null_mail', count(*) FILTER (WHERE mail IS NULL) FROM app_users
UNION ALL SELECT 'app_users', 'placeholder_mail', count(*) FILTER (WHERE lower(mail) LIKE '%placeholder%') FROM app_users
UNION ALL SELECT 'app_users', 'zero_access', count(*) FILTER (WHERE access = 0) FROM app_users
UNION ALL SELECT 'app_users', 'null_access', count(*) FILTER (WHERE access IS NULL) FROM app_users
"""

ORPHAN_SUBSCRIPTIONS = """
SELECT DISTINCT id, mpaid, "start", "end", unsubscribed, "current", provider_plan, created
FROM mobile_subscriptions s
WHERE NOT EXISTS (SELECT 1 FROM mobile_accounts a WHERE a.id = s.mpaid)
"""

ACCOUNT_QUARANTINE = """
SELECT id, uid, msisdn, partner,
  CASE WHEN partner IS NULL THEN 'null_partner'
       WHEN lower(partner) NOT IN ('alpha', 'beta', 'gamma', 'delta') THEN 'unknown_partner'
       WHEN msisdn IS NULL THEN 'null_msisdn'
       WHEN NOT regexp_full_match(msisdn, '[0-9]+') OR length(msisdn) < 8 OR length(msisdn) > 15 THEN 'bad_msisdn'
  END AS reason
FROM mobile_accounts
"""

SUBSCRIPTION_DEDUP = """
SELECT DISTINCT id, mpaid, "start", "end", unsubscribed, "current", provider_plan, created
FROM mobile_subscriptions
"""

SHARED_MSISDN_ACCOUNTS = """
SELECT msisdn, count(*) AS accounts, count(DISTINCT uid) AS users, count(DISTINCT lower(partner)) AS partners
FROM mobile_accounts WHERE msisdn IS NOT NULL GROUP BY msisdn HAVING count(*) >= 2
"""

SHARED_UID_ACCOUNTS = """
SELECT uid, count(*) AS accounts, count(DISTINCT msisdn) AS numbers, count(DISTINCT lower(partner)) AS partners
FROM mobile_accounts WHERE uid IS NOT NULL GROUP BY uid HAVING count(*) >= 2
"""

MULTIPLE_CURRENT_ROWS = """
SELECT mpaid, count(DISTINCT id) AS current_rows, max("start") AS latest_start,
       count(DISTINCT id) FILTER (WHERE unsubscribed IS NULL) AS open_rows
FROM mobile_subscriptions WHERE "current" = 1 GROUP BY mpaid HAVING count(DISTINCT id) >= 2
"""

SUBSCRIBER_JOINED_VIEW = """
SELECT a.id, a.uid, a.msisdn, a.partner, s.id AS sub_id, s."start", s."end", s.unsubscribed,
       s."current", s.provider_plan, s.created, u.mail, u.access
FROM mobile_accounts a
LEFT JOIN mobile_subscriptions s ON s.mpaid = a.id
LEFT JOIN app_users u ON u.uid = a.uid
"""
