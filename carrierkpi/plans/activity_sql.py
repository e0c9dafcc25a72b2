"""Plain SQL statements (DuckDB dialect) of the activity queries, as an independent check.

``{S}``/``{E}`` are the report month's first and last day; ``{FIRST}`` and
``{LAST}`` the first days of a month range.
"""

from .metrics_sql import LONG_LABELS

MONTHS = """months AS (SELECT CAST(generate_series AS DATE) AS month,
                  CAST(generate_series AS TIMESTAMP) AS s,
                  CAST(last_day(CAST(generate_series AS DATE)) AS TIMESTAMP) AS e
           FROM generate_series(DATE '{FIRST}', DATE '{LAST}', INTERVAL 1 MONTH))"""

PARTNER_MONTHLY_SUMMARY = (
    "WITH " + MONTHS + """,
rows AS (SELECT lower(a.partner) AS partner_code, a.msisdn, s."start", s."end", s.unsubscribed
         FROM mobile_accounts a JOIN mobile_subscriptions s ON s.mpaid = a.id
         WHERE s."current" = 1 AND a.partner IS NOT NULL)
SELECT m.month, p.partner_code,
  (SELECT count(DISTINCT msisdn) FROM rows r WHERE r.partner_code = p.partner_code
     AND r.unsubscribed IS NULL AND r."start" < m.e AND r."end" >= m.s) AS chargeable,
  (SELECT count(DISTINCT msisdn) FROM rows r WHERE r.partner_code = p.partner_code
     AND r."start" >= m.s AND r."start" < m.e) AS new,
  (SELECT count(DISTINCT msisdn) FROM rows r WHERE r.partner_code = p.partner_code
     AND r.unsubscribed >= m.s AND r.unsubscribed < m.e) AS cancelling
FROM months m, (SELECT DISTINCT partner_code FROM rows) p
"""
)

CHURN_RATE_BY_PREFIX = (
    "WITH " + MONTHS + """,
rows AS (SELECT substring(a.msisdn, 1, 3) AS prefix, a.msisdn, s."start", s."end", s.unsubscribed
         FROM mobile_accounts a JOIN mobile_subscriptions s ON s.mpaid = a.id
         WHERE lower(a.partner) = 'beta' AND s."current" = 1 AND s.provider_plan != 2),
c AS (SELECT m.month, r.prefix, count(DISTINCT r.msisdn) AS n FROM months m JOIN rows r
        ON r.unsubscribed >= m.s AND r.unsubscribed < m.e GROUP BY 1, 2),
b AS (SELECT m.month, r.prefix, count(DISTINCT r.msisdn) AS n FROM months m JOIN rows r
        ON r.unsubscribed IS NULL AND r."start" < m.e AND r."end" >= m.s GROUP BY 1, 2)
SELECT coalesce(c.month, b.month) AS month, coalesce(c.prefix, b.prefix) AS prefix,
       coalesce(c.n, 0) AS cancelled, coalesce(b.n, 0) AS chargeable,
       CASE WHEN coalesce(b.n, 0) > 0 THEN coalesce(c.n, 0) / b.n END AS rate
FROM c FULL OUTER JOIN b ON c.month = b.month AND c.prefix IS NOT DISTINCT FROM b.prefix
"""
)

ACCESS_RECENCY_HISTOGRAM = """
SELECT lower(a.partner) AS partner_code,
       CASE WHEN u.access IS NULL OR u.access = 0 THEN NULL ELSE
         CAST((year(DATE '{S}') * 12 + month(DATE '{S}'))
            - (year(to_timestamp(u.access) AT TIME ZONE 'UTC') * 12 + month(to_timestamp(u.access) AT TIME ZONE 'UTC')) AS INTEGER)
       END AS months_idle,
       count(DISTINCT a.uid) AS users
FROM mobile_accounts a JOIN app_users u ON u.uid = a.uid
WHERE a.partner IS NOT NULL
GROUP BY 1, 2
"""

ACCOUNTS_BY_PARTNER_PREFIX = """
SELECT lower(partner) AS partner_code, substring(msisdn, 1, 3) AS prefix,
       count(*) AS accounts, count(DISTINCT msisdn) AS numbers, count(uid) AS linked
FROM mobile_accounts GROUP BY 1, 2
"""

PLAN_MIX_BY_PREFIX = """
SELECT substring(a.msisdn, 1, 3) AS prefix, s.provider_plan, count(DISTINCT a.msisdn) AS numbers
FROM mobile_accounts a JOIN mobile_subscriptions s ON s.mpaid = a.id
WHERE lower(a.partner) = 'beta' AND s."current" = 1 AND s.unsubscribed IS NULL
  AND s."start" < TIMESTAMP '{E}' AND s."end" >= TIMESTAMP '{S}'
GROUP BY 1, 2
"""

DOUBLE_BILLED_NUMBERS = """
SELECT a.msisdn, count(DISTINCT a.id) AS accounts, count(DISTINCT s.id) AS rows,
       count(DISTINCT lower(a.partner)) AS partners
FROM mobile_accounts a JOIN mobile_subscriptions s ON s.mpaid = a.id
WHERE s."current" = 1 AND s.unsubscribed IS NULL AND a.msisdn IS NOT NULL
  AND s."start" < TIMESTAMP '{E}' AND s."end" >= TIMESTAMP '{S}'
GROUP BY 1 HAVING count(DISTINCT s.id) >= 2
"""

PARTNER_BILLING_EXTRACT = """
SELECT lower(a.partner) AS partner_code, a.msisdn, count(DISTINCT a.id) AS accounts,
       count(DISTINCT s.id) AS subscriptions, min(s."start") AS first_start
FROM mobile_accounts a JOIN mobile_subscriptions s ON s.mpaid = a.id
WHERE s."current" = 1 AND s.provider_plan != 2 AND s.unsubscribed IS NULL AND a.partner IS NOT NULL
  AND s."start" < TIMESTAMP '{E}' AND s."end" >= TIMESTAMP '{S}'
GROUP BY 1, 2
"""

PLACEHOLDER_MAIL_ROSTER = """
SELECT DISTINCT a.id, a.uid, a.msisdn, u.mail
FROM mobile_accounts a
LEFT JOIN mobile_subscriptions s ON s.mpaid = a.id
LEFT JOIN app_users u ON u.uid = a.uid
WHERE lower(a.partner) = 'alpha' AND s."current" = 1 AND a.uid IS NOT NULL AND a.msisdn LIKE '55%'
  AND s.unsubscribed IS NULL AND s."start" <= TIMESTAMP '{E}' AND s."end" >= TIMESTAMP '{S}'
  AND lower(u.mail) LIKE '%placeholder%'
"""

LATE_ROW_RESTATEMENT = """
WITH d AS (SELECT DISTINCT id, mpaid, "start", created FROM mobile_subscriptions)
SELECT CAST(date_trunc('month', "start") AS DATE) AS month, count(DISTINCT id) AS late_rows,
       count(DISTINCT mpaid) AS accounts, max(created) AS last_created
FROM d WHERE created >= date_trunc('month', "start") + INTERVAL 1 MONTH
GROUP BY 1
"""

COHORT_RETENTION = """
WITH d AS (SELECT DISTINCT id, mpaid, "start", "end" FROM mobile_subscriptions WHERE mpaid IS NOT NULL),
cohorts AS (SELECT mpaid, CAST(date_trunc('month', min("start")) AS DATE) AS cohort FROM d GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY 1),
last AS (SELECT CAST(date_trunc('month', max("start")) AS DATE) AS m FROM mobile_subscriptions),
grid AS (SELECT s.cohort, s.cohort_size, CAST(g AS DATE) AS month,
                CAST(datediff('month', s.cohort, CAST(g AS DATE)) AS INTEGER) AS months_after
         FROM sizes s, last, generate_series(s.cohort, last.m, INTERVAL 1 MONTH) t(g)
         WHERE s.cohort <= last.m)
SELECT g.cohort, g.months_after, g.cohort_size,
  (SELECT count(DISTINCT d.mpaid) FROM d JOIN cohorts c ON c.mpaid = d.mpaid
    WHERE c.cohort = g.cohort AND d."end" IS NOT NULL
      AND d."start" < g.month + INTERVAL 1 MONTH AND d."end" > g.month) AS retained
FROM grid g
"""


ACCOUNT_COVERED_MONTHS = """
WITH d AS (SELECT DISTINCT mpaid, CAST(date_trunc('month', "start") AS DATE) AS m0,
                  CAST(date_trunc('month', "end" - INTERVAL 1 MICROSECOND) AS DATE) AS m1
           FROM mobile_subscriptions
           WHERE "end" IS NOT NULL AND "start" IS NOT NULL AND mpaid IS NOT NULL),
covered AS (SELECT DISTINCT d.mpaid, CAST(g AS DATE) AS month
            FROM d, generate_series(d.m0, d.m1, INTERVAL 1 MONTH) t(g) WHERE d.m0 <= d.m1),
per AS (SELECT mpaid, min(month) AS first_month, max(month) AS last_month, count(*) AS covered_months
        FROM covered GROUP BY mpaid)
SELECT p.mpaid, lower(a.partner) AS partner_code, p.first_month, p.last_month, p.covered_months,
       datediff('month', p.first_month, p.last_month) + 1 - p.covered_months AS lapsed_months
FROM per p LEFT JOIN mobile_accounts a ON a.id = p.mpaid
"""


def _all_partner_long() -> str:
    parts = []
    for label, sql in LONG_LABELS:
        grouped = sql.replace(
            "SELECT substring(a.msisdn, 1, 3) AS prefix,",
            "SELECT lower(a.partner) AS partner_code, substring(a.msisdn, 1, 3) AS prefix,",
        ).replace("lower(a.partner) = 'beta'", "a.partner IS NOT NULL").replace("GROUP BY 1", "GROUP BY 1, 2")
        parts.append(
            f"SELECT partner_code, DATE '{{S}}' AS month, prefix, subscribers, '{label}' AS metric FROM ({grouped})"
        )
    return "\nUNION ALL\n".join(parts)


ALL_PARTNER_LONG_REPORT = _all_partner_long()

COVER_SURVIVAL = """
WITH known AS (SELECT DISTINCT * FROM mobile_subscriptions WHERE "start" < TIMESTAMP '{AS_OF}' AND mpaid IS NOT NULL),
joined AS (SELECT mpaid, min("start") AS o, arg_min(coalesce(provider_plan, -1), ("start", id)) AS plan,
                  max(coalesce("end", TIMESTAMP '{AS_OF}')) AS seen FROM known GROUP BY mpaid),
asked AS (SELECT mpaid, min(unsubscribed) AS u FROM known JOIN joined USING (mpaid)
          WHERE unsubscribed >= o AND unsubscribed < TIMESTAMP '{AS_OF}' GROUP BY mpaid),
ages AS (SELECT nullif(plan, -1) AS first_plan, u IS NOT NULL AS asked, CAST(floor(epoch_us(
           coalesce(u, greatest(o, least(seen, TIMESTAMP '{AS_OF}'))) - o) / 86400000000) AS INT) AS age
         FROM joined LEFT JOIN asked USING (mpaid)),
days AS (SELECT first_plan, age, count(*) FILTER (WHERE asked) AS c,
                sum(count(*)) OVER (PARTITION BY first_plan ORDER BY age DESC) AS n FROM ages GROUP BY first_plan, age),
months AS (SELECT first_plan, unnest(generate_series(0, max(age) // 30)) AS k FROM ages GROUP BY first_plan)
SELECT m.first_plan, CAST(k AS INT) AS months_after,
  (SELECT count(*) FROM ages a WHERE a.first_plan IS NOT DISTINCT FROM m.first_plan AND age >= 30 * k) AS at_risk,
  (SELECT count(*) FROM ages a WHERE a.first_plan IS NOT DISTINCT FROM m.first_plan AND asked AND age // 30 = k) AS cancelled,
  coalesce((SELECT product(1 - c / n) FROM days d WHERE d.first_plan IS NOT DISTINCT FROM m.first_plan AND age < 30 * k), 1) AS survival
FROM months m
"""
