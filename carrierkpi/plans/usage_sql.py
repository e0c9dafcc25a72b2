"""Plain-SQL statements of what the app-use queries return, over the source tables."""

ROLLING_ACTIVE_USERS = """
WITH days AS (SELECT DISTINCT uid, CAST(make_timestamp(access * 1000000) AS DATE) AS used FROM app_access_log),
carriers AS (SELECT DISTINCT uid, lower(partner) AS partner_code FROM mobile_accounts WHERE uid IS NOT NULL AND partner IS NOT NULL),
range_days AS (SELECT CAST(d AS DATE) AS day
               FROM generate_series(DATE '{FIRST}', last_day(DATE '{LAST}'), INTERVAL 1 DAY) t(d))
SELECT day, partner_code,
       count(DISTINCT uid) FILTER (WHERE used = day) AS users_1_day,
       count(DISTINCT uid) FILTER (WHERE used > day - 7) AS users_7_days,
       count(DISTINCT uid) AS users_30_days
FROM range_days JOIN days ON used BETWEEN day - 29 AND day JOIN carriers USING (uid)
GROUP BY day, partner_code
"""

APP_SESSIONS = """
WITH a AS (SELECT DISTINCT uid, access FROM app_access_log),
b AS (SELECT *, access - lag(access) OVER (PARTITION BY uid ORDER BY access) AS idle FROM a),
c AS (SELECT *, count(*) FILTER (WHERE idle IS NULL OR idle >= 1800) OVER (PARTITION BY uid ORDER BY access) AS session FROM b)
SELECT uid, min(access) AS started, max(access) AS ended, count(*) AS accesses FROM c GROUP BY uid, session
"""

SIGNUP_FUNNEL = """
WITH f AS (SELECT mpaid, min("start") AS f, max("start") AS l FROM mobile_subscriptions WHERE "start" IS NOT NULL GROUP BY mpaid),
a AS (SELECT date_trunc('month', f) AS month, lower(partner) AS partner_code, f < l AS again, a.uid IS NOT NULL AS linked,
             EXISTS (SELECT 1 FROM app_users u WHERE u.uid = a.uid AND mail NOT ILIKE '%placeholder%') AS mailed,
             EXISTS (SELECT 1 FROM app_access_log x WHERE x.uid = a.uid
                     AND make_timestamp(access * 1000000) >= f AND make_timestamp(access * 1000000) < f + INTERVAL 30 DAY) AS used
      FROM mobile_accounts a JOIN f ON mpaid = a.id WHERE partner IS NOT NULL)
SELECT CAST(month AS DATE) AS month, partner_code, count(*) AS started, count(*) FILTER (WHERE linked) AS linked,
       count(*) FILTER (WHERE linked AND mailed) AS confirmed, count(*) FILTER (WHERE linked AND mailed AND used) AS opened,
       count(*) FILTER (WHERE linked AND mailed AND used AND again) AS renewed
FROM a GROUP BY ALL
"""

UNCOVERED_APP_USE = """
WITH c AS (SELECT DISTINCT uid, "start" AS s, coalesce("end", TIMESTAMP '9999-12-31') AS e
           FROM mobile_accounts a JOIN mobile_subscriptions p ON mpaid = a.id
           WHERE uid IS NOT NULL AND "start" IS NOT NULL AND coalesce("end", TIMESTAMP '9999-12-31') > "start"),
x AS (SELECT DISTINCT uid, access, make_timestamp(access * 1000000) AS t FROM app_access_log
      WHERE uid IN (SELECT uid FROM mobile_accounts WHERE uid IS NOT NULL)),
g AS (SELECT x.uid, access, max(e) FILTER (WHERE e <= t) AS gap_start, min(s) FILTER (WHERE s > t) AS gap_end
      FROM x LEFT JOIN c ON c.uid = x.uid GROUP BY x.uid, access HAVING count(*) FILTER (WHERE s <= t AND t < e) = 0)
SELECT uid, gap_start, gap_end, count(*) AS accesses, min(access) AS first_access, max(access) AS last_access
FROM g GROUP BY uid, gap_start, gap_end
"""
