"""Plain SQL statements (DuckDB dialect) of interval merging, as an independent check.

They use the textbook single-window method: a running maximum of end per
account, a new island wherever a start exceeds it.
"""

ISLAND_ROWS = """
WITH d AS (SELECT DISTINCT id, mpaid, "start", "end" FROM mobile_subscriptions
           WHERE "end" IS NOT NULL AND "start" IS NOT NULL AND "end" >= "start"),
r AS (SELECT *, max("end") OVER (PARTITION BY mpaid ORDER BY "start", "end", id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM d),
f AS (SELECT *, CASE WHEN prev IS NULL OR "start" > prev THEN 1 ELSE 0 END AS opens FROM r),
g AS (SELECT *, sum(opens) OVER (PARTITION BY mpaid ORDER BY "start", "end", id ROWS UNBOUNDED PRECEDING) AS island FROM f)
"""

COVERAGE_ISLANDS = ISLAND_ROWS + """
SELECT mpaid, min("start") AS island_start, max("end") AS island_end, count(DISTINCT id) AS rows
FROM g GROUP BY mpaid, island
"""

REACTIVATIONS_BY_MONTH = ISLAND_ROWS + """,
islands AS (SELECT mpaid, min("start") AS s, max("end") AS e FROM g GROUP BY mpaid, island),
ordered AS (SELECT *, lag(e) OVER (PARTITION BY mpaid ORDER BY s) AS previous_end FROM islands)
SELECT CAST(date_trunc('month', o.s) AS DATE) AS month, lower(a.partner) AS partner_code,
       count(*) AS reactivations, count(DISTINCT o.mpaid) AS accounts,
       avg((epoch_us(o.s) - epoch_us(o.previous_end)) / 86400000000.0) AS mean_gap_days
FROM ordered o JOIN mobile_accounts a ON a.id = o.mpaid
WHERE o.previous_end IS NOT NULL AND a.partner IS NOT NULL
GROUP BY 1, 2
"""

ACCOUNT_TENURE = ISLAND_ROWS + """,
islands AS (SELECT mpaid, min("start") AS s, max("end") AS e FROM g GROUP BY mpaid, island),
days AS (SELECT mpaid, sum((epoch_us(e) - epoch_us(s)) / 86400000000.0) AS covered_days FROM islands GROUP BY mpaid)
SELECT t.mpaid, t.first_start, t.last_end, t.rows, coalesce(days.covered_days, 0.0) AS covered_days
FROM (SELECT mpaid, min("start") AS first_start, max("end") AS last_end, count(DISTINCT id) AS rows
      FROM mobile_subscriptions GROUP BY mpaid) t
LEFT JOIN days ON days.mpaid IS NOT DISTINCT FROM t.mpaid
"""
