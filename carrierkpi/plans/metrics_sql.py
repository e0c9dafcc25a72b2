"""Plain SQL statements of the monthly metrics, reports and ad-hoc queries.

They state in DuckDB's dialect what each query returns, over views named
after the source tables, and serve as an independent check of the Spark
plans. ``{S}`` and ``{E}`` are the period's first and last day, ``{S_EPOCH}``
and ``{E_EPOCH}`` the same instants in Unix seconds. Use ``render`` to fill
them in.
"""

from __future__ import annotations

from ..functions.period import Period

JOIN3 = """FROM mobile_accounts a
LEFT JOIN mobile_subscriptions s ON s.mpaid = a.id
LEFT JOIN app_users u ON u.uid = a.uid"""

JOIN2 = """FROM mobile_accounts a
LEFT JOIN mobile_subscriptions s ON s.mpaid = a.id"""

WIDE_BASE = "lower(a.partner) = 'alpha' AND s.\"current\" = 1 AND a.uid IS NOT NULL"
LONG_BASE = "lower(a.partner) = 'beta' AND s.\"current\" = 1 AND s.provider_plan != 2"
REAL_MAIL = "u.mail IS NOT NULL AND lower(u.mail) NOT LIKE '%placeholder%'"

WIDE_TOTAL_USERS = f"""SELECT count(DISTINCT a.uid) AS total_users {JOIN3}
WHERE {WIDE_BASE} AND a.msisdn LIKE '55%' AND s."start" <= TIMESTAMP '{{E}}'"""

WIDE_CONFIRMED_EMAIL = f"""SELECT count(DISTINCT a.msisdn) AS confirmed_email {JOIN3}
WHERE {WIDE_BASE} AND a.msisdn LIKE '55%' AND s.unsubscribed IS NULL
  AND s."start" <= TIMESTAMP '{{E}}' AND s."end" >= TIMESTAMP '{{S}}' AND {REAL_MAIL}"""

WIDE_NEW_USERS = f"""SELECT count(DISTINCT a.uid) AS new_users {JOIN3}
WHERE {WIDE_BASE} AND a.msisdn LIKE '55%'
  AND s."start" >= TIMESTAMP '{{S}}' AND s."start" < TIMESTAMP '{{E}}'"""

WIDE_CANCELLED = f"""SELECT count(DISTINCT a.msisdn) AS cancelled {JOIN3}
WHERE {WIDE_BASE} AND a.msisdn LIKE '55%'
  AND s.unsubscribed >= TIMESTAMP '{{S}}' AND s.unsubscribed < TIMESTAMP '{{E}}'"""

WIDE_CHARGEABLE = f"""SELECT count(DISTINCT a.msisdn) AS chargeable {JOIN3}
WHERE {WIDE_BASE} AND a.msisdn LIKE '55%' AND s.unsubscribed IS NULL
  AND s."start" < TIMESTAMP '{{E}}' AND s."end" >= TIMESTAMP '{{S}}'"""

WIDE_PLACEHOLDER_EMAIL = f"""SELECT count(DISTINCT a.msisdn) AS placeholder_email {JOIN3}
WHERE {WIDE_BASE} AND a.msisdn LIKE '55%' AND s.unsubscribed IS NULL
  AND s."start" <= TIMESTAMP '{{E}}' AND s."end" >= TIMESTAMP '{{S}}'
  AND lower(u.mail) LIKE '%placeholder%'"""

WIDE_OPENED_APP = f"""SELECT count(DISTINCT a.uid) AS opened_app {JOIN3}
WHERE {WIDE_BASE} AND s.unsubscribed IS NULL AND {REAL_MAIL}
  AND u.access >= {{S_EPOCH}} AND u.access < {{E_EPOCH}}"""

WIDE_NOT_OPENED_APP = f"""SELECT count(DISTINCT a.uid) AS not_opened_app {JOIN3}
WHERE {WIDE_BASE} AND s.unsubscribed IS NULL AND {REAL_MAIL}
  AND u.access < {{E_EPOCH}}"""

WIDE_REPORT = f"""SELECT DATE '{{S}}' AS month,
  count(DISTINCT a.uid) FILTER (WHERE a.msisdn LIKE '55%' AND s."start" <= TIMESTAMP '{{E}}') AS total_users,
  count(DISTINCT a.msisdn) FILTER (WHERE a.msisdn LIKE '55%' AND s.unsubscribed IS NULL
      AND s."start" <= TIMESTAMP '{{E}}' AND s."end" >= TIMESTAMP '{{S}}' AND {REAL_MAIL}) AS confirmed_email,
  count(DISTINCT a.uid) FILTER (WHERE a.msisdn LIKE '55%'
      AND s."start" >= TIMESTAMP '{{S}}' AND s."start" < TIMESTAMP '{{E}}') AS new_users,
  count(DISTINCT a.msisdn) FILTER (WHERE a.msisdn LIKE '55%'
      AND s.unsubscribed >= TIMESTAMP '{{S}}' AND s.unsubscribed < TIMESTAMP '{{E}}') AS cancelled,
  count(DISTINCT a.msisdn) FILTER (WHERE a.msisdn LIKE '55%' AND s.unsubscribed IS NULL
      AND s."start" < TIMESTAMP '{{E}}' AND s."end" >= TIMESTAMP '{{S}}') AS chargeable,
  count(DISTINCT a.msisdn) FILTER (WHERE a.msisdn LIKE '55%' AND s.unsubscribed IS NULL
      AND s."start" <= TIMESTAMP '{{E}}' AND s."end" >= TIMESTAMP '{{S}}'
      AND lower(u.mail) LIKE '%placeholder%') AS placeholder_email,
  count(DISTINCT a.uid) FILTER (WHERE s.unsubscribed IS NULL AND {REAL_MAIL}
      AND u.access >= {{S_EPOCH}} AND u.access < {{E_EPOCH}}) AS opened_app,
  count(DISTINCT a.uid) FILTER (WHERE s.unsubscribed IS NULL AND {REAL_MAIL}
      AND u.access < {{E_EPOCH}}) AS not_opened_app
{JOIN3}
WHERE {WIDE_BASE}"""


def _long(key: str, cond: str, join: str = JOIN3) -> str:
    return (
        f"SELECT substring(a.msisdn, 1, 3) AS prefix, count(DISTINCT a.{key}) AS subscribers\n"
        f"{join}\nWHERE {LONG_BASE} AND {cond}\nGROUP BY 1"
    )


LONG_CUMULATIVE_USERS = _long("msisdn", "s.\"start\" < TIMESTAMP '{E}'", JOIN2)
LONG_CONFIRMED_EMAIL = _long(
    "msisdn", "a.uid IS NOT NULL AND s.unsubscribed IS NULL AND s.\"start\" <= TIMESTAMP '{E}'"
)
LONG_NEW_SUBSCRIBERS = _long(
    "uid", "s.unsubscribed IS NULL AND s.\"start\" >= TIMESTAMP '{S}' AND s.\"start\" < TIMESTAMP '{E}'", JOIN2
)
LONG_CANCELLED = _long(
    "msisdn", "s.unsubscribed >= TIMESTAMP '{S}' AND s.unsubscribed < TIMESTAMP '{E}'", JOIN2
)
LONG_UNCONFIRMED_EMAIL = _long(
    "msisdn", "a.uid IS NULL AND s.unsubscribed IS NULL AND s.\"start\" < TIMESTAMP '{E}'", JOIN2
)
LONG_ACTIVE = _long(
    "msisdn",
    "s.unsubscribed IS NULL AND s.\"start\" < TIMESTAMP '{E}' AND u.access >= {S_EPOCH} AND u.access < {E_EPOCH}",
)
LONG_INACTIVE = _long(
    "msisdn", "s.unsubscribed IS NULL AND s.\"start\" <= TIMESTAMP '{E}' AND u.access < {S_EPOCH}"
)
LONG_CHARGEABLE = _long(
    "msisdn",
    "s.unsubscribed IS NULL AND s.\"start\" < TIMESTAMP '{E}' AND s.\"end\" >= TIMESTAMP '{S}'",
    JOIN2,
)

LONG_LABELS = [
    ("Cumilative Users", LONG_CUMULATIVE_USERS),
    ("Confirmed Email", LONG_CONFIRMED_EMAIL),
    ("New Subscribers", LONG_NEW_SUBSCRIBERS),
    ("Cancelled Users", LONG_CANCELLED),
    ("Unconfirmed Email Address", LONG_UNCONFIRMED_EMAIL),
    ("Active Users", LONG_ACTIVE),
    ("Inactive/ Not Opened", LONG_INACTIVE),
    ("Chargeable Users", LONG_CHARGEABLE),
]

LONG_REPORT = "\nUNION ALL\n".join(
    f"SELECT DATE '{{S}}' AS month, prefix, subscribers, '{label}' AS metric FROM ({sql})"
    for label, sql in LONG_LABELS
)

ADHOC_CUMULATIVE_USERS = _long("uid", "a.uid IS NOT NULL AND s.\"start\" <= TIMESTAMP '{E}'")
ADHOC_CONFIRMED_EMAIL = _long(
    "msisdn", "a.uid IS NOT NULL AND s.unsubscribed IS NULL AND s.\"start\" < TIMESTAMP '{E}'"
)
ADHOC_NEW_SUBSCRIBERS = _long(
    "uid",
    "a.uid IS NOT NULL AND s.unsubscribed IS NULL AND s.\"start\" >= TIMESTAMP '{S}' AND s.\"start\" < TIMESTAMP '{E}'",
)

ADHOC_CANCELLED_ON_JOIN = """SELECT substring(a.msisdn, 1, 3) AS prefix, count(DISTINCT a.msisdn) AS subscribers
FROM mobile_accounts a
LEFT JOIN mobile_subscriptions s ON s.mpaid = a.id
  AND s.unsubscribed >= TIMESTAMP '{S}' AND s.unsubscribed <= TIMESTAMP '{E}'
  AND lower(a.partner) = 'beta' AND s."current" = 1 AND s.provider_plan != 2
GROUP BY 1"""

ADHOC_UNCONFIRMED_ROWS = f"""SELECT substring(a.msisdn, 1, 3) AS prefix, count(a.msisdn) AS subscribers
{JOIN2}
WHERE {LONG_BASE} AND a.uid IS NULL AND s.unsubscribed IS NULL AND s."start" < TIMESTAMP '{{E}}'
GROUP BY 1"""


def _roster(cond: str) -> str:
    return f"""SELECT uid, msisdn, "start", "end", unsubscribed, mail FROM (
  SELECT a.uid, a.msisdn, s."start", s."end", s.unsubscribed, u.mail,
         row_number() OVER (PARTITION BY a.uid ORDER BY s."start" DESC NULLS LAST,
             s."end" DESC NULLS LAST, a.msisdn NULLS LAST, a.uid NULLS LAST) AS rn
  {JOIN3}
  WHERE {LONG_BASE} AND {cond}) t
WHERE rn = 1"""


ROSTER_ACTIVE = _roster(
    "s.unsubscribed IS NULL AND s.\"start\" <= TIMESTAMP '{E}' AND u.access >= {S_EPOCH} AND u.access < {E_EPOCH}"
)
ROSTER_INACTIVE = _roster(
    "s.unsubscribed IS NULL AND s.\"start\" <= TIMESTAMP '{E}' AND u.access < {S_EPOCH}"
)
ROSTER_CHARGEABLE = f"""SELECT uid, msisdn, "start", "end", unsubscribed FROM (
  SELECT a.uid, a.msisdn, s."start", s."end", s.unsubscribed,
         row_number() OVER (PARTITION BY a.msisdn ORDER BY s."start" DESC NULLS LAST,
             s."end" DESC NULLS LAST, a.uid NULLS LAST) AS rn
  {JOIN2}
  WHERE {LONG_BASE} AND s.unsubscribed IS NULL
    AND s."start" < TIMESTAMP '{{E}}' AND s."end" >= TIMESTAMP '{{S}}') t
WHERE rn = 1"""


def render(sql: str, period: Period, **extra: object) -> str:
    """Fill in the period's bounds and any ``extra`` named values (dates as ISO text)."""
    values = {k: v.isoformat() if hasattr(v, "isoformat") else v for k, v in extra.items()}
    return sql.format(
        S=period.start.isoformat(),
        E=period.end.isoformat(),
        S_EPOCH=period.start_epoch,
        E_EPOCH=period.end_epoch,
        **values,
    )
