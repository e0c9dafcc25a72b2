"""Row predicates over the joined account-subscription-user rows.

Each function returns a boolean ``Column`` for ``where`` or for an aggregate's
``FILTER``. Comparisons follow SQL three-valued logic: any comparison with
NULL is not true, so a NULL plan, end, mail or access never passes a test
that mentions it. Time bounds are literals, so Catalyst pushes them into the
Parquet scan; latest-access bounds are converted to Unix seconds rather than
converting the column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .period import Period


def of_partner(code: str) -> Column:
    """Accounts of one carrier, case folded but not trimmed."""
    return F.lower(F.col("partner")) == F.lit(code.lower())


def is_current() -> Column:
    """The live subscription row of an account."""
    return F.col("current") == F.lit(1)


def plan_is_not(code: int) -> Column:
    """Known plans other than ``code``; a NULL plan fails."""
    return F.col("provider_plan") != F.lit(code)


def dials(prefix: str) -> Column:
    """Numbers that start with ``prefix``."""
    return F.col("msisdn").startswith(prefix)


def is_linked(flag: bool = True) -> Column:
    """Accounts with (or, for ``False``, without) a linked app user."""
    return F.col("uid").isNotNull() if flag else F.col("uid").isNull()


def not_cancelled() -> Column:
    """No cancel request at any time on the row."""
    return F.col("unsubscribed").isNull()


def placeholder_mail(marker: str) -> Column:
    """Mail containing the placeholder marker in any letter case (NULL fails)."""
    return F.lower(F.col("mail")).contains(marker.lower())


def real_mail(marker: str) -> Column:
    """Mail present and free of the placeholder marker (NULL fails)."""
    return ~placeholder_mail(marker)


def started_by(p: Period, inclusive: bool) -> Column:
    """Cumulative starts: ``start <= E`` or ``start < E``."""
    return F.col("start") <= p.e() if inclusive else F.col("start") < p.e()


def started_in(p: Period) -> Column:
    """Starts in the period: ``S <= start < E``."""
    return (F.col("start") >= p.s()) & (F.col("start") < p.e())


def overlaps(p: Period, inclusive: bool) -> Column:
    """Cover overlapping the period: started by E and ``end >= S`` (NULL end fails)."""
    return started_by(p, inclusive) & (F.col("end") >= p.s())


def cancelled_in(p: Period, inclusive: bool = False) -> Column:
    """Cancel requests with ``S <= unsubscribed < E`` (or ``<= E``)."""
    upper = F.col("unsubscribed") <= p.e() if inclusive else F.col("unsubscribed") < p.e()
    return (F.col("unsubscribed") >= p.s()) & upper


def accessed_in(p: Period) -> Column:
    """Latest access in the period, as Unix seconds: ``epoch(S) <= access < epoch(E)``."""
    return (F.col("access") >= F.lit(p.start_epoch)) & (F.col("access") < F.lit(p.end_epoch))


def accessed_before(epoch_seconds: int) -> Column:
    """Latest access before an instant given in Unix seconds (0 passes, NULL fails)."""
    return F.col("access") < F.lit(epoch_seconds)
