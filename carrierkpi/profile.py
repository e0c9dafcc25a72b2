"""Report profiles: the parameters that distinguish one carrier's report.

The one-row ("wide") report and the per-prefix ("long") report apply the same
kind of filters with different constants. A profile carries them so that every
metric is written once and evaluated for any carrier.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Profile:
    """Constants of one carrier's report.

    partner       carrier code, compared with the lower-cased account partner
    dial_prefix   numbers must start with it (wide report only)
    mail_marker   text that marks an auto-generated placeholder email
    excluded_plan provider plan left out of the report (long report only)
    prefix_len    characters of the number that form the reported prefix
    tz            zone in which the month's bounds become Unix seconds
    """

    partner: str
    dial_prefix: str | None = None
    mail_marker: str = "placeholder"
    excluded_plan: int | None = None
    prefix_len: int = 3
    tz: str = "UTC"

    def for_partner(self, code: str) -> "Profile":
        return replace(self, partner=code)


# The one-row report's carrier, its dial prefix and its placeholder-mail marker.
WIDE_PROFILE = Profile(partner="alpha", dial_prefix="55", mail_marker="placeholder")

# The per-prefix report's carrier, the provider plan it leaves out and the prefix length.
LONG_PROFILE = Profile(partner="beta", excluded_plan=2, prefix_len=3)
