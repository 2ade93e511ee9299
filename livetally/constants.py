"""Fixed values of the data set: collection history, outages and lookup tables.

The jobs take these as default arguments, so a caller can pass others.
"""

from __future__ import annotations

from datetime import datetime, timezone


def _utc(text: str) -> datetime:
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc)


# First instant of collected chat history; earlier documents belong to no month.
HISTORY_START = _utc("2021-01-15T05:15:33.293Z")

# Collector outages during which the membership field was lost, as half-open
# [start, end) instants; None means "since the beginning".
OUTAGE_WINDOWS = (
    (None, _utc("2021-03-13T21:23:14.000Z")),
    (_utc("2022-01-20T23:47:21.029Z"), _utc("2022-01-22T06:07:07.305Z")),
)

NON_MEMBER = "non-member"
UNKNOWN_MEMBERSHIP = "unknown"

# Currency symbols seen in paid messages and their three-letter codes.
CURRENCY_SYMBOLS = {
    "$": "USD",
    "£": "GBP",
    "¥": "JPY",
    "₩": "KRW",
    "₪": "ILS",
    "€": "EUR",
    "₱": "PHP",
    "₹": "INR",
    "A$": "AUD",
    "CA$": "CAD",
    "HK$": "HKD",
    "MX$": "MXN",
    "NT$": "TWD",
    "NZ$": "NZD",
    "R$": "BRL",
}

# Paid-message tiers: header colour code (decimal ARGB), colour name,
# significance and impact weight, from the lowest tier to the highest.
TIERS = (
    ("4279592384", "blue", 1, 1),
    ("4278237396", "lightblue", 2, 2),
    ("4278239141", "green", 3, 5),
    ("4294947584", "yellow", 4, 10),
    ("4293284096", "orange", 5, 20),
    ("4290910299", "magenta", 6, 50),
    ("4291821568", "red", 7, 100),
)

# Lower bounds of the published amount bands of tiers 1 to 7, and the inclusive
# top of the last band, in yen and in dollars.
TIER_BANDS = {
    "JPY": ((100, 200, 500, 1000, 2000, 5000, 10000), 50000),
    "USD": ((1, 2, 5, 10, 20, 50, 100), 500),
}

# Longest text of a paid message of tiers 1 to 7, in characters.
TIER_TEXT_LIMITS = (0, 50, 150, 200, 225, 250, 350)

# Membership labels and their tenure in months as [from, to); None is unbounded
# or unknown.
MEMBERSHIP_TENURE = {
    "non-member": (0, 0),
    "new": (0, 1),
    "1 month": (1, 2),
    "2 months": (2, 6),
    "6 months": (6, 12),
    "1 year": (12, 24),
    "2 years": (24, None),
}

# Roster analysis: the affiliation studied, the group of inactive channels and
# the name given to channels without a group.
ROSTER_AFFILIATION = "Aurora"
INACTIVE_GROUP = "INACTIVE"
NO_GROUP = "No Group"

# Roster labels, tested in this order: a group prefix marking male talents, an
# English name and group prefixes marking the language branches.
MALE_GROUP_PREFIX = "Aurora Stars"
ENGLISH_GROUP_PREFIX = "English"
ENGLISH_NAMES = ("Iris Vale",)
INDONESIAN_GROUP_PREFIX = "Indonesia"

# Cohort studies look at one month; highlights need more unique chatters
# than this.
COHORT_PERIOD = "2022-06"
HIGHLIGHT_THRESHOLD = 40600
