"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they run inside whole-stage code generation."""

from livetally.functions.money import currency_code, impact_of, tier_by_band, tier_of_header, to_yen
from livetally.functions.privacy import member_flag, pseudonym
from livetally.functions.text import code_points, flatten_runs, replace_custom_emoji
from livetally.functions.time import (
    in_outage,
    insertion_time,
    month_floor,
    utc_date,
    utc_period,
)

__all__ = [
    "code_points",
    "currency_code",
    "flatten_runs",
    "impact_of",
    "in_outage",
    "insertion_time",
    "member_flag",
    "month_floor",
    "pseudonym",
    "replace_custom_emoji",
    "tier_by_band",
    "tier_of_header",
    "to_yen",
    "utc_date",
    "utc_period",
]
