"""Currency and tier expressions. Lookups are literal maps or CASE chains, so
they need no join."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from livetally.constants import CURRENCY_SYMBOLS, TIER_BANDS, TIERS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_map(pairs) -> Column:
    return F.create_map(*[F.lit(v) for v in chain.from_iterable(pairs)])


def to_yen(amount: str | Column, rate: str | Column) -> Column:
    """Whole yen: the float amount widened exactly to double, times the rate,
    rounded half to even. Null when the rate is null."""
    return F.rint(_col(amount).cast("double") * _col(rate)).cast("long")


def currency_code(currency: str | Column, symbols: dict[str, str] = CURRENCY_SYMBOLS) -> Column:
    """Three-letter code of a currency symbol; other values pass unchanged."""
    c = _col(currency)
    return F.coalesce(F.try_element_at(_literal_map(symbols.items()), c), c)


def tier_of_header(code: str | Column) -> tuple[Column, Column]:
    """Colour and significance of a header colour code; null when unknown."""
    c = _col(code)
    colours = F.try_element_at(_literal_map((t[0], t[1]) for t in TIERS), c)
    levels = F.try_element_at(_literal_map((t[0], t[2]) for t in TIERS), c)
    return colours, levels.cast("tinyint")


def impact_of(significance: str | Column) -> Column:
    """Impact weight of a significance 1-7; null for any other value."""
    return F.try_element_at(_literal_map((t[2], t[3]) for t in TIERS), _col(significance)).cast("tinyint")


def tier_by_band(currency: str | Column, amount: str | Column) -> tuple[Column, Column]:
    """Colour and significance of the published band that holds the amount,
    for yen and dollars; null outside every band or for other currencies."""
    cur, amt = _col(currency), _col(amount)
    level = None
    for code, (bounds, top) in TIER_BANDS.items():
        uppers = list(bounds[1:]) + [None]
        for i, (lo, hi) in enumerate(zip(bounds, uppers), start=1):
            cond = (cur == F.lit(code)) & (amt >= F.lit(lo))
            cond = cond & ((amt < F.lit(hi)) if hi is not None else (amt <= F.lit(top)))
            level = F.when(cond, F.lit(i)) if level is None else level.when(cond, F.lit(i))
    level = level.otherwise(F.lit(None)).cast("tinyint")
    colour = F.try_element_at(_literal_map((t[2], t[1]) for t in TIERS), level.cast("int"))
    return colour, level
