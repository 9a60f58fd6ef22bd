"""Text expressions: route labels and the dashboard's headline texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Separator between origin and destination in a route label (space, U+2192, space).
ROUTE_ARROW = " → "
#: Separator in year and distance ranges (U+2013, en dash).
EN_DASH = "–"
#: Currency sign printed before rupee amounts (U+20B9).
RUPEE = "₹"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def route_key(origin: Column | str = "origin_state",
              location: Column | str = "delivery_location") -> Column:
    """Origin, an arrow, then the destination up to its first comma.

    The city part is kept untrimmed and unchanged; the route is null when
    either side is null (``concat`` propagates nulls, ``concat_ws`` would not).
    """
    return F.concat(_col(origin), F.lit(ROUTE_ARROW),
                    F.substring_index(_col(location), ",", 1))


def with_thousands(c: Column | str) -> Column:
    """An integer with comma thousands separators, e.g. ``3,734,191``."""
    return F.format_number(_col(c).cast("double"), 0)


def whole_half_even(c: Column | str) -> Column:
    """Round to a whole number, halves to even, as Python's format does."""
    return F.bround(_col(c), 0)


def rupees(c: Column | str) -> Column:
    """``₹`` and the amount rounded half-to-even with separators (``₹20,021``)."""
    c = _col(c)
    return F.concat(F.lit(RUPEE), F.format_number(whole_half_even(c), 0))


def plain_whole(c: Column | str) -> Column:
    """The amount rounded half-to-even, printed without separators."""
    return whole_half_even(c).cast("decimal(38,0)").cast("string")


def span(lo: Column | str, hi: Column | str, suffix: str = "") -> Column:
    """``lo–hi`` with an en dash, plus an optional suffix; null if either is null."""
    return F.concat(_col(lo).cast("string"), F.lit(EN_DASH), _col(hi).cast("string"),
                    F.lit(suffix))
