"""Calendar buckets for weekly and monthly series.

Timestamps carry no zone (``timestamp_ntz``); bucketing goes through
``to_date`` so that no session time zone can shift a row into another week.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_end(ts: Column | str) -> Column:
    """The Sunday that closes the Monday-to-Sunday week holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.next_day(F.date_sub(F.to_date(ts), 1), "Sun")


def month_end(ts: Column | str) -> Column:
    """The last day of the calendar month holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.last_day(F.to_date(ts))
