"""Joining a large table to a small derived lookup, behind a size check.

A lookup derived from the data (such as the code dictionary of category
labels) has no size the optimiser can estimate before it runs, so a plain
join would be planned as a shuffle of the large side, and a hot key would
land in one task.  :func:`join_lookup` first materialises the lookup in the
shared work folder, counts it, and broadcasts it when it is within
``max_rows``; beyond that bound it falls back to a shuffle join, where
adaptive execution can split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanerates.session import cut_lineage

#: Largest lookup broadcast to every executor (rows).
MAX_BROADCAST_ROWS = 1_000_000


def join_lookup(large: DataFrame, lookup: DataFrame, on: str | Sequence[str],
                how: str = "inner", max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``large.join(lookup, on, how)``, broadcasting the lookup when it is small."""
    stored = cut_lineage(lookup)
    if stored.count() <= max_rows:
        return large.join(F.broadcast(stored), on, how)
    return large.join(stored, on, how)
