"""The dashboard's year and origin-state selection.

Selections apply to the cleaned table; cleaning statistics stay those of
the whole table.  An empty choice means "no filter", so an empty year list
keeps rows whose year is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def filter_selection(clean: DataFrame, years: Sequence[int] = (),
                     states: Sequence[str] = ()) -> DataFrame:
    """Keep rows whose year and origin state are among the chosen ones.

    Both predicates are plain ``IN`` lists, so Parquet scans can use them
    for row-group skipping when the cleaned table is stored.
    """
    out = clean
    if years:
        out = out.where(F.col("year").isin([int(y) for y in years]))
    if states:
        out = out.where(F.col("origin_state").isin([str(s) for s in states]))
    return out


def first_states(clean: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` smallest distinct non-null origins in code-point order.

    ``limit`` after ``orderBy`` runs as a per-partition top-n with one tiny
    merge, never a global sort of all origins.
    """
    return (clean.where(F.col("origin_state").isNotNull())
            .select("origin_state").distinct()
            .orderBy("origin_state").limit(n))


def default_selection(clean: DataFrame, n_states: int = 3) -> DataFrame:
    """Opening view: every year (null included) and the first ``n_states`` origins.

    The chosen origins are at most ``n_states`` rows, so the semi join
    broadcasts them and the bid rows never shuffle.
    """
    chosen = F.broadcast(first_states(clean, n_states))
    return clean.join(chosen, on="origin_state", how="left_semi").select(*clean.columns)


def distinct_years(clean: DataFrame) -> DataFrame:
    """Year choices, numbered from 1 in ascending order with a null year last."""
    years = clean.select("year").distinct()
    w = Window.orderBy(F.col("year").asc_nulls_last())
    return years.select("year", F.row_number().over(w).cast("int").alias("position"))


def distinct_states(clean: DataFrame) -> DataFrame:
    """Non-null origin choices, compared exactly, numbered in code-point order."""
    states = clean.where(F.col("origin_state").isNotNull()).select("origin_state").distinct()
    w = Window.orderBy("origin_state")
    return states.select("origin_state",
                         F.row_number().over(w).cast("int").alias("position"))
