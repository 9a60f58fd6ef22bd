"""State names and the dense per-state volume behind the map.

The name lookup is exact and case-sensitive: an origin spelling that is not
in the lookup maps to nothing.  Bids are aggregated per origin before any
join, so the joins only ever see one row per distinct origin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanerates.operators.summaries import volume_by_state


def map_state_names(bids: DataFrame, state_names: DataFrame) -> DataFrame:
    """Each distinct non-null origin spelling and its display name (or null)."""
    origins = bids.where(F.col("origin_state").isNotNull()).select("origin_state").distinct()
    lookup = state_names.select(F.col("raw_name").alias("origin_state"), "state_name")
    return origins.join(lookup, "origin_state", "left").select("origin_state", "state_name")


def state_volume_dense(clean: DataFrame, states: DataFrame,
                       state_names: DataFrame) -> DataFrame:
    """Trips for every state of the dimension, zero where no origin maps to it."""
    per_origin = volume_by_state(clean)
    lookup = state_names.select(F.col("raw_name").alias("origin_state"), "state_name")
    mapped = (per_origin.join(lookup, "origin_state", "inner")
              .groupBy("state_name").agg(F.sum("trips").alias("volume")))
    return (states.select("state_name").join(mapped, "state_name", "left")
            .select("state_name", F.coalesce(F.col("volume"), F.lit(0)).cast("long")
                    .alias("volume")))
