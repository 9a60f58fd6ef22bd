"""Comparing each trip's rate with what its market last paid.

A market is a route and a truck type.  Its level is the median rate of the last
week before the trip's own in which it had bids.  Levels are computed once per
market and week, and each week takes the one before it; since every bid's own
week is among them, bids meet their level by an equal key.  That key includes the
week, so a busy lane's bids spread over as many tasks as it has weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanerates.functions.calendar import week_end
from lanerates.functions.text import route_key
from lanerates.operators.lookup import join_lookup
from lanerates.operators.quantiles import median_table

MARKET = ["route", "truck_capacity"]


def last_known_levels(priced: DataFrame) -> DataFrame:
    """For each market and ``week`` with bids, the week with bids before it (``market_week``) and its median (``market_rate``)."""
    levels = median_table(priced.na.drop(subset=[*MARKET, "week"]), "rate", "level", [*MARKET, "week"])
    in_order = Window.partitionBy(*MARKET).orderBy("week")
    return levels.select(*MARKET, "week", F.lag("week").over(in_order).alias("market_week"), F.lag("level").over(in_order).alias("market_rate"))


def against_market(clean: DataFrame) -> DataFrame:
    """Each cleaned bid with its market's last known level and, in percent, how far its rate lies above that.

    The level is null for a market's first week and for bids without a
    timestamp, route or truck type; ``premium_pct`` also where the level is 0.
    """
    priced = clean.select("bid_id", "file_id", "ts", route_key().alias("route"), "truck_capacity", "rate", week_end("ts").alias("week"))
    known = last_known_levels(priced).where("market_week is not null")
    premium = (F.col("rate") - F.col("market_rate")) / F.nullif("market_rate", F.lit(0.0)) * 100
    return (join_lookup(priced, known, [*MARKET, "week"], "left")
            .select("bid_id", "file_id", "ts", "route", "truck_capacity", "rate", "market_week", "market_rate", premium.alias("premium_pct")))
