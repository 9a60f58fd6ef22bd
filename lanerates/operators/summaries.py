"""Headline figures, group summaries and top-k rankings.

Every grouping shuffles partial aggregates only: counts and sums, and for
exact medians per-value counts (see :mod:`lanerates.operators.quantiles`).
Group keys are compared exactly (case, spaces and Unicode form matter) and
null keys are dropped.  Top-k lists break ties by key in code-point order so
that every ranking is a total order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanerates.functions.stats import approx_median, ols_slope, pearson
from lanerates.functions.text import route_key, rupees, plain_whole, span, with_thousands
from lanerates.operators.quantiles import median_table


def _keys(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def _non_null_keys(df: DataFrame, by: Sequence[str]) -> DataFrame:
    for k in by:
        df = df.where(F.col(k).isNotNull())
    return df


def _median(c: str, approx_accuracy: int | None) -> Column:
    if approx_accuracy is None:
        return F.median(c)
    return approx_median(c, approx_accuracy)


def _distinct(c: str, approx_rsd: float | None) -> Column:
    if approx_rsd is None:
        return F.count_distinct(c)
    return F.approx_count_distinct(c, approx_rsd)


def combine_aggregates(src: DataFrame, by: Sequence[str], plain: Sequence[Column],
                       distinct: Sequence[Column], medians: dict[str, str],
                       order: Sequence[str]) -> DataFrame:
    """Plain aggregates and exact distinct counts in one pass, exact medians in another.

    Exact medians come from a value histogram that spreads a huge key over
    every reducer (see :mod:`lanerates.operators.quantiles`); kept out of the
    distinct counts' row expansion, each pass uses its best plan, and the
    table is read twice in all.  For the one global row a median is a scalar
    subquery; for keyed rows it is joined on the keys (one row per key on
    each side).
    """
    by = list(by)
    aggs = [*plain, *distinct]
    out = src.groupBy(*by).agg(*aggs) if by else src.agg(*aggs)
    for name, value in medians.items():
        if by:
            out = out.join(median_table(src, value, name, by), by, "left")
        else:
            out = out.withColumn(name, median_table(src, value, name).select(name).scalar())
    return out.select(*by, *order)


_KPI_ORDER = ["records", "avg_rate", "median_km", "min_km", "max_km", "states", "pincodes",
              "capacities", "first_year", "last_year"]


def _kpi(src: DataFrame, by: Sequence[str], approx_accuracy: int | None,
         approx_rsd: float | None) -> DataFrame:
    plain = [
        F.count(F.lit(1)).alias("records"),
        F.avg("rate").alias("avg_rate"),
        F.min("km").alias("min_km"),
        F.max("km").alias("max_km"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
    ]
    counted = {"states": "origin_state", "pincodes": "delivery_pincode",
               "capacities": "truck_capacity"}
    if "origin_state" in by:
        counted.pop("states")
    distinct = [_distinct(c, approx_rsd).alias(name) for name, c in counted.items()]
    order = [c for c in _KPI_ORDER if c != "states" or "states" in counted]
    if approx_rsd is not None:
        plain.append(_median("km", approx_accuracy).alias("median_km"))
        return (src.groupBy(*by).agg(*plain, *distinct) if by
                else src.agg(*plain, *distinct)).select(*by, *order)
    return combine_aggregates(src, by, plain, distinct, {"median_km": "km"}, order)


def kpi_summary(clean: DataFrame, by: str | Sequence[str] = ()) -> DataFrame:
    """Trips, mean rate, distance median and range, distinct origins,
    postcodes and capacities, and the year span.

    With ``by`` keys it gives one row per key (the origin count is left out
    when the origin is itself a key); without, one row even for empty input.
    """
    by = _keys(by)
    return _kpi(_non_null_keys(clean, by), by, None, None)


def approx_kpi_summary(clean: DataFrame, accuracy: int = 10_000,
                       rsd: float = 0.01) -> DataFrame:
    """:func:`kpi_summary` with a sketch median and HyperLogLog++ distinct counts.

    Counts, sums, extremes and the year span stay exact; the sketches have a
    fixed size, so no task holds the distinct values of a huge table, and
    everything runs as one aggregate without row expansion.
    """
    return _kpi(clean, [], accuracy, rsd)


def _fleet_columns() -> list[Column]:
    return [
        F.avg("km").alias("mean_km"),
        F.min("year").cast("int").alias("first_year"),
        F.max("year").cast("int").alias("last_year"),
    ]


def _active_states() -> list[Column]:
    return [F.count_distinct("origin_state").alias("active_states")]


def fleet_summary(clean: DataFrame) -> DataFrame:
    """Mean distance, median rate, year span and number of active origins."""
    order = ["mean_km", "median_rate", "first_year", "last_year", "active_states"]
    return combine_aggregates(clean, [], _fleet_columns(), _active_states(),
                              {"median_rate": "rate"}, order)


def insights_summary(clean: DataFrame) -> DataFrame:
    """Distance-rate correlation and slope plus the fleet figures, in one row."""
    plain = [pearson("km", "rate").alias("r"), (ols_slope("rate", "km") * 100).alias("per_100km"),
             *_fleet_columns()]
    order = ["r", "per_100km", "mean_km", "median_rate", "first_year", "last_year",
             "active_states"]
    return combine_aggregates(clean, [], plain, _active_states(), {"median_rate": "rate"},
                              order)


def report_labels(kpi: DataFrame) -> DataFrame:
    """The KPI row as the dashboard prints it: separators, rupee sign, dashes."""
    return kpi.select(
        with_thousands("records").alias("records_label"),
        rupees("avg_rate").alias("avg_rate_label"),
        span(plain_whole("min_km"), plain_whole("max_km"), " km").alias("distance_label"),
        with_thousands("pincodes").alias("pincodes_label"),
        span("first_year", "last_year").alias("years_label"),
    )


def volume_by_state(clean: DataFrame, by: str | Sequence[str] = ()) -> DataFrame:
    """Trips (rows with a rate) per non-null origin."""
    keys = _keys(by) + ["origin_state"]
    return (_non_null_keys(clean, keys).groupBy(*keys)
            .agg(F.count("rate").alias("trips")))


def median_by_capacity(clean: DataFrame, by: str | Sequence[str] = (),
                       approx_accuracy: int | None = None,
                       with_trips: bool = False) -> DataFrame:
    """Median rate per truck-capacity label (per ``by`` key too, if given).

    ``trips`` (with ``with_trips``) counts the rows with a rate.
    """
    keys = _keys(by) + ["truck_capacity"]
    src = _non_null_keys(clean, keys)
    if approx_accuracy is not None:
        aggs = [F.count(F.lit(1)).alias("trips")] if with_trips else []
        aggs.append(_median("rate", approx_accuracy).alias("median_rate"))
        return src.groupBy(*keys).agg(*aggs)
    table = median_table(src, "rate", "median_rate", keys, "trips" if with_trips else None)
    return table.select(*keys, *(["trips"] if with_trips else []), "median_rate")


def with_route(df: DataFrame) -> DataFrame:
    return df.withColumn("route", route_key())


def route_stats(clean: DataFrame, by: str | Sequence[str] = ()) -> DataFrame:
    """Trips and mean rate per route (origin → destination city)."""
    keys = _keys(by)
    routed = with_route(clean).where(F.col("route").isNotNull())
    return (_non_null_keys(routed, keys).groupBy(*keys, "route")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("rate").alias("mean_rate")))


def top_k(df: DataFrame, k: int, order: Sequence[Column], by: Sequence[str] = (),
          rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` (per ``by`` key), numbered from 1.

    Without keys, ``orderBy().limit()`` becomes a per-partition top-k merge,
    so only ``k`` rows per task ever move.  With keys, a window partitioned by
    the keys ranks the already-aggregated rows.
    """
    by = list(by)
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
        return ranked.where(F.col(rank_col) <= k)
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_states(clean: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` busiest origins; rank 1 is the busiest."""
    vol = volume_by_state(clean)
    return top_k(vol, k, [F.desc("trips"), F.asc("origin_state")]).select(
        "rank", "origin_state", "trips")


def top_capacities(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` capacity labels with the highest median rate."""
    med = median_by_capacity(clean)
    return top_k(med, k, [F.desc("median_rate"), F.asc("truck_capacity")]).select(
        "rank", "truck_capacity", "median_rate")


def top_routes(clean: DataFrame, k: int = 8, by: str | Sequence[str] = ()) -> DataFrame:
    """The ``k`` busiest routes with their mean rate (per ``by`` key, if given)."""
    keys = _keys(by)
    stats = route_stats(clean, keys)
    ranked = top_k(stats, k, [F.desc("trips"), F.asc("route")], by=keys)
    return ranked.select(*keys, "rank", "route", "trips", "mean_rate")
