"""Weekly and monthly rate series, one series or one per lane.

Series are long frames ``(*by, period_end, value)``.  Raw bids are reduced
once, by a grouped aggregate on ``(*by, week)``; every later step works on
that aggregate, which holds at most one row per key and week (312 weeks over
six years), never on bid rows.  Windows partition by the series keys, so
each task sees whole series and the heavy lanes cost no more than their
week count.

Weeks without rows are absent, so lags and seasons are positional: a season
is 52 *points*, not 52 calendar weeks (windows use ``rowsBetween``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanerates.functions.calendar import month_end, week_end
from lanerates.functions.stats import approx_median
from lanerates.operators.quantiles import median_table
from lanerates.functions.text import route_key

#: Weeks a series needs before it can be decomposed.
DECOMPOSE_MIN = 104
#: Weeks a series needs before it can be forecast.
FORECAST_MIN = 26
#: Most recent points used to fit a forecast.
HISTORY = 104
#: Season length used by the decomposition, in points.
PERIOD = 52
#: Points shown with a forecast.
SHOWN = 52
#: Trailing moving-average length, in points.
MA_POINTS = 4

SERIES_KEY = "__series"


def keys_of(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def keyed(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Give an unkeyed series a constant key so one code path serves both."""
    if by:
        return df, list(by)
    return df.withColumn(SERIES_KEY, F.lit(0)), [SERIES_KEY]


def unkeyed(df: DataFrame) -> DataFrame:
    return df.drop(SERIES_KEY) if SERIES_KEY in df.columns else df


def _median(c: str, approx_accuracy: int | None) -> Column:
    if approx_accuracy is None:
        return F.median(c)
    return approx_median(c, approx_accuracy)


def weekly_median(clean: DataFrame, by: str | Sequence[str] = (), value: str = "rate",
                  approx_accuracy: int | None = None) -> DataFrame:
    """Median of ``value`` per key and Monday-to-Sunday week, labelled by the Sunday.

    Rows with a null time or null key are dropped; ``bids`` counts the rows
    behind each median.  The exact median comes from a per-value histogram,
    so the busiest lane spreads over every reducer; with ``approx_accuracy``
    it comes from a fixed-size quantile sketch per group instead.
    """
    keys = keys_of(by)
    src = clean.where(F.col("ts").isNotNull() & F.col(value).isNotNull())
    for k in keys:
        src = src.where(F.col(k).isNotNull())
    src = src.withColumn("period_end", week_end("ts"))
    if approx_accuracy is not None:
        return (src.groupBy(*keys, "period_end")
                .agg(_median(value, approx_accuracy).alias("value"),
                     F.count(F.lit(1)).alias("bids")))
    return median_table(src, value, "value", [*keys, "period_end"], "bids")


def lane_weekly_median(clean: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Weekly median rate per route (origin → destination city)."""
    return weekly_median(clean.withColumn("route", route_key()), "route",
                         approx_accuracy=approx_accuracy)


def lane_bid_spread(clean: DataFrame) -> DataFrame:
    """How contested each lane is, week by week.

    Per route and week: the bids, how many carry a second- and a third-lowest
    bid, and the exact median gap of those bids above the winning L1 bid.
    Small gaps mean close competition; missing L2/L3 bids mean few bidders.
    """
    routed = (clean.withColumn("route", route_key())
              .where(F.col("route").isNotNull() & F.col("ts").isNotNull())
              .withColumn("period_end", week_end("ts"))
              .withColumn("l2_gap", F.col("l2_bid") - F.col("l1_bid"))
              .withColumn("l3_gap", F.col("l3_bid") - F.col("l1_bid")))
    keys = ["route", "period_end"]
    plain = [F.count(F.lit(1)).alias("bids"), F.count("l2_bid").alias("with_l2"),
             F.count("l3_bid").alias("with_l3")]
    out = routed.groupBy(*keys).agg(*plain)
    for name, gap in (("median_l2_gap", "l2_gap"), ("median_l3_gap", "l3_gap")):
        out = out.join(median_table(routed, gap, name, keys), keys, "left")
    return out.select(*keys, "bids", "with_l2", "with_l3", "median_l2_gap", "median_l3_gap")


def monthly_mean(clean: DataFrame, by: str | Sequence[str] = (), value: str = "rate") -> DataFrame:
    """Mean ``value`` per calendar month, every month from first to last kept.

    Months without rows inside a key's range appear with a null mean.  Each
    month brings the empty ones before the next along, so neither a calendar
    nor a second pass is needed.
    """
    keys = keys_of(by)
    src = clean.where(F.col("ts").isNotNull())
    for k in keys:
        src = src.where(F.col(k).isNotNull())
    src, skeys = keyed(src, keys)
    monthly = (src.groupBy(*skeys, month_end("ts").alias("month_end"))
               .agg(F.avg(value).alias("mean_rate")))
    following = F.lead("month_end").over(Window.partitionBy(*skeys).orderBy("month_end"))
    gap = F.coalesce(F.months_between(following, "month_end").cast("int"), F.lit(1))
    filled = monthly.select(*skeys, "month_end", "mean_rate", gap.alias("gap")).select(
        *skeys, "month_end", "mean_rate", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)).alias("later"))
    return unkeyed(filled.select(
        *skeys, F.last_day(F.add_months("month_end", F.col("later"))).alias("month_end"),
        F.when(F.col("later") == 0, F.col("mean_rate")).alias("mean_rate")))


def series_eligibility(weekly: DataFrame, by: str | Sequence[str] = ()) -> DataFrame:
    """Points per series, whether it can be decomposed or forecast, and the season used."""
    keys = keys_of(by)
    grouped = weekly.groupBy(*keys) if keys else weekly
    counts = grouped.agg(F.count(F.lit(1)).alias("weeks"))
    weeks = F.col("weeks")
    season = F.when(weeks >= FORECAST_MIN,
                    F.least(F.lit(PERIOD), F.floor(F.least(weeks, F.lit(HISTORY)) / 2)))
    return counts.select(*keys, "weeks",
                         (weeks >= DECOMPOSE_MIN).alias("can_decompose"),
                         (weeks >= FORECAST_MIN).alias("can_forecast"),
                         season.cast("int").alias("season"))


def spread_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition series by key over at least the cluster's parallelism.

    The weekly aggregate is small in bytes, so adaptive execution would pack
    it into very few partitions; the per-series fits that follow are CPU
    work, so they need the series spread over every core.  A later grouping
    on the same keys reuses this partitioning without another shuffle.
    """
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    parallelism = max(spark.sparkContext.defaultParallelism * 2, shuffle)
    return df.repartition(parallelism, *keys)


def positions(weekly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``i`` (0-based position in week order) and ``n`` (points) per series."""
    w = Window.partitionBy(*keys).orderBy("period_end")
    return (weekly.withColumn("i", F.row_number().over(w) - 1)
            .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*keys))))


def recent_points(weekly: DataFrame, keys: Sequence[str], history: int = HISTORY,
                  min_points: int = FORECAST_MIN) -> DataFrame:
    """The last ``history`` points of every series with at least ``min_points``.

    Adds ``i`` (0-based position within the kept points), ``n`` (points kept)
    and ``m`` (the season length a forecast uses: half the points, at most 52).
    """
    pos = positions(weekly, keys).where(F.col("n") >= min_points)
    kept = F.least(F.col("n"), F.lit(history))
    recent = (pos.where(F.col("i") >= F.col("n") - kept)
              .withColumn("i", F.col("i") - (F.col("n") - kept))
              .withColumn("n", kept))
    return recent.withColumn("m", F.least(F.lit(PERIOD), F.floor(F.col("n") / 2)).cast("int"))


def moving_average(weekly: DataFrame, by: str | Sequence[str] = (),
                   points: int = MA_POINTS, shown: int = SHOWN) -> DataFrame:
    """Trailing ``points``-point mean over the fitted history, shown for the last year.

    The mean runs over the last 104 points (partial at their start) and the
    last ``shown`` of them are returned.  Series under 26 points give none.
    """
    wk, keys = keyed(weekly, keys_of(by))
    recent = recent_points(wk, keys)
    w = Window.partitionBy(*keys).orderBy("i").rowsBetween(-(points - 1), 0)
    out = (recent.withColumn("moving_avg", F.avg("value").over(w))
           .where(F.col("i") >= F.col("n") - F.least(F.col("n"), F.lit(shown))))
    return unkeyed(out.select(*keys, "period_end", "value", "moving_avg"))


def seasonal_decompose(weekly: DataFrame, by: str | Sequence[str] = (),
                       period: int = PERIOD, min_points: int = DECOMPOSE_MIN) -> DataFrame:
    """Additive decomposition into a centred trend, a repeating season and a residual.

    * trend: centred 2 x ``period`` moving average, null for the first and
      last ``period / 2`` points;
    * seasonal: mean detrended value per position modulo ``period``, centred
      so that the ``period`` phase values sum to zero;
    * resid: observed less trend and seasonal (null where trend is).

    Every step is a window over one series; no join is needed.
    """
    half = period // 2
    wk, keys = keyed(weekly, keys_of(by))
    pos = positions(wk, keys).where(F.col("n") >= min_points)
    order = Window.partitionBy(*keys).orderBy("i")
    centred = order.rowsBetween(-half, half)
    y = F.col("value")
    inner = (F.sum(y).over(centred) - 0.5 * F.lag(y, half).over(order)
             - 0.5 * F.lead(y, half).over(order)) / period
    defined = (F.col("i") >= half) & (F.col("i") <= F.col("n") - half - 1)
    with_trend = (pos.withColumn("trend", F.when(defined, inner))
                  .withColumn("phase", F.col("i") % period))
    phase_mean = F.avg(y - F.col("trend")).over(Window.partitionBy(*keys, "phase"))
    with_phase = with_trend.withColumn("phase_mean", phase_mean)
    # Positions 0..period-1 hold each phase once, so their average is the mean phase.
    centre = F.sum(F.when(F.col("i") < period, F.col("phase_mean"))).over(
        Window.partitionBy(*keys)) / period
    out = (with_phase.withColumn("seasonal", F.col("phase_mean") - centre)
           .withColumn("resid", y - F.col("trend") - F.col("seasonal")))
    return unkeyed(out.select(*keys, "period_end", F.col("value").alias("observed"),
                              "trend", "seasonal", "resid"))
