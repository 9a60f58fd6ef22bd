"""Twelve-week forecasts of weekly series, with bands and an outlook.

Every forecast reads only the last 104 points of a series, and only series
with at least 26 points.  The season length ``m`` is half the points used,
at most 52, so short series use a shorter "season".

* :func:`linear_seasonal_forecast` -- straight-line trend plus the residuals
  of the last cycle; pure window aggregates and a filter.
* :func:`holt_winters_fixed` -- additive Holt-Winters with given smoothing
  and the classical start values.  The recursion runs inside the JVM as an
  ``aggregate`` fold over each series' sorted points (at most 104), so no
  row ever leaves whole-stage execution for Python.
* :func:`holt_winters_forecast` -- smoothing and start values estimated per
  series (see :mod:`lanerates.operators.holt_winters`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanerates.operators.series import (
    keyed,
    keys_of,
    positions,
    recent_points,
    spread_by_key,
    unkeyed,
)
from lanerates.session import cut_lineage

STEPS = 12
#: Normal quantiles of the 95% and 50% bands.
Z95, Z50 = 1.96, 0.67


def band_columns(forecast: Column, sigma: Column) -> list[Column]:
    """95% and 50% bands of constant width; only lower bounds are floored at 0."""
    return [
        F.greatest(forecast - Z95 * sigma, F.lit(0.0)).alias("lower95"),
        (forecast + Z95 * sigma).alias("upper95"),
        F.greatest(forecast - Z50 * sigma, F.lit(0.0)).alias("lower50"),
        (forecast + Z50 * sigma).alias("upper50"),
    ]


def linear_seasonal_forecast(weekly: DataFrame, by: str | Sequence[str] = (),
                             steps: int = STEPS, with_method: bool = True,
                             with_current: bool = False) -> DataFrame:
    """Forecast ``a + b * t`` plus the residual one season before each step.

    The line is fitted by least squares over the last ``n`` points; the
    residuals of the last ``m`` points are repeated forward (``m >= 13``, so
    twelve steps never wrap), and the band width is the population standard
    deviation of all residuals.  Everything is a window over one series.
    ``with_current`` adds each series' last observed value, which is all an
    outlook needs besides the forecasts (see :func:`outlook_from_forecast`).
    """
    wk, keys = keyed(weekly, keys_of(by))
    recent = recent_points(wk, keys).withColumn("t", F.col("i").cast("double"))
    whole = Window.partitionBy(*keys)
    fit = (recent.withColumn("a", F.regr_intercept("value", "t").over(whole))
           .withColumn("b", F.regr_slope("value", "t").over(whole))
           .withColumn("last", F.max("period_end").over(whole))
           .withColumn("current", F.max_by("value", "i").over(whole)))
    resid = fit.withColumn("e", F.col("value") - (F.col("a") + F.col("b") * F.col("t")))
    resid = resid.withColumn("sigma", F.stddev_pop("e").over(whole))
    start = F.col("n") - F.col("m")
    ahead = resid.where((F.col("i") >= start) & (F.col("i") < start + steps))
    step = (F.col("i") - start + 1).cast("int")
    forecast = F.col("a") + F.col("b") * (F.col("n") + step - 1) + F.col("e")
    out = ahead.select(*keys, step.alias("step"),
                       F.date_add("last", step * 7).alias("period_end"),
                       forecast.alias("forecast"), "sigma", "current")
    cols = [*keys, "step", "period_end", "forecast",
            *band_columns(F.col("forecast"), F.col("sigma"))]
    if with_method:
        cols.append(F.lit("linear").alias("method"))
    if with_current:
        cols.append("current")
    return unkeyed(out.select(*cols))


def _mean(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x) / F.size(arr)


def holt_winters_state(weekly: DataFrame, by: str | Sequence[str] = (), alpha: float = 0.3,
                       beta: float = 0.1, gamma: float = 0.2,
                       steps: int = STEPS) -> DataFrame:
    """Run additive Holt-Winters with fixed smoothing over each series.

    Start values: level = mean of the first season, slope = difference of
    the first two season means over ``m``, seasonals = first season less the
    level.  Returns one row per series and step with ``period_end``,
    ``forecast``, ``sse`` and ``sigma`` (population standard deviation of the
    one-step residuals, from running sums).

    Each series is gathered as an array of at most 104 points, a bound that
    does not grow with the bid table.
    """
    wk, keys = keyed(weekly, keys_of(by))
    recent = recent_points(spread_by_key(wk, keys), keys)
    series = (recent.groupBy(*keys)
              .agg(F.array_sort(F.collect_list(F.struct("i", "value"))).alias("pts"),
                   F.max("period_end").alias("last"))
              .withColumn("y", F.transform("pts", lambda p: p["value"]))
              .withColumn("n", F.size("y"))
              .withColumn("m", F.least(F.lit(52), F.floor(F.col("n") / 2)).cast("int")))
    first = F.slice("y", F.lit(1), F.col("m"))
    second = F.slice("y", F.col("m") + 1, F.col("m"))
    series = (series.withColumn("l0", _mean(first))
              .withColumn("b0", (_mean(second) - F.col("l0")) / F.col("m"))
              .withColumn("s0", F.transform(first, lambda x: x - F.col("l0"))))

    init = F.struct(F.col("l0").alias("l"), F.col("b0").alias("b"), F.col("s0").alias("s"),
                    F.lit(0.0).alias("r_sum"), F.lit(0.0).alias("r_sq"))

    def update(acc: Column, t: Column) -> Column:
        y_t = F.element_at(F.col("y"), t + 1)
        s_prev = F.element_at(acc["s"], t + 1)
        level, slope = acc["l"], acc["b"]
        fitted = level + slope + s_prev
        new_level = alpha * (y_t - s_prev) + (1 - alpha) * (level + slope)
        new_slope = beta * (new_level - level) + (1 - beta) * slope
        new_season = gamma * (y_t - level - slope) + (1 - gamma) * s_prev
        resid = y_t - fitted
        return F.struct(new_level.alias("l"), new_slope.alias("b"),
                        F.concat(acc["s"], F.array(new_season)).alias("s"),
                        (acc["r_sum"] + resid).alias("r_sum"),
                        (acc["r_sq"] + resid * resid).alias("r_sq"))

    n = F.col("n")

    def finish(acc: Column) -> Column:
        mean_r = acc["r_sum"] / n
        sigma = F.sqrt(F.greatest(acc["r_sq"] / n - mean_r * mean_r, F.lit(0.0)))
        # Seasonal index k (from -m) sits at array position k + m; step h uses s[n-1+h-m].
        return F.transform(F.sequence(F.lit(1), F.lit(steps)), lambda h: F.struct(
            h.alias("step"),
            (acc["l"] + h * acc["b"] + F.element_at(acc["s"], n + h)).alias("forecast"),
            acc["r_sq"].alias("sse"), sigma.alias("sigma")))

    # The fold feeds only the generator, so the optimiser cannot copy it into
    # several projections: it runs once per series.
    rows = F.aggregate(F.sequence(F.lit(0), n - 1), init, update, finish)
    return series.select(*keys, "last", F.inline(rows)).select(
        *keys, F.col("step").cast("int").alias("step"),
        F.date_add("last", F.col("step") * 7).alias("period_end"), "forecast", "sse", "sigma")


def holt_winters_fixed(weekly: DataFrame, by: str | Sequence[str] = (), alpha: float = 0.3,
                       beta: float = 0.1, gamma: float = 0.2, steps: int = STEPS) -> DataFrame:
    """Twelve forecasts per series with the in-sample sum of squared residuals."""
    wk, keys = keyed(weekly, keys_of(by))
    out = holt_winters_state(wk, keys, alpha, beta, gamma, steps)
    return unkeyed(out.select(*keys, "step", "period_end", "forecast", "sse"))


def forecast_bands(weekly: DataFrame, by: str | Sequence[str] = (), alpha: float = 0.3,
                   beta: float = 0.1, gamma: float = 0.2, steps: int = STEPS) -> DataFrame:
    """The fixed Holt-Winters forecast with its 95% and 50% bands."""
    wk, keys = keyed(weekly, keys_of(by))
    out = holt_winters_state(wk, keys, alpha, beta, gamma, steps)
    return unkeyed(out.select(*keys, "step", "forecast",
                              *band_columns(F.col("forecast"), F.col("sigma"))))


def _outlook_columns(current: Column, final: Column, threshold: float) -> list[Column]:
    """Percent change to the last step, and its name.

    Above ``threshold`` percent is Rising, below minus it Falling, anything
    else (including a change that cannot be computed) Stable.
    """
    change = F.try_divide(final - current, current) * 100
    outlook = (F.when(change > threshold, "Rising").when(change < -threshold, "Falling")
               .otherwise("Stable"))
    return [change.alias("change_pct"), outlook.alias("outlook")]


def outlook_from_forecast(forecast: DataFrame, by: str | Sequence[str] = (),
                          threshold: float = 3.0) -> DataFrame:
    """One outlook row per series from forecast rows carrying ``current``.

    A single grouping of the (at most twelve) forecast rows per series; the
    weekly series is not read again.
    """
    fc, keys = keyed(forecast, keys_of(by))
    per_series = fc.groupBy(*keys).agg(
        F.max("current").alias("current"), F.max_by("forecast", "step").alias("final"),
        F.max("forecast").alias("forecast_high"), F.min("forecast").alias("forecast_low"))
    return unkeyed(per_series.select(
        *keys, "current", *_outlook_columns(F.col("current"), F.col("final"), threshold),
        "forecast_high", "forecast_low"))


def with_outlook(forecast: DataFrame, by: str | Sequence[str],
                 threshold: float = 3.0) -> DataFrame:
    """Add the outlook columns to forecast rows that carry their series' ``current`` value.

    A window over each series' twelve rows finds the last step's forecast,
    so the outlook needs neither a join nor a second pass over the fit.
    """
    keys = keys_of(by)
    w = Window.partitionBy(*keys)
    final = F.max_by("forecast", "step").over(w)
    return forecast.select("*", *_outlook_columns(F.col("current"), final, threshold))


def backtest_forecasts(weekly: DataFrame, by: str | Sequence[str] = (),
                       horizon: int = STEPS) -> DataFrame:
    """Forecast error per series and method on the last ``horizon`` points held out.

    Each series is cut before its last ``horizon`` points (positions, as
    everywhere); the straight-line-plus-last-cycle and the fixed-smoothing
    Holt-Winters forecasts are made from the rest and compared step by step
    with the held-out values.  Series need ``26 + horizon`` points.  Returns
    ``steps``, ``mae``, ``mape`` (mean absolute percentage error, skipping
    zero actuals) and ``rmse`` per series and method.

    The positioned weekly series feeds three branches (two training inputs
    and the held-out values), so it is stored once in the shared work folder
    (an eager step) instead of being recomputed from the bids three times.
    """
    wk, keys = keyed(weekly, keys_of(by))
    pos = cut_lineage(positions(spread_by_key(wk, keys), keys))
    cut = F.col("n") - horizon
    train = pos.where(F.col("i") < cut).select(*keys, "period_end", "value")
    actual = pos.where(F.col("i") >= cut).select(
        *keys, (F.col("i") - cut + 1).cast("int").alias("step"), F.col("value").alias("actual"))
    linear = (linear_seasonal_forecast(train, keys, with_method=False)
              .select(*keys, "step", "forecast", F.lit("linear").alias("method")))
    fixed = (holt_winters_fixed(train, keys)
             .select(*keys, "step", "forecast", F.lit("holt_winters_fixed").alias("method")))
    err = F.col("forecast") - F.col("actual")
    scored = linear.unionByName(fixed).join(actual, [*keys, "step"], "inner")
    out = scored.groupBy(*keys, "method").agg(
        F.count(F.lit(1)).alias("steps"),
        F.avg(F.abs(err)).alias("mae"),
        (F.avg(F.try_divide(F.abs(err), F.abs(F.col("actual")))) * 100).alias("mape"),
        F.sqrt(F.avg(err * err)).alias("rmse"))
    return unkeyed(out)
