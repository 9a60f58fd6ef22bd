"""Equal-width bins: the rate histogram and the distance segments.

Bin edges come from the global minimum and maximum, computed as scalar
subqueries (one partial aggregate per task, no join).  Each row's bin is
arithmetic on those constants: a first guess by division, clamped to the
valid range, then corrected by one against the exact edge values, so that
rounding in the division can never put a value on the wrong side of an edge.
Only the per-bin counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanerates.functions.numeric import round_half_even
from lanerates.operators.quantiles import median_table

RATE_BINS = 50
DISTANCE_BINS = 10
#: Share of the range by which the first right-closed edge is lowered.
EDGE_LOWERING = 0.001
#: Decimals (significant digits below 1) used in interval labels.
LABEL_PRECISION = 3


def _clamp(c: Column, n: int) -> Column:
    return F.least(F.greatest(c, F.lit(0)), F.lit(n - 1))


def _bounds(df: DataFrame, value: str) -> Column:
    """One scalar subquery: ``struct(lo, hi)`` of the column over the whole frame."""
    return df.select(F.struct(F.min(value).alias("lo"), F.max(value).alias("hi"))).scalar()


def _histogram_geometry(df: DataFrame, bounds: Column, bins: int) -> DataFrame:
    """Add ``__lo`` and ``__width``; a constant column widens to ``v ± 0.5``."""
    g = df.withColumn("__g", bounds)
    lo, hi = F.col("__g.lo"), F.col("__g.hi")
    same = lo == hi
    g = g.withColumn("__lo", F.when(same, lo - 0.5).otherwise(lo)).withColumn(
        "__hi", F.when(same, hi + 0.5).otherwise(hi))
    return g.withColumn("__width", (F.col("__hi") - F.col("__lo")) / bins)


def rate_histogram(clean: DataFrame, value: str = "rate", bins: int = RATE_BINS) -> DataFrame:
    """Counts in ``bins`` equal-width, left-closed bins; the last also holds the maximum.

    A constant column widens to ``[v - 0.5, v + 0.5]``.  Empty bins are kept
    (zero trips); empty input gives no rows.
    """
    bounds = _bounds(clean, value)
    x = F.col(value)
    lo, width = F.col("__lo"), F.col("__width")

    def edge(i: Column) -> Column:
        return lo + i * width

    rows = _histogram_geometry(clean.where(x.isNotNull()).select(value), bounds, bins)
    rows = rows.withColumn("__guess", _clamp(F.floor((x - lo) / width).cast("int"), bins))
    guess = F.col("__guess")
    idx = (F.when(x < edge(guess), guess - 1)
           .when((x >= edge(guess + 1)) & (guess != bins - 1), guess + 1)
           .otherwise(guess))
    counts = rows.select(idx.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("trips"))
    frame = clean.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    frame = _histogram_geometry(frame, bounds, bins).where(F.col("__g.lo").isNotNull())
    b = F.col("bin")
    return (frame.join(F.broadcast(counts), "bin", "left")
            .select(b, edge(b).alias("bin_lo"), edge(b + 1).alias("bin_hi"),
                    ((edge(b) + edge(b + 1)) / 2).alias("mid"),
                    F.coalesce(F.col("trips"), F.lit(0)).cast("long").alias("trips")))


def _interval_text(x: Column) -> Column:
    """An edge rounded like an interval label and printed in shortest form."""
    digits = F.when((F.abs(x) < 1) & (x != 0),
                    F.lit(LABEL_PRECISION - 1) - F.floor(F.log10(F.abs(x))))\
        .otherwise(F.lit(LABEL_PRECISION))
    rounded = F.when(x == 0, x).otherwise(round_half_even(x, digits))
    text = F.regexp_replace(rounded.cast("decimal(38,12)").cast("string"), "0+$", "")
    return F.when(text.endswith("."), F.concat(text, F.lit("0"))).otherwise(text)


def interval_label(lo: Column, hi: Column) -> Column:
    """``(lo, hi]`` with both edges rounded to three places (``(640.0, 1043.5]``)."""
    return F.concat(F.lit("("), _interval_text(lo), F.lit(", "), _interval_text(hi), F.lit("]"))


def with_distance_bin(clean: DataFrame, value: str = "km",
                      bins: int = DISTANCE_BINS) -> DataFrame:
    """Add ``bin``, ``bin_lo``, ``bin_hi`` for right-closed equal-width bins.

    Edges are ``lo + i * step`` with the first lowered by 0.1% of the range
    so that the minimum falls inside.  A constant column spreads the bins
    over ``v ± 0.1% |v|`` (``± 0.001`` at zero) instead.
    """
    x = F.col(value)
    g = clean.where(x.isNotNull()).withColumn("__g", _bounds(clean, value))
    raw_lo, raw_hi = F.col("__g.lo"), F.col("__g.hi")
    same = raw_lo == raw_hi
    pad = F.when(raw_lo == 0, F.lit(0.001))
    g = (g.withColumn("__same", same)
         .withColumn("__base", F.when(same, raw_lo - F.coalesce(pad, F.abs(raw_lo) * EDGE_LOWERING))
                     .otherwise(raw_lo))
         .withColumn("__top", F.when(same, raw_hi + F.coalesce(pad, F.abs(raw_hi) * EDGE_LOWERING))
                     .otherwise(raw_hi)))
    base, top = F.col("__base"), F.col("__top")
    g = (g.withColumn("__step", (top - base) / bins)
         .withColumn("__first", F.when(F.col("__same"), base)
                     .otherwise(base - (top - base) * EDGE_LOWERING)))
    step, first = F.col("__step"), F.col("__first")

    def edge(i: Column) -> Column:
        return F.when(i == 0, first).when(i == bins, top).otherwise(base + i * step)

    g = g.withColumn("__guess", _clamp((F.ceil((x - base) / step) - 1).cast("int"), bins))
    guess = F.col("__guess")
    idx = (F.when((x <= edge(guess)) & (guess > 0), guess - 1)
           .when((x > edge(guess + 1)) & (guess < bins - 1), guess + 1)
           .otherwise(guess))
    binned = g.withColumn("bin", idx)
    b = F.col("bin")
    binned = binned.withColumn("bin_lo", edge(b)).withColumn("bin_hi", edge(b + 1))
    return binned.drop(*[c for c in binned.columns if c.startswith("__")])


def distance_bins(clean: DataFrame, value: str = "km", bins: int = DISTANCE_BINS) -> DataFrame:
    """Trips per non-empty distance bin, with the bin's edges and label."""
    binned = with_distance_bin(clean, value, bins)
    return (binned.groupBy("bin", "bin_lo", "bin_hi").agg(F.count(F.lit(1)).alias("trips"))
            .select("bin", "bin_lo", "bin_hi",
                    interval_label(F.col("bin_lo"), F.col("bin_hi")).alias("label"), "trips"))


def rate_by_distance(clean: DataFrame, value: str = "km", measure: str = "rate",
                     bins: int = DISTANCE_BINS) -> DataFrame:
    """Mean rate per distance bin with its standard error and 95% half-width.

    The standard error is the sample standard deviation over the square root
    of the count, null for a one-row bin.
    """
    binned = with_distance_bin(clean, value, bins)
    agg = binned.groupBy("bin", "bin_lo", "bin_hi").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(measure).alias("mean_rate"),
        F.stddev_samp(measure).alias("sd"),
    )
    sem = F.col("sd") / F.sqrt(F.col("trips").cast("double"))
    return agg.select(
        "bin", interval_label(F.col("bin_lo"), F.col("bin_hi")).alias("label"), "trips",
        "mean_rate", sem.alias("sem"), (sem * 1.96).alias("ci95"))


def rate_by_capacity_and_distance(clean: DataFrame, value: str = "km", measure: str = "rate",
                                  bins: int = DISTANCE_BINS) -> DataFrame:
    """Trips and exact median rate per capacity label and distance bin.

    Bins are those of :func:`distance_bins` over the whole input; only
    non-empty (label, bin) cells appear.  The median comes from a value
    histogram, so a dominant label spreads over every reducer.
    """
    binned = with_distance_bin(clean, value, bins).where(F.col("truck_capacity").isNotNull())
    keys = ["truck_capacity", "bin", "bin_lo", "bin_hi"]
    table = median_table(binned, measure, "median_rate", keys, "trips")
    return table.select("truck_capacity", "bin",
                        interval_label(F.col("bin_lo"), F.col("bin_hi")).alias("label"),
                        "trips", "median_rate")
