"""Cleaning: from raw bid rows to the analysis table.

The order is part of the meaning and follows the dashboard:

1. drop rows whose rate is missing (null or NaN);
2. fill a missing distance with the median distance of the rows kept in 1;
3. fill a missing L1 bid with the same row's rate;
4. keep rows whose rate lies within the 5th and 95th percentiles of the
   rows kept in 1 (inclusive, linearly interpolated);
5. add the calendar year of the timestamp.

The statistics of steps 2 and 4 come from the whole table, never from a user
selection.  They run as one scalar subquery: a histogram of both columns'
values (combined in each task and shuffled by value, see
:mod:`lanerates.operators.quantiles`) yields three numbers that the main scan
reads as constants, so the table is read twice in all, and no join and
no driver-side collect is involved.  Exact quantiles keep one entry per
distinct value, which is small for rupee rates and kilometre counts;
:func:`approx_clean_bids` swaps in fixed-size sketches for columns with
unbounded distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanerates.functions.numeric import missing_to_null
from lanerates.operators.quantiles import median_table, quantile_table
from lanerates.sources.tables import BID_COLUMNS, MEASURE_COLUMNS

#: Columns of the cleaned bid table, in order.
CLEAN_COLUMNS = BID_COLUMNS + ["year"]

#: Inputs the price model needs on every row.
MODEL_INPUTS = ["km", "rate", "origin_state", "truck_capacity", "l1_bid"]

#: Trimming quantiles of the rate (inclusive).
TRIM_LOW, TRIM_HIGH = 0.05, 0.95


def normalize_missing(bids: DataFrame) -> DataFrame:
    """Turn every NaN in the measure columns into null; nothing else changes."""
    return bids.select(*[
        missing_to_null(c).alias(c) if c in MEASURE_COLUMNS else F.col(c)
        for c in bids.columns
    ])


def drop_missing_rate(bids: DataFrame, rate: str = "rate") -> DataFrame:
    """Step 1: NaN to null everywhere, then drop rows without a rate."""
    return normalize_missing(bids).where(F.col(rate).isNotNull())


def _median_of(df: DataFrame, column: str, approx_accuracy: int | None) -> Column:
    if approx_accuracy is None:
        return median_table(df, column, "m").select("m").scalar()
    return df.select(
        F.percentile_approx(column, F.lit(0.5), F.lit(approx_accuracy))).scalar().cast("double")


def impute_median(df: DataFrame, column: str = "km",
                  approx_accuracy: int | None = None) -> DataFrame:
    """Step 2: fill nulls of ``column`` with its median over ``df``.

    The median is one scalar subquery (exact from a value histogram, or a
    sketch with ``approx_accuracy``); every row reads it as a constant.
    """
    return df.withColumn(column, F.coalesce(F.col(column), _median_of(df, column,
                                                                         approx_accuracy)))


def fill_from_column(df: DataFrame, target: str = "l1_bid", source: str = "rate") -> DataFrame:
    """Step 3: fill nulls of ``target`` with the same row's ``source``."""
    return df.withColumn(target, F.coalesce(F.col(target), F.col(source)))


def trim_quantiles(df: DataFrame, column: str = "rate", low: float = TRIM_LOW,
                   high: float = TRIM_HIGH, approx_accuracy: int | None = None) -> DataFrame:
    """Step 4: keep rows whose ``column`` lies within its ``low``..``high`` quantiles.

    Bounds are inclusive and linearly interpolated, computed over ``df`` as
    one scalar subquery.
    """
    if approx_accuracy is None:
        table = quantile_table(df, column, {"lo": low, "hi": high})
        bounds = table.select(F.array("lo", "hi")).scalar()
    else:
        bounds = df.select(F.percentile_approx(column, F.array(F.lit(low), F.lit(high)),
                                               F.lit(approx_accuracy))).scalar()
    return df.where(F.col(column).between(bounds[0], bounds[1]))


def derive_year(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Step 5: add the calendar year of ``ts`` (null when ``ts`` is null)."""
    return df.withColumn("year", F.year(ts).cast("int"))


def _statistics(rated: DataFrame) -> Column:
    """The km median and the rate bounds (``km``, ``low``, ``high``), from one pass over ``rated``."""
    values = F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in ("km", "rate")))
    quantiles = quantile_table(rated.select(F.inline(values)), "value",
                               {"low": TRIM_LOW, "middle": 0.5, "high": TRIM_HIGH}, by=["measure"])

    def of(measure: str, name: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(name)))

    return quantiles.agg(F.struct(of("km", "middle").alias("km"), of("rate", "low").alias("low"),
                                  of("rate", "high").alias("high"))).scalar()


def clean_bids(bids: DataFrame) -> DataFrame:
    """The cleaned bid table: exact median fill and exact p5/p95 trimming.

    One output row per kept input row; repeats are kept, text is untouched.
    Columns keep their input order (the bid table's, or a workbook load's
    ``source_path`` and ``sheet_row``), followed by ``year``.
    """
    rated = drop_missing_rate(bids)
    found = _statistics(rated)
    filled = fill_from_column(rated.withColumn("km", F.coalesce("km", found["km"])), "l1_bid", "rate")
    return derive_year(filled.where(F.col("rate").between(found["low"], found["high"])))


def approx_clean_bids(bids: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As :func:`clean_bids`, with Greenwald-Khanna sketches for the quantiles.

    ``accuracy`` bounds the rank error to about ``1 / accuracy`` of the rows;
    the default keeps each statistic within a quarter of a percentile of the
    exact one, whatever the number of distinct values.
    """
    rated = drop_missing_rate(bids)
    filled = fill_from_column(impute_median(rated, "km", accuracy), "l1_bid", "rate")
    return derive_year(trim_quantiles(filled, "rate", approx_accuracy=accuracy))


def complete_cases(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with every price-model input present."""
    return clean.na.drop(subset=list(columns or MODEL_INPUTS))
