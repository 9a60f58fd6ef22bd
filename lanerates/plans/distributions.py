"""Jobs for rate and distance distributions, correlations and the insights tab."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanerates.operators import binning, correlation
from lanerates.operators import summaries as ops
from lanerates.operators.geo import map_state_names as map_names
from lanerates.operators.geo import state_volume_dense as dense_volume
from lanerates.plans.common import cleaned, with_clean
from lanerates.sources.tables import read_bids, read_state_names, read_states


def rate_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty equal-width rate bins with counts and midpoints, empty bins kept."""
    return binning.rate_histogram(cleaned(spark, folder))


RATE_HISTOGRAM_SQL = with_clean("""
, bounds AS (
  SELECT CASE WHEN min(rate) = max(rate) THEN min(rate) - 0.5 ELSE min(rate) END AS lo,
         CASE WHEN min(rate) = max(rate) THEN max(rate) + 0.5 ELSE max(rate) END AS hi
  FROM clean_bids
), geometry AS (SELECT lo, (hi - lo) / 50 AS width FROM bounds WHERE lo IS NOT NULL
), guessed AS (
  SELECT c.rate, g.lo, g.width,
         least(greatest(CAST(floor((c.rate - g.lo) / g.width) AS INTEGER), 0), 49) AS guess
  FROM clean_bids c, geometry g
), assigned AS (
  SELECT CASE WHEN rate < lo + guess * width THEN guess - 1
              WHEN rate >= lo + (guess + 1) * width AND guess <> 49 THEN guess + 1
              ELSE guess END AS bin
  FROM guessed
), counts AS (SELECT bin, count(*) AS trips FROM assigned GROUP BY bin)
SELECT CAST(b.bin AS INTEGER) AS bin, g.lo + b.bin * g.width AS bin_lo,
       g.lo + (b.bin + 1) * g.width AS bin_hi,
       ((g.lo + b.bin * g.width) + (g.lo + (b.bin + 1) * g.width)) / 2 AS mid,
       coalesce(c.trips, 0) AS trips
FROM geometry g, (SELECT range AS bin FROM range(50)) b
LEFT JOIN counts c ON c.bin = b.bin
""")


_DISTANCE_BINS_CTE = """
, kbounds AS (SELECT min(km) AS lo, max(km) AS hi FROM clean_bids
), kgeom AS (
  SELECT CASE WHEN lo = hi THEN lo - CASE WHEN lo = 0 THEN 0.001 ELSE abs(lo) * 0.001 END
              ELSE lo END AS base,
         CASE WHEN lo = hi THEN hi + CASE WHEN hi = 0 THEN 0.001 ELSE abs(hi) * 0.001 END
              ELSE hi END AS top,
         lo = hi AS same
  FROM kbounds WHERE lo IS NOT NULL
), kedges AS (
  SELECT base, top, (top - base) / 10 AS step,
         CASE WHEN same THEN base ELSE base - (top - base) * 0.001 END AS first
  FROM kgeom
), kguess AS (
  SELECT c.*, e.base, e.top, e.step, e.first,
         least(greatest(CAST(ceil((c.km - e.base) / e.step) AS INTEGER) - 1, 0), 9) AS guess
  FROM clean_bids c, kedges e WHERE c.km IS NOT NULL
), kedge_of AS (
  SELECT *,
         CASE WHEN guess = 0 THEN first ELSE base + guess * step END AS e_lo,
         CASE WHEN guess + 1 = 10 THEN top ELSE base + (guess + 1) * step END AS e_hi
  FROM kguess
), kbinned AS (
  SELECT *, CASE WHEN km <= e_lo AND guess > 0 THEN guess - 1
                 WHEN km > e_hi AND guess < 9 THEN guess + 1
                 ELSE guess END AS bin
  FROM kedge_of
), kfinal AS (
  SELECT *, CASE WHEN bin = 0 THEN first ELSE base + bin * step END AS bin_lo,
            CASE WHEN bin + 1 = 10 THEN top ELSE base + (bin + 1) * step END AS bin_hi
  FROM kbinned
)
"""


def _label_sql(x: str) -> str:
    digits = (f"CASE WHEN abs({x}) < 1 AND {x} <> 0 THEN 2 - CAST(floor(log10(abs({x}))) "
              f"AS INTEGER) ELSE 3 END")
    rounded = f"CASE WHEN {x} = 0 THEN {x} ELSE round_even({x}, {digits}) END"
    return f"CAST({rounded} AS VARCHAR)"


_LABEL = f"'(' || {_label_sql('bin_lo')} || ', ' || {_label_sql('bin_hi')} || ']'"


def distance_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Ten right-closed km bins with labels and trip counts."""
    return binning.distance_bins(cleaned(spark, folder))


DISTANCE_BINS_SQL = with_clean(_DISTANCE_BINS_CTE + f"""
SELECT CAST(bin AS INTEGER) AS bin, bin_lo, bin_hi, {_LABEL} AS label, count(*) AS trips
FROM kfinal GROUP BY bin, bin_lo, bin_hi
""")


def rate_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rate, standard error and 95% half-width per distance bin."""
    return binning.rate_by_distance(cleaned(spark, folder))


RATE_BY_DISTANCE_SQL = with_clean(_DISTANCE_BINS_CTE + f"""
SELECT CAST(bin AS INTEGER) AS bin, {_LABEL} AS label, count(*) AS trips,
       avg(rate) AS mean_rate, stddev_samp(rate) / sqrt(count(*)) AS sem,
       1.96 * stddev_samp(rate) / sqrt(count(*)) AS ci95
FROM kfinal GROUP BY bin, bin_lo, bin_hi
""")


def capacity_distance_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Median rate per capacity label and distance bin."""
    return binning.rate_by_capacity_and_distance(cleaned(spark, folder))


CAPACITY_DISTANCE_MATRIX_SQL = with_clean(_DISTANCE_BINS_CTE + f"""
SELECT truck_capacity, CAST(bin AS INTEGER) AS bin, {_LABEL} AS label, count(*) AS trips,
       median(rate) AS median_rate
FROM kfinal WHERE truck_capacity IS NOT NULL
GROUP BY truck_capacity, bin, bin_lo, bin_hi
""")


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise-complete Pearson r among distance, rate and the three bids."""
    return correlation.correlation_matrix(cleaned(spark, folder))


def _pearson_sql(a: str, b: str) -> str:
    return (f"CASE WHEN regr_sxx({b}, {a}) * regr_syy({b}, {a}) > 0 "
            f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END")


_CORR_COLS = ["km", "rate", "l1_bid", "l2_bid", "l3_bid"]

CORRELATION_MATRIX_SQL = with_clean("\n UNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_pearson_sql(a, b)} AS r FROM clean_bids"
    for a in _CORR_COLS for b in _CORR_COLS))


def distance_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of distance and rate."""
    return correlation.distance_correlation(cleaned(spark, folder))


DISTANCE_CORRELATION_SQL = with_clean(
    f"SELECT regr_count(rate, km) AS n, {_pearson_sql('km', 'rate')} AS r FROM clean_bids")


def distance_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares rupees per 100 km and intercept."""
    return correlation.distance_slope(cleaned(spark, folder))


DISTANCE_SLOPE_SQL = with_clean("""
SELECT CASE WHEN regr_sxx(rate, km) > 0 THEN 100 * regr_sxy(rate, km) / regr_sxx(rate, km) END
         AS per_100km,
       CASE WHEN regr_sxx(rate, km) > 0
            THEN regr_avgy(rate, km) - regr_sxy(rate, km) / regr_sxx(rate, km) * regr_avgx(rate, km)
       END AS intercept
FROM clean_bids
""")


def fleet_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean distance, median rate, year span and active origins."""
    return ops.fleet_summary(cleaned(spark, folder))


FLEET_SUMMARY_SQL = with_clean("""
SELECT avg(km) AS mean_km, median(rate) AS median_rate,
       CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year,
       count(DISTINCT origin_state) AS active_states
FROM clean_bids
""")


def insights_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The insights tab in one row."""
    return ops.insights_summary(cleaned(spark, folder))


INSIGHTS_SUMMARY_SQL = with_clean(f"""
SELECT {_pearson_sql('km', 'rate')} AS r,
       CASE WHEN regr_sxx(rate, km) > 0 THEN 100 * regr_sxy(rate, km) / regr_sxx(rate, km) END
         AS per_100km,
       avg(km) AS mean_km, median(rate) AS median_rate,
       CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year,
       count(DISTINCT origin_state) AS active_states
FROM clean_bids
""")


def map_state_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every origin spelling in the raw bids and its display name, if any."""
    return map_names(read_bids(spark, folder), read_state_names(spark, folder))


MAP_STATE_NAMES_SQL = """
SELECT o.origin_state, n.state_name
FROM (SELECT DISTINCT origin_state FROM freight_bids WHERE origin_state IS NOT NULL) o
LEFT JOIN state_names n ON n.raw_name = o.origin_state
"""


def state_volume_dense(spark: SparkSession, folder: str) -> DataFrame:
    """Trips for all states and union territories, zero where none map."""
    return dense_volume(cleaned(spark, folder), read_states(spark, folder),
                        read_state_names(spark, folder))


STATE_VOLUME_DENSE_SQL = with_clean("""
, mapped AS (
  SELECT n.state_name, count(*) AS volume
  FROM clean_bids c JOIN state_names n ON n.raw_name = c.origin_state
  GROUP BY n.state_name
)
SELECT s.state_name, coalesce(m.volume, 0) AS volume
FROM states s LEFT JOIN mapped m ON m.state_name = s.state_name
""")
