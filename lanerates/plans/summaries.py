"""Jobs for the headline figures, rankings, routes and the data tab."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanerates.functions.text import route_key as route_expr
from lanerates.operators import quality
from lanerates.operators import summaries as ops
from lanerates.operators.selection import filter_selection
from lanerates.plans.common import EXAMPLE_STATES, EXAMPLE_YEARS, cleaned, with_clean
from lanerates.sources.tables import read_bids

APPROX_ACCURACY = 10_000


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline KPIs of the cleaned bids."""
    return ops.kpi_summary(cleaned(spark, folder))


_KPI_SELECT = """
SELECT count(*) AS records, avg(rate) AS avg_rate, median(km) AS median_km,
       min(km) AS min_km, max(km) AS max_km,
       count(DISTINCT origin_state) AS states, count(DISTINCT delivery_pincode) AS pincodes,
       count(DISTINCT truck_capacity) AS capacities,
       CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year
"""

KPI_SUMMARY_SQL = with_clean(_KPI_SELECT + "FROM clean_bids")


def selection_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline KPIs of the example selection (statistics of the whole table)."""
    chosen = filter_selection(cleaned(spark, folder), EXAMPLE_YEARS, EXAMPLE_STATES)
    return ops.kpi_summary(chosen)


SELECTION_KPIS_SQL = with_clean(_KPI_SELECT + """FROM clean_bids
WHERE year IN (2021, 2024) AND origin_state IN ('KORVANA', 'OSTARA', 'Korvana')""")


def kpi_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Headline KPIs per origin."""
    return ops.kpi_summary(cleaned(spark, folder), by="origin_state")


KPI_BY_STATE_SQL = with_clean("""
SELECT origin_state, count(*) AS records, avg(rate) AS avg_rate, median(km) AS median_km,
       min(km) AS min_km, max(km) AS max_km,
       count(DISTINCT delivery_pincode) AS pincodes, count(DISTINCT truck_capacity) AS capacities,
       CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year
FROM clean_bids WHERE origin_state IS NOT NULL GROUP BY origin_state
""")


def approx_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline KPIs with a sketch median and approximate distinct counts."""
    return ops.approx_kpi_summary(cleaned(spark, folder), APPROX_ACCURACY)


def report_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The headline KPIs as printed texts."""
    return ops.report_labels(ops.kpi_summary(cleaned(spark, folder)))


REPORT_LABELS_SQL = with_clean("""
, kpi AS (""" + _KPI_SELECT + """FROM clean_bids)
SELECT format('{:,}', records) AS records_label,
       '₹' || format('{:,.0f}', avg_rate) AS avg_rate_label,
       format('{:.0f}', min_km) || '–' || format('{:.0f}', max_km) || ' km' AS distance_label,
       format('{:,}', pincodes) AS pincodes_label,
       CAST(first_year AS VARCHAR) || '–' || CAST(last_year AS VARCHAR) AS years_label
FROM kpi
""")


def volume_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per origin."""
    return ops.volume_by_state(cleaned(spark, folder))


VOLUME_BY_STATE_SQL = with_clean("""
SELECT origin_state, count(rate) AS trips FROM clean_bids
WHERE origin_state IS NOT NULL GROUP BY origin_state
""")


def top_states(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve busiest origins."""
    return ops.top_states(cleaned(spark, folder))


TOP_STATES_SQL = with_clean("""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, origin_state) AS INTEGER) AS rank,
       origin_state, trips
FROM (SELECT origin_state, count(rate) AS trips FROM clean_bids
      WHERE origin_state IS NOT NULL GROUP BY origin_state)
ORDER BY trips DESC, origin_state LIMIT 12
""")


def median_by_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Median rate per capacity label."""
    return ops.median_by_capacity(cleaned(spark, folder))


MEDIAN_BY_CAPACITY_SQL = with_clean("""
SELECT truck_capacity, median(rate) AS median_rate FROM clean_bids
WHERE truck_capacity IS NOT NULL GROUP BY truck_capacity
""")


def approx_median_by_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch median rate per capacity label."""
    return ops.median_by_capacity(cleaned(spark, folder), approx_accuracy=APPROX_ACCURACY)


def median_by_capacity_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and median rate per origin and capacity label."""
    return ops.median_by_capacity(cleaned(spark, folder), by="origin_state", with_trips=True)


MEDIAN_BY_CAPACITY_BY_STATE_SQL = with_clean("""
SELECT origin_state, truck_capacity, count(*) AS trips, median(rate) AS median_rate
FROM clean_bids WHERE origin_state IS NOT NULL AND truck_capacity IS NOT NULL
GROUP BY origin_state, truck_capacity
""")


def top_capacities(spark: SparkSession, folder: str) -> DataFrame:
    """The ten capacity labels with the highest median rate."""
    return ops.top_capacities(cleaned(spark, folder))


TOP_CAPACITIES_SQL = with_clean("""
SELECT CAST(row_number() OVER (ORDER BY median_rate DESC, truck_capacity) AS INTEGER) AS rank,
       truck_capacity, median_rate
FROM (SELECT truck_capacity, median(rate) AS median_rate FROM clean_bids
      WHERE truck_capacity IS NOT NULL GROUP BY truck_capacity)
ORDER BY median_rate DESC, truck_capacity LIMIT 10
""")


def route_key(spark: SparkSession, folder: str) -> DataFrame:
    """The route label of every raw bid row."""
    return read_bids(spark, folder).select("bid_id", "file_id", route_expr().alias("route"))


ROUTE_KEY_SQL = """
SELECT bid_id, file_id, origin_state || ' → ' || split_part(delivery_location, ',', 1) AS route
FROM freight_bids
"""


def route_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean rate per route."""
    return ops.route_stats(cleaned(spark, folder))


ROUTE_STATS_SQL = with_clean("""
SELECT route, count(*) AS trips, avg(rate) AS mean_rate FROM routed
WHERE route IS NOT NULL GROUP BY route
""")


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The eight busiest routes with their mean rate."""
    return ops.top_routes(cleaned(spark, folder))


TOP_ROUTES_SQL = with_clean("""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, route) AS INTEGER) AS rank,
       route, trips, mean_rate
FROM (SELECT route, count(*) AS trips, avg(rate) AS mean_rate FROM routed
      WHERE route IS NOT NULL GROUP BY route)
ORDER BY trips DESC, route LIMIT 8
""")


def top_routes_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """The eight busiest routes out of every origin."""
    return ops.top_routes(cleaned(spark, folder), by="origin_state")


TOP_ROUTES_BY_STATE_SQL = with_clean("""
SELECT origin_state, rank, route, trips, mean_rate FROM (
  SELECT origin_state, route, trips, mean_rate,
         CAST(row_number() OVER (PARTITION BY origin_state ORDER BY trips DESC, route)
              AS INTEGER) AS rank
  FROM (SELECT origin_state, route, count(*) AS trips, avg(rate) AS mean_rate FROM routed
        WHERE route IS NOT NULL GROUP BY origin_state, route))
WHERE rank <= 8
""")


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Percent missing per column of the cleaned table."""
    return quality.missing_profile(cleaned(spark, folder))


_PROFILED = ["bid_id", "ts", "rate", "km", "l1_bid", "l2_bid", "l3_bid", "origin_state",
             "delivery_location", "delivery_pincode", "truck_capacity", "file_id", "year"]

MISSING_PROFILE_SQL = with_clean(
    ", counts AS (\n" + "\nUNION ALL\n".join(
        f"  SELECT '{c}' AS column_name, count(*) - count({c}) AS missing, count(*) AS n_rows "
        f"FROM clean_bids" for c in _PROFILED) + "\n)\n" + """
SELECT CAST(row_number() OVER (ORDER BY missing_pct DESC NULLS LAST, column_name) AS INTEGER)
         AS rank, column_name, missing_pct
FROM (SELECT column_name,
             CASE WHEN n_rows = 0 THEN NULL ELSE missing * 100.0 / n_rows END AS missing_pct
      FROM counts)
""")


def preview_earliest(spark: SparkSession, folder: str) -> DataFrame:
    """The 30 earliest cleaned bids."""
    return quality.preview_earliest(cleaned(spark, folder))


PREVIEW_EARLIEST_SQL = with_clean("""
SELECT CAST(row_number() OVER (ORDER BY ts ASC NULLS LAST, bid_id, file_id) AS INTEGER)
         AS position,
       bid_id, ts, rate, km, l1_bid, l2_bid, l3_bid, origin_state, delivery_location,
       delivery_pincode, truck_capacity, file_id, year
FROM clean_bids ORDER BY ts ASC NULLS LAST, bid_id, file_id LIMIT 30
""")

