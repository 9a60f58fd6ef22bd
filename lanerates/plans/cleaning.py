"""Jobs that return cleaned bid rows or the selection lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanerates.operators import cleaning as ops
from lanerates.operators import selection
from lanerates.plans.common import EXAMPLE_STATES, EXAMPLE_YEARS, cleaned, with_clean
from lanerates.sources.tables import read_bids

CLEAN_COLUMNS_SQL = ("bid_id, ts, rate, km, l1_bid, l2_bid, l3_bid, origin_state, "
                     "delivery_location, delivery_pincode, truck_capacity, file_id, year")


def clean_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned bids: missing rates dropped, km and L1 bid filled, rates trimmed."""
    return cleaned(spark, folder)


CLEAN_BIDS_SQL = with_clean(f"SELECT {CLEAN_COLUMNS_SQL} FROM clean_bids")


def approx_clean_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned bids with sketch quantiles for the km fill and the trim bounds."""
    return ops.approx_clean_bids(read_bids(spark, folder))


def complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned bids that carry every price-model input."""
    return ops.complete_cases(cleaned(spark, folder))


COMPLETE_CASES_SQL = with_clean(f"""
SELECT {CLEAN_COLUMNS_SQL} FROM clean_bids
WHERE km IS NOT NULL AND rate IS NOT NULL AND origin_state IS NOT NULL
  AND truck_capacity IS NOT NULL AND l1_bid IS NOT NULL
""")


def filter_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned bids of the example years and origin spellings."""
    return selection.filter_selection(cleaned(spark, folder), EXAMPLE_YEARS, EXAMPLE_STATES)


FILTER_SELECTION_SQL = with_clean(f"""
SELECT {CLEAN_COLUMNS_SQL} FROM clean_bids
WHERE year IN (2021, 2024) AND origin_state IN ('KORVANA', 'OSTARA', 'Korvana')
""")


def default_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The opening view: all years, the first three origins in code-point order."""
    return selection.default_selection(cleaned(spark, folder))


DEFAULT_SELECTION_SQL = with_clean(f"""
, first_three AS (
  SELECT DISTINCT origin_state FROM clean_bids WHERE origin_state IS NOT NULL
  ORDER BY origin_state LIMIT 3
)
SELECT {CLEAN_COLUMNS_SQL} FROM clean_bids
WHERE origin_state IN (SELECT origin_state FROM first_three)
""")


def distinct_years(spark: SparkSession, folder: str) -> DataFrame:
    """Year choices, ascending, a null year last."""
    return selection.distinct_years(cleaned(spark, folder))


DISTINCT_YEARS_SQL = with_clean("""
SELECT year, CAST(row_number() OVER (ORDER BY year ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT DISTINCT year FROM clean_bids)
""")


def distinct_states(spark: SparkSession, folder: str) -> DataFrame:
    """Origin choices in code-point order."""
    return selection.distinct_states(cleaned(spark, folder))


DISTINCT_STATES_SQL = with_clean("""
SELECT origin_state, CAST(row_number() OVER (ORDER BY origin_state) AS INTEGER) AS position
FROM (SELECT DISTINCT origin_state FROM clean_bids WHERE origin_state IS NOT NULL)
""")
