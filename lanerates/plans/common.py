"""Shared pieces of the named jobs: loading and cleaning a table folder.

Each job in :mod:`lanerates.plans` takes a Spark session and the folder that
holds the bid tables, and returns a lazy DataFrame.  Reference SQL for a job,
where SQL can state its result, sits beside it as a constant; it runs in
DuckDB over views named like the tables and is what the tests compare with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanerates.operators.cleaning import clean_bids
from lanerates.sources.tables import read_bids

#: The selection used by the interactive examples: two years, three origin spellings.
EXAMPLE_YEARS = (2021, 2024)
EXAMPLE_STATES = ("KORVANA", "OSTARA", "Korvana")


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned bid table of a folder (statistics over the whole table)."""
    return clean_bids(read_bids(spark, folder))


#: Cleaning in SQL: NaN to null, drop missing rates, median km fill, L1 fill,
#: inclusive p5..p95 trim, calendar year.  Prefix of every job's SQL.
CLEAN_BIDS_CTE = """
WITH normalized AS (
  SELECT bid_id, ts,
         CASE WHEN isnan(rate) THEN NULL ELSE rate END AS rate,
         CASE WHEN isnan(km) THEN NULL ELSE km END AS km,
         CASE WHEN isnan(l1_bid) THEN NULL ELSE l1_bid END AS l1_bid,
         CASE WHEN isnan(l2_bid) THEN NULL ELSE l2_bid END AS l2_bid,
         CASE WHEN isnan(l3_bid) THEN NULL ELSE l3_bid END AS l3_bid,
         origin_state, delivery_location, delivery_pincode, truck_capacity, file_id
  FROM freight_bids
), rated AS (
  SELECT * FROM normalized WHERE rate IS NOT NULL
), cleaning_stats AS (
  SELECT median(km) AS km_fill,
         quantile_cont(rate, 0.05) AS p5,
         quantile_cont(rate, 0.95) AS p95
  FROM rated
), clean_bids AS (
  SELECT r.bid_id, r.ts, r.rate, coalesce(r.km, s.km_fill) AS km,
         coalesce(r.l1_bid, r.rate) AS l1_bid, r.l2_bid, r.l3_bid,
         r.origin_state, r.delivery_location, r.delivery_pincode, r.truck_capacity,
         r.file_id, CAST(year(r.ts) AS INTEGER) AS year
  FROM rated r, cleaning_stats s
  WHERE r.rate >= s.p5 AND r.rate <= s.p95
), routed AS (
  SELECT *, origin_state || ' → ' || split_part(delivery_location, ',', 1) AS route,
         CAST(ts AS DATE) + CAST(7 - isodow(ts) AS INTEGER) AS week_end
  FROM clean_bids
)
"""


def with_clean(body: str, recursive: bool = False) -> str:
    """Reference SQL: the cleaning CTEs followed by a job's own query.

    ``recursive`` opens the CTE list with ``WITH RECURSIVE`` for a job that
    iterates (such as a smoothing recursion).
    """
    head = CLEAN_BIDS_CTE.replace("WITH normalized", "WITH RECURSIVE normalized", 1) \
        if recursive else CLEAN_BIDS_CTE
    return head + body.strip() + "\n"
