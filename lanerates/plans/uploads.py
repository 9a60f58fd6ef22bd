"""Jobs on workbooks that were uploaded more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanerates.operators import uploads as ops
from lanerates.operators.cleaning import clean_bids
from lanerates.plans.cleaning import CLEAN_COLUMNS_SQL
from lanerates.plans.common import CLEAN_BIDS_CTE
from lanerates.session import cut_lineage
from lanerates.sources.tables import read_bids, read_workbooks


def duplicate_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks uploaded again, and how many rows of the earlier upload they repeat."""
    return ops.duplicate_uploads(read_bids(spark, folder), read_workbooks(spark, folder))


DUPLICATE_UPLOADS_SQL = """
WITH uploads AS (
  SELECT file_id, lag(file_id) OVER (PARTITION BY file_name, branch, period_start, period_end
                                     ORDER BY uploaded_at, file_id) AS previous_file_id
  FROM workbooks
), contents AS (
  SELECT file_id, bid_id, ts,
         {'rate': CASE WHEN isnan(rate) THEN NULL ELSE rate END,
          'km': CASE WHEN isnan(km) THEN NULL ELSE km END,
          'l1': CASE WHEN isnan(l1_bid) THEN NULL ELSE l1_bid END,
          'l2': CASE WHEN isnan(l2_bid) THEN NULL ELSE l2_bid END,
          'l3': CASE WHEN isnan(l3_bid) THEN NULL ELSE l3_bid END,
          'origin': origin_state, 'location': delivery_location,
          'pincode': delivery_pincode, 'capacity': truck_capacity} AS cells,
         count(*) AS times
  FROM freight_bids GROUP BY ALL
), repeated AS (
  SELECT u.file_id, sum(least(now.times, before.times)) AS bids
  FROM uploads u
  JOIN contents now ON now.file_id = u.file_id
  JOIN contents before ON before.file_id = u.previous_file_id AND before.bid_id = now.bid_id
   AND before.ts IS NOT DISTINCT FROM now.ts AND before.cells IS NOT DISTINCT FROM now.cells
  GROUP BY u.file_id
), sizes AS (
  SELECT file_id, count(*) AS bids FROM freight_bids GROUP BY file_id
)
SELECT u.file_id, u.previous_file_id, coalesce(s.bids, 0) AS bids, coalesce(p.bids, 0) AS previous_bids,
       CAST(coalesce(r.bids, 0) AS BIGINT) AS repeated_bids
FROM uploads u
LEFT JOIN sizes s ON s.file_id = u.file_id
LEFT JOIN sizes p ON p.file_id = u.previous_file_id
LEFT JOIN repeated r ON r.file_id = u.file_id
WHERE u.previous_file_id IS NOT NULL
"""


def deduplicated_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned bids that count each trip once, whatever was uploaded again.

    The remaining rows are stored before cleaning, whose statistics read them too.
    """
    return clean_bids(cut_lineage(ops.latest_bids(read_bids(spark, folder), read_workbooks(spark, folder))))


DEDUPLICATED_BIDS_SQL = """
WITH versions AS (
  SELECT file_id, row_number() OVER (PARTITION BY file_name, branch, period_start, period_end
                                     ORDER BY uploaded_at DESC, file_id DESC) AS version
  FROM workbooks WHERE file_id IN (SELECT file_id FROM freight_bids)
), latest AS (
  SELECT * FROM freight_bids WHERE file_id NOT IN (SELECT file_id FROM versions WHERE version > 1)
), """ + CLEAN_BIDS_CTE.strip().removeprefix("WITH ").replace(
    "SELECT bid_id, ts,", "SELECT DISTINCT bid_id, ts,", 1).replace("FROM freight_bids", "FROM latest", 1) + f"""
SELECT {CLEAN_COLUMNS_SQL} FROM clean_bids
"""
