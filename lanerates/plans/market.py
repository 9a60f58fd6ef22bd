"""Jobs that set trips against their market, and bids in one spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lanerates.operators.market import against_market
from lanerates.operators.spelling import standardise
from lanerates.plans.common import cleaned, with_clean


def bids_against_market(spark: SparkSession, folder: str) -> DataFrame:
    """How far every trip's rate lay above its market's last known weekly median."""
    return against_market(cleaned(spark, folder))


BIDS_AGAINST_MARKET_SQL = with_clean("""
, weeks AS (
  SELECT route, truck_capacity, week_end, median(rate) AS level FROM routed
  WHERE route IS NOT NULL AND truck_capacity IS NOT NULL AND ts IS NOT NULL
  GROUP BY route, truck_capacity, week_end
)
SELECT b.bid_id, b.file_id, b.ts, b.route, b.truck_capacity, b.rate,
       w.week_end AS market_week, w.level AS market_rate,
       CASE WHEN w.level <> 0 THEN (b.rate - w.level) / w.level * 100 END AS premium_pct
FROM routed b ASOF LEFT JOIN weeks w
  ON w.route = b.route AND w.truck_capacity = b.truck_capacity AND w.week_end < b.week_end
""")


def standardised_bids(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned bids with one spelling per origin, city, postcode and truck type."""
    return standardise(cleaned(spark, folder))


STANDARDISED_BIDS_SQL = with_clean(r"""
, tidied AS (
  SELECT *, nullif(trim(regexp_replace(nfc_normalize(upper(origin_state)), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g')), '') AS origin,
         nullif(trim(regexp_replace(nfc_normalize(upper(split_part(delivery_location, ',', 1))), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g')), '') AS city,
         nullif(trim(regexp_replace(nfc_normalize(upper(delivery_pincode)), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g')), '') AS pincode,
         nullif(trim(regexp_replace(nfc_normalize(upper(truck_capacity)), '[\s\p{Z}\x0B\x{85}]+', ' ', 'g')), '') AS capacity
  FROM clean_bids
)
SELECT bid_id, ts, rate, km, l1_bid, l2_bid, l3_bid, origin AS origin_state, city,
       regexp_replace(pincode, '\.0$', '') AS delivery_pincode,
       regexp_replace(capacity, '(\p{Nd})(\p{L})', '\1 \2', 'g') AS truck_capacity,
       origin || ' → ' || city AS route, file_id, year
FROM tidied
""")
