"""Readers for the bid tables stored as Parquet.

A table folder holds one Parquet dataset per table:

* ``freight_bids`` -- one row per awarded trip (the fact table)
* ``workbooks``    -- the upload manifest, one row per uploaded workbook
* ``states``       -- the display names of all states and union territories
* ``state_names``  -- the map from upper-case origin spellings to display names

The readers only declare the scan; Catalyst prunes columns and pushes filters
into it, so callers never pay for columns or row groups they do not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Column order of the bid table as stored.
BID_COLUMNS = [
    "bid_id",
    "ts",
    "rate",
    "km",
    "l1_bid",
    "l2_bid",
    "l3_bid",
    "origin_state",
    "delivery_location",
    "delivery_pincode",
    "truck_capacity",
    "file_id",
]

#: Numeric measure columns; missing values may arrive as null or NaN.
MEASURE_COLUMNS = ["rate", "km", "l1_bid", "l2_bid", "l3_bid"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_bids(spark: SparkSession, folder: str) -> DataFrame:
    """The raw bid rows, exactly as stored (NaN and repeats included)."""
    return read_table(spark, folder, "freight_bids")


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "workbooks")


def read_states(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "states")


def read_state_names(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "state_names")
