"""One spelling for places, postcodes and truck types.

Branches type the same lane in different ways: in upper or lower case, with
spare spaces, with accents as one character or two, with a postcode that a
spreadsheet took for a number.  Everything but the composition of accents is done
by Spark's own text functions.  Composing matters only to the few texts that
aren't plain ASCII, so their distinct values are composed once, many at a time,
and joined back.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanerates.functions.text import ROUTE_ARROW
from lanerates.operators.lookup import join_lookup
from lanerates.session import cut_lineage

_NOT_ASCII = r"[^\x00-\x7F]"


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        composed = [unicodedata.normalize("NFC", text) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["text"], pa.array(composed, pa.string())], ["text", "composed"])


def compose_accents(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with the texts of ``columns`` in Unicode's composed form (NFC)."""
    texts = df.select(F.explode(F.array(*columns)).alias("text")).where(F.col("text").rlike(_NOT_ASCII)).distinct()
    # Only texts that composing changes need to be found again.
    changed = cut_lineage(texts.mapInArrow(_compose, "text string, composed string").where("text <> composed"))
    for column in columns:
        lookup = changed.select(F.col("text").alias(column), F.col("composed").alias("__composed"))
        df = join_lookup(df, lookup, column, "left").withColumn(column, F.coalesce("__composed", column)).drop("__composed")
    return df


def _tidied(column: str) -> Column:
    """One space for each run of white space, none at the ends; an empty text is null."""
    return F.nullif(F.trim(F.regexp_replace(column, r"\p{IsWhite_Space}+", " ")), F.lit(""))


def standardise(clean: DataFrame) -> DataFrame:
    """Cleaned bids in one spelling, with ``city`` and ``route`` in place of the delivery location.

    Texts are in upper case, composed and without spare white space.  A postcode
    loses a final ``.0``; in truck types a space parts a number from its unit.
    """
    texts = ["origin_state", "city", "delivery_pincode", "truck_capacity"]
    upper = clean.withColumn("city", F.substring_index("delivery_location", ",", 1)).withColumns({c: F.upper(c) for c in texts})
    tidy = compose_accents(upper, texts).withColumns({c: _tidied(c) for c in texts})
    return tidy.select(
        "bid_id", "ts", "rate", "km", "l1_bid", "l2_bid", "l3_bid", "origin_state", "city",
        F.regexp_replace("delivery_pincode", r"\.0\z", "").alias("delivery_pincode"),
        F.regexp_replace("truck_capacity", r"(?<=\p{Nd})(?=\p{L})", " ").alias("truck_capacity"),
        F.concat("origin_state", F.lit(ROUTE_ARROW), "city").alias("route"), "file_id", "year")
