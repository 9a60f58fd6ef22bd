"""Headline figures for many saved selections of years and origins at once.

Selections overlap, and running each on the bids would read them once per user.
Instead the bids are summed up once per cell, that is per year and origin as
typed, into figures that can be added up: counts, sums, extremes, and how often
each distance, postcode and truck type occurs.  An index from chosen values to
selections then finds the selections that hold each cell, whose figures are
merged.  A cell finds its selections by four lookups: by year and origin, by either
alone, and those without a filter; so no selection is compared with every cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanerates.operators.lookup import join_lookup
from lanerates.operators.quantiles import quantile_table
from lanerates.session import cut_lineage

#: Stands for "any" in the index; chosen values have a sign before them.
_ANY = ""


def _key(column: str) -> Column:
    return F.concat(F.lit("="), F.col(column).cast("string"))


def _choices(column: str) -> Column:
    """The distinct values of a list to look up; an empty or absent list demands nothing."""
    chosen = F.array_distinct(F.transform(column, lambda v: F.concat(F.lit("="), v.cast("string"))))
    return F.when(F.coalesce(F.size(column), F.lit(0)) > 0, chosen).otherwise(F.array(F.lit(_ANY)))


def _cells_of(cells: DataFrame, selections: DataFrame) -> DataFrame:
    """(cell, selection) for every selection that holds the cell (year, origin_state)."""
    by_year = selections.select("selection", F.explode(_choices("years")).alias("by_year"), "states")
    index = by_year.select("selection", "by_year", F.explode(_choices("states")).alias("by_state"))
    lookups = F.array(*(F.struct(year.alias("by_year"), state.alias("by_state"))
                        for year in (F.lit(_ANY), _key("year")) for state in (F.lit(_ANY), _key("origin_state"))))
    keyed = cells.select("cell", F.inline(lookups)).where("by_year is not null and by_state is not null")
    return join_lookup(index, keyed, ["by_year", "by_state"]).select("cell", "selection")


def kpis_by_selection(clean: DataFrame, selections: DataFrame) -> DataFrame:
    """:func:`~lanerates.operators.summaries.kpi_summary` for each of ``selections`` over the cleaned bids.

    ``selections`` has a unique ``selection``, ``years`` (array of int) and
    ``states`` (array of string).  A list that isn't empty demands one of its
    values; rows without a year or origin count where nothing is demanded.  A
    selection without bids has 0 records and distinct values, and no other figure.
    """
    cell = F.concat(F.coalesce(F.col("year").cast("string"), F.lit("")), F.coalesce(_key("origin_state"), F.lit(""))).alias("cell")
    bids = clean.select(cell, "year", "origin_state", "rate", "km", "delivery_pincode", "truck_capacity")
    sums = cut_lineage(bids.groupBy("cell", "year", "origin_state").agg(
        F.count(F.lit(1)).alias("records"), F.sum("rate").alias("rates"), F.count("rate").alias("rated"), F.min("km").alias("min_km"), F.max("km").alias("max_km")))
    values = F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("string").alias("text"), (F.col(c) if c == "km" else F.lit(None).cast("double")).alias("km"))
                       for c in ("km", "delivery_pincode", "truck_capacity")))
    found = bids.select("cell", F.inline(values)).where("text is not null").groupBy("cell", "measure", "text", "km").agg(F.count(F.lit(1)).alias("times"))
    held = cut_lineage(_cells_of(sums, selections))

    plain = sums.join(held, "cell").groupBy("selection").agg(
        F.sum("records").alias("records"), (F.sum("rates") / F.sum("rated")).alias("avg_rate"), F.min("min_km").alias("min_km"), F.max("max_km").alias("max_km"),
        F.count_distinct("origin_state").alias("states"), F.min("year").cast("int").alias("first_year"), F.max("year").cast("int").alias("last_year"))
    merged = cut_lineage(found.join(held, "cell").groupBy("selection", "measure", "text", "km").agg(F.sum("times").alias("times")))
    medians = quantile_table(merged.where("measure = 'km'"), "km", {"median_km": 0.5}, ["selection"], weight="times")
    counted = merged.groupBy("selection").agg(F.count_if(F.col("measure") == "delivery_pincode").alias("pincodes"),
                                              F.count_if(F.col("measure") == "truck_capacity").alias("capacities"))
    every = selections.select("selection").join(plain, "selection", "left").join(medians, "selection", "left").join(counted, "selection", "left")
    return every.na.fill(0, ["records", "states", "pincodes", "capacities"]).select(
        "selection", "records", "avg_rate", "median_km", "min_km", "max_km", "states", "pincodes", "capacities", "first_year", "last_year")
