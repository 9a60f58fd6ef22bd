"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def missing_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that every aggregate skips it as a missing value.

    Spark counts NaN as a value and lets it dominate ``avg`` and ``max``;
    workbooks mark a missing number either way, so both must mean "missing".
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def round_half_even(c: Column, digits: Column | int) -> Column:
    """Round to ``digits`` decimals the way NumPy does: scale, ``rint``, unscale."""
    scale = F.pow(F.lit(10.0), digits if isinstance(digits, Column) else F.lit(digits))
    return F.rint(c * scale) / scale
