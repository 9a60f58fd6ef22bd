"""Column expressions shared by the operators.

All of them return ``pyspark.sql.Column`` objects built from Spark's own
functions, so they stay inside whole-stage code generation.
"""

from lanerates.functions.calendar import month_end, week_end
from lanerates.functions.numeric import missing_to_null
from lanerates.functions.stats import ols_intercept, ols_slope, pearson
from lanerates.functions.text import route_key

__all__ = [
    "missing_to_null",
    "month_end",
    "ols_intercept",
    "ols_slope",
    "pearson",
    "route_key",
    "week_end",
]
