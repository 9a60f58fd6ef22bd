"""Pairwise statistics as aggregate expressions.

Spark's ``corr`` raises a division-by-zero error under ANSI mode when a column
is constant.  These forms use the ``regr_*`` sums, which skip a row when either
value is null (so every pair uses its own complete rows), and ``try_divide``,
which turns an undefined ratio into null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(a: Column | str, b: Column | str) -> Column:
    """Pearson r over rows where both are non-null; null if undefined."""
    a, b = _col(a), _col(b)
    return F.try_divide(
        F.regr_sxy(b, a), F.sqrt(F.regr_sxx(b, a) * F.regr_syy(b, a))
    )


def ols_slope(y: Column | str, x: Column | str) -> Column:
    """Least-squares slope of ``y`` on ``x``; null with < 2 rows or constant x."""
    y, x = _col(y), _col(x)
    return F.try_divide(F.regr_sxy(y, x), F.regr_sxx(y, x))


def ols_intercept(y: Column | str, x: Column | str) -> Column:
    """Least-squares intercept matching :func:`ols_slope`."""
    y, x = _col(y), _col(x)
    slope = ols_slope(y, x)
    return F.regr_avgy(y, x) - slope * F.regr_avgx(y, x)


#: Offset of the second sketch query: the next rank up for any group below 10^12 rows.
_NEXT_RANK = 1e-12


def approx_median(c: Column | str, accuracy: int = 10_000) -> Column:
    """Median from a fixed-size quantile sketch, interpolated like the exact one.

    The sketch answers a quantile with a sample value.  Asking for the ranks
    at and just above the middle and averaging them gives the mean of the two
    middle values for an even count and the middle value for an odd count, so
    the result equals the exact median while the sketch still holds every
    value (small groups), and stays within ``1 / accuracy`` of the rank beyond.
    """
    q = F.percentile_approx(_col(c), F.array(F.lit(0.5), F.lit(0.5 + _NEXT_RANK)),
                            F.lit(accuracy))
    return ((q[0] + q[1]) / 2).cast("double")
