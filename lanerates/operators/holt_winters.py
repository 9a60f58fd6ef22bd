"""Additive Holt-Winters with estimated smoothing and start values, per series.

For given smoothing constants the one-step residuals of additive
Holt-Winters are an affine function of the start state (level, slope and
``m`` seasonals), so the best start state is an exact least-squares solve.
The three smoothing constants are searched on a deterministic grid, refined
around the best point, under the usual constraints ``beta <= alpha`` and
``gamma <= 1 - alpha``.  Level and seasonals are collinear; the minimum-norm
solution gives the same fitted values and forecasts as any other.

Spark groups the weekly aggregate by series and hands each group (at most
104 points, never bid rows) to :func:`fit_series` through ``applyInPandas``.
A series whose fit fails falls back to the straight-line-plus-last-cycle
forecast, reported in the ``method`` column.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lanerates.operators.series import (
    FORECAST_MIN,
    HISTORY,
    PERIOD,
    keyed,
    keys_of,
    recent_points,
    spread_by_key,
    unkeyed,
)

STEPS = 12
Z95, Z50 = 1.96, 0.67

#: Coarse grid: alpha values, and beta and gamma as shares of their upper bounds.
ALPHAS = (0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9)
SHARES = (0.0, 0.1, 0.4, 1.0)
#: Refinement rounds around the best grid point, each halving the step.
REFINE_ROUNDS = 3

# Executors need this module's code without the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _residual_design(y: np.ndarray, m: int, alpha: np.ndarray, beta: np.ndarray,
                     gamma: np.ndarray):
    """Run the recursion symbolically in the start state for many triples at once.

    Every quantity is a row vector over ``[l0, b0, s_-m .. s_-1, 1]``; the
    result ``R[p, t]`` is the residual at step ``t`` for triple ``p``.
    """
    n, k = len(y), m + 2
    p = len(alpha)
    a, b, g = alpha[:, None], beta[:, None], gamma[:, None]
    level = np.zeros((p, k + 1))
    level[:, 0] = 1.0
    slope = np.zeros((p, k + 1))
    slope[:, 1] = 1.0
    seasons = []
    for j in range(m):
        s = np.zeros((p, k + 1))
        s[:, 2 + j] = 1.0
        seasons.append(s)
    unit = np.zeros(k + 1)
    unit[k] = 1.0
    resid = np.empty((p, n, k + 1))
    for t in range(n):
        s_prev = seasons[t]
        obs = y[t] * unit
        resid[:, t, :] = obs - (level + slope + s_prev)
        new_level = a * (obs - s_prev) + (1.0 - a) * (level + slope)
        new_slope = b * (new_level - level) + (1.0 - b) * slope
        seasons.append(g * (obs - level - slope) + (1.0 - g) * s_prev)
        level, slope = new_level, new_slope
    return resid, level, slope, seasons


def _best_start(resid: np.ndarray):
    """Least-squares start state and SSE for every triple, in one batched solve.

    The normal equations get a tiny ridge, which picks the minimum-norm
    state along the exact level/season collinearity and leaves the fitted
    values unchanged.
    """
    k = resid.shape[2] - 1
    design, offset = resid[:, :, :k], resid[:, :, k]
    gram = np.matmul(design.transpose(0, 2, 1), design)
    rhs = -np.einsum("pnk,pn->pk", design, offset)
    scale = np.trace(gram, axis1=1, axis2=2) / k
    gram = gram + (1e-10 * scale)[:, None, None] * np.eye(k)[None, :, :]
    states = np.linalg.solve(gram, rhs[:, :, None])[:, :, 0]
    e = np.einsum("pnk,pk->pn", design, states) + offset
    return list(states), np.einsum("pn,pn->p", e, e)


def _triples(alpha_share: np.ndarray):
    a, fb, fg = alpha_share[:, 0], alpha_share[:, 1], alpha_share[:, 2]
    return a, fb * a, fg * (1.0 - a)


def _search(y: np.ndarray, m: int):
    grid = np.array([(a, fb, fg) for a in ALPHAS for fb in SHARES for fg in SHARES])
    best, best_sse = None, np.inf
    step = np.array([0.05, 0.1, 0.1])
    for round_no in range(REFINE_ROUNDS + 1):
        if round_no:
            offsets = np.array([(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1)
                                for k in (-1, 0, 1)], dtype=float)
            grid = np.clip(best + offsets * step, [0.001, 0.0, 0.0], [0.999, 1.0, 1.0])
            step = step / 2
        alpha, beta, gamma = _triples(grid)
        resid, *_ = _residual_design(y, m, alpha, beta, gamma)
        _, sse = _best_start(resid)
        i = int(np.nanargmin(sse))
        if sse[i] < best_sse:
            best, best_sse = grid[i], sse[i]
    return best


def _holt_winters(y: np.ndarray, steps: int):
    n = len(y)
    m = min(PERIOD, n // 2)
    share = _search(y, m)
    alpha, beta, gamma = _triples(share[None, :])
    resid, level, slope, seasons = _residual_design(y, m, alpha, beta, gamma)
    states, sse = _best_start(resid)
    x = np.append(states[0], 1.0)
    e = resid[0] @ x
    lvl, slp = float(level[0] @ x), float(slope[0] @ x)
    forecast = np.array([lvl + h * slp + float(seasons[n - 1 + h][0] @ x)
                         for h in range(1, steps + 1)])
    params = (float(alpha[0]), float(beta[0]), float(gamma[0]))
    return forecast, float(np.std(e)), params, float(sse[0])


def _linear(y: np.ndarray, steps: int):
    n = len(y)
    m = min(PERIOD, n // 2)
    t = np.arange(n, dtype=float)
    b, a = np.polyfit(t, y, 1)
    e = y - (a + b * t)
    idx = [n - m + (h - 1) % m for h in range(1, steps + 1)]
    forecast = np.array([a + b * (n + h - 1) for h in range(1, steps + 1)]) + e[idx]
    return forecast, float(np.std(e)), float(e @ e)


def fit_series(pdf: pd.DataFrame, keys: Sequence[str], steps: int = STEPS) -> pd.DataFrame:
    """Fit one series (its weekly points in any order) and return its forecast rows."""
    pdf = pdf.sort_values("period_end").tail(HISTORY)
    y = pdf["value"].to_numpy(dtype=float)
    last = pd.Timestamp(pdf["period_end"].iloc[-1])
    method, params = "holt_winters", (np.nan, np.nan, np.nan)
    try:
        forecast, sigma, params, sse = _holt_winters(y, steps)
        if not (np.all(np.isfinite(forecast)) and np.isfinite(sigma)):
            raise FloatingPointError("non-finite Holt-Winters fit")
    except (np.linalg.LinAlgError, FloatingPointError, ValueError, ZeroDivisionError):
        method, params = "linear", (np.nan, np.nan, np.nan)
        forecast, sigma, sse = _linear(y, steps)
    h = np.arange(1, steps + 1)
    out = pd.DataFrame({
        "step": h.astype("int32"),
        "period_end": [(last + pd.Timedelta(days=7 * int(i))).date() for i in h],
        "forecast": forecast,
        "lower95": np.maximum(forecast - Z95 * sigma, 0.0),
        "upper95": forecast + Z95 * sigma,
        "lower50": np.maximum(forecast - Z50 * sigma, 0.0),
        "upper50": forecast + Z50 * sigma,
        "method": method,
        "alpha": params[0], "beta": params[1], "gamma": params[2],
        "sse": sse,
        "current": float(y[-1]),
    })
    for k in keys:
        out.insert(0, k, pdf[k].iloc[0])
    return out[[*keys, *out.columns[len(keys):]]]


OUTPUT_FIELDS = [
    T.StructField("step", T.IntegerType()),
    T.StructField("period_end", T.DateType()),
    T.StructField("forecast", T.DoubleType()),
    T.StructField("lower95", T.DoubleType()),
    T.StructField("upper95", T.DoubleType()),
    T.StructField("lower50", T.DoubleType()),
    T.StructField("upper50", T.DoubleType()),
    T.StructField("method", T.StringType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("beta", T.DoubleType()),
    T.StructField("gamma", T.DoubleType()),
    T.StructField("sse", T.DoubleType()),
    T.StructField("current", T.DoubleType()),
]


def holt_winters_forecast(weekly: DataFrame, by: str | Sequence[str] = (),
                          steps: int = STEPS) -> DataFrame:
    """Twelve-week Holt-Winters forecasts with estimated smoothing, per series.

    Only series with at least 26 points are fitted, each on its last 104
    points, which a window selects before any row reaches Python.  The
    weekly aggregate is shuffled once by series key; one group is one series
    of at most 104 points, whatever the number of bids behind it.
    """
    wk, keys = keyed(weekly, keys_of(by))
    recent = recent_points(spread_by_key(wk, keys), keys, HISTORY, FORECAST_MIN)
    eligible = recent.select(*keys, "period_end", "value")
    key_fields = [f for f in eligible.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + OUTPUT_FIELDS)
    key_list = list(keys)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        return fit_series(pdf, key_list, steps)

    return unkeyed(eligible.groupBy(*keys).applyInPandas(fit, schema))
