"""Histogram quantiles against NumPy's linear interpolation on random groups."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lanerates.operators.quantiles import median_table, quantile_table

GROUPS = st.dictionaries(
    keys=st.sampled_from(["a", "b", "c", "d"]),
    values=st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float),
                              st.floats(-1e4, 1e4, allow_nan=False)), min_size=1, max_size=12),
    min_size=1, max_size=4)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups=GROUPS)
def test_keyed_quantiles_match_numpy(spark, groups):
    rows = [(k, v) for k, vals in groups.items() for v in vals]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r for r in quantile_table(df, "v", {"p10": 0.1, "med": 0.5, "p95": 0.95},
                                          ["k"], "n").collect()}
    for k, vals in groups.items():
        present = [v for v in vals if v is not None]
        if not present:
            assert k not in got
            continue
        row = got[k]
        assert row.n == len(present)
        for name, q in (("p10", 0.1), ("med", 0.5), ("p95", 0.95)):
            assert row[name] == pytest.approx(float(np.quantile(present, q)), rel=1e-12,
                                              abs=1e-9)


def test_global_median_and_empty(spark):
    df = spark.createDataFrame([(float(v),) for v in [3, 1, 4, 1, 5, 9, 2, 6]], "v double")
    assert median_table(df, "v", "m").first().m == 3.5
    empty = df.where("v > 100")
    assert median_table(empty, "v", "m").first().m is None
