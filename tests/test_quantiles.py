"""Exact quantiles against a brute-force computation on generated columns."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from plantpulse.functions import quantiles
from plantpulse.functions.quantiles import exact_quantiles, to_long

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


def _brute(values, q):
    v = sorted(x for x in values if x is not None)
    if not v:
        return None
    pos = (len(v) - 1) * q
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.one_of(st.none(), st.integers(-50, 50).map(float), st.floats(-1e3, 1e3, allow_nan=False)),
        min_size=0,
        max_size=60,
    ),
    st.sampled_from([3, 1000]),
)
def test_matches_brute_force(spark, values, band_limit):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = {
        r.q: r.value
        for r in exact_quantiles(to_long(df, ["x"]), PROBS, band_limit=band_limit, accuracy=10).collect()
    }
    for q in PROBS:
        want = _brute(values, q)
        if want is None:
            assert got.get(q) is None
        else:
            assert abs(got[q] - want) <= 1e-9 * max(1.0, abs(want))


def test_many_equal_values_take_few_rounds(spark, monkeypatch):
    rounds = []
    narrow = quantiles._narrow_bands
    monkeypatch.setattr(quantiles, "_narrow_bands", lambda *a: rounds.append(1) or narrow(*a))
    df = spark.range(3000).selectExpr("double(id % 30 = 0) AS flag", "double(id) AS number")
    got = exact_quantiles(to_long(df, ["flag", "number"]), [0.25, 0.5, 1.0], band_limit=50, accuracy=100).collect()
    assert {(r.column_name, r.q): r.value for r in got} == {
        ("flag", 0.25): 0.0,
        ("flag", 0.5): 0.0,
        ("flag", 1.0): 1.0,
        ("number", 0.25): 749.75,
        ("number", 0.5): 1499.5,
        ("number", 1.0): 2999.0,
    }
    assert len(rounds) == 1


def test_infinite_and_missing_numbers_keep_their_order(spark):
    values = [float("-inf")] * 4 + [float(v) for v in range(20)] + [1.7e308, -1.7e308] + [float("inf")] * 4 + [float("nan")] * 4
    df = spark.createDataFrame([(v,) for v in values], "x double")
    ranks = [0, 4, 5, 10, 24, 25, 28, 33]
    got = exact_quantiles(to_long(df, ["x"]), [r / 33 for r in ranks], band_limit=2, accuracy=4).collect()
    ordered = [r.x for r in df.orderBy("x").collect()]
    for r, rank in zip(sorted(got, key=lambda r: r.q), ranks):
        want = ordered[rank]
        assert r.value == want or (r.value != r.value)
