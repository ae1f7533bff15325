"""Exact quantiles against NumPy on smooth, tied and tiny columns."""

import numpy as np
import pytest

from tabwright.operators import quantiles

SHARES = [0.0, 0.001, 0.25, 0.5, 0.75, 0.95, 1.0]


@pytest.mark.parametrize("few", [5, 50_000])
def test_exact_quantiles(spark, monkeypatch, few):
    monkeypatch.setattr(quantiles, "FEW", few)
    random = np.random.default_rng(4)
    n = 4000
    columns = {
        "smooth": random.normal(size=n).tolist(), "tied": random.integers(0, 2, n).astype(float).tolist(),
        "mostly": [7.0 if x < 0.9 else float(x) for x in random.random(n)], "few": [3.0, None, 1.0] + [None] * (n - 3),
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns)).repartition(4).cache()
    got = quantiles.exact_quantiles(df, {c: SHARES for c in columns})
    for c, values in columns.items():
        assert got[c] == pytest.approx(np.quantile([v for v in values if v is not None], SHARES).tolist())


def test_column_without_values(spark):
    df = spark.createDataFrame([(None, 1.0)], "a double, b double")
    assert quantiles.exact_quantiles(df, {"a": [0.5], "b": [0.5]}) == {"a": [None], "b": [1.0]}
    assert quantiles.exact_quantiles(df.limit(0), {"a": [0.5, 1.0]}) == {"a": [None, None]}
