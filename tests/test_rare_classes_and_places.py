"""Resampling of rare fraud and the court surface, checked by counts and by the baselines they must beat."""

import math

import pytest

from tabwright.plans import resampling
from tests.conftest import duck


def test_resampling_counts_and_auc(spark, small_dir):
    rows = resampling.resampling_comparison(spark, small_dir).orderBy("setting").collect()
    sizes = dict(duck(small_dir).execute("SELECT is_fraud, count(DISTINCT payment_id) FROM payments GROUP BY 1").fetchall())
    normal, fraud = sizes[0] // 2, sizes[1] // 2
    for r, (under, over) in zip(rows, resampling.MIXES, strict=True):
        assert (r["n_normal"], r["n_fraud"]) == (math.floor(under * normal), fraud * (1 + over))
        assert r["n_test"] == sum(sizes.values()) - normal - fraud
    assert max(r["auc"] for r in rows) > 0.5


def test_rebalanced_draws_without_repeats(spark):
    train = spark.createDataFrame([(i, float(i < 3)) for i in range(103)], "payment_id bigint, label double")
    drawn = [tuple(r) for r in resampling.rebalanced(train, 0.25, 2).collect()]
    normal = [i for i, y in drawn if y == 0]
    assert len(normal) == len(set(normal)) == 25
    assert sorted(i for i, y in drawn if y == 1) == [0, 0, 0, 1, 1, 1, 2, 2, 2]
