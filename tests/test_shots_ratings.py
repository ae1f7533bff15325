"""Shot and rating jobs against SQL statements, plus split, sample and merge laws."""

import os

import pytest
from pyspark.sql import functions as F

from tabwright.plans import shots
from tabwright.sources.tables import load


@pytest.mark.parametrize("balance", [False, True])
def test_bootstrap_bound(spark, small_dir, balance):
    out = shots.bootstrap_sample(spark, small_dir, balance=balance)
    n = load(spark, small_dir, "shots").filter(shots.labelled()).count()
    total = out.agg(F.sum("count")).first()[0]
    assert out.count() == n and out.filter("count < 0").count() == 0
    assert abs(total - n) <= 4 * n ** 0.5
