"""Boosting, the house hand-off table and feedback learning."""

import numpy as np
from pyspark.sql import functions as F

from tabwright.plans import boosting
from tabwright.sources.tables import load


def test_weighted_median(spark):
    from pyspark.ml.regression import DecisionTreeRegressor
    from pyspark.ml.linalg import Vectors
    train = spark.createDataFrame([(Vectors.dense([float(i)]), float(i)) for i in range(10)], ["features", "label"])
    members = [(DecisionTreeRegressor(maxDepth=d).fit(train), w) for d, w in ((1, 1.0), (2, 5.0), (3, 1.0))]
    out = boosting.weighted_median(train.select("features"), members).collect()
    # the middle model carries more than half the weight, so it is the median everywhere
    want = members[1][0].transform(train).select("prediction").collect()
    assert [r["prediction"] for r in out] == [r["prediction"] for r in want]


def test_boosting_jobs(spark, small_dir):
    n_unlab = load(spark, small_dir, "shots").filter("shot_made_flag IS NULL").count()
    for variant in ("real", "discrete"):
        p = boosting.shot_adaboost(spark, small_dir, rounds=5, variant=variant)
        assert p.count() == n_unlab and p.filter(~F.col("probability").between(0, 1)).count() == 0
    price = boosting.house_adaboost_price(spark, small_dir, rounds=5)
    assert price.filter("predicted_price <= 0 OR predicted_price IS NULL").count() == 0


def _holdout(df, key):
    from tabwright.functions.columns import uniform
    held = uniform(7, key) < 0.2
    return df.filter(~held), df.filter(held)
