"""Members fitted together agree with single fits, and the bagged shots keep their laws."""

import math
import os

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tabwright.functions.columns import uniform
from tabwright.operators.bagged_logistic import draws, fit_members
from tabwright.plans import shot_spread


def test_draws_are_poisson():
    times = draws(np.arange(20_000), 10, 0.9, 3)
    assert abs(times.mean() - 0.9) < 0.01 and abs(times.var() - 0.9) < 0.02
    assert abs(np.corrcoef(times.T)[0, 1:]).max() < 0.03


def test_each_member_is_the_fit_of_its_own_sample(spark):
    random = np.random.default_rng(2)
    x = random.normal(size=(600, 3))
    label = (random.random(600) < 1 / (1 + np.exp(-(x @ [1.0, -2.0, 0.5] + 0.3)))).astype(float).tolist()
    rows = spark.createDataFrame([(i, r.tolist(), y) for i, (r, y) in enumerate(zip(x, label))], "key bigint, x array<double>, label double")
    used = np.array([[True, True, True], [True, False, True]])
    weights = fit_members(rows.repartition(5), used, 0.9, 7, penalty=1e-6)
    assert np.allclose(weights, fit_members(rows.coalesce(1), used, 0.9, 7, penalty=1e-6), atol=1e-6)
    times = draws(np.arange(600), 2, 0.9, 7)
    for m in range(2):
        sample = spark.createDataFrame([(np.where(used[m], x[i], 0).tolist(), label[i], float(times[i, m])) for i in range(600)], "x array<double>, label double, w double")
        single = LogisticRegression(weightCol="w", tol=1e-10, maxIter=200).fit(sample.filter("w > 0").withColumn("features", array_to_vector("x")))
        assert np.allclose(weights[m], [single.intercept, *single.coefficients], atol=1e-3)


def test_held_out_shots(spark, small_dir, tmp_path):
    shots = spark.read.parquet(f"{small_dir}/shots.parquet")
    hidden = uniform(5, "shot_id") < 0.2
    data = str(tmp_path / "data")
    shots.withColumn("shot_made_flag", F.when(~hidden, F.col("shot_made_flag"))).write.parquet(f"{data}/shots.parquet")
    path = str(tmp_path / "ensemble")
    got = shot_spread.shot_bagged_spread(spark, data, path).cache()
    assert got.filter("low < 0 OR low > probability OR probability > high OR high > 1 OR spread > (high - low) / 2").isEmpty()
    members = spark.read.parquet(os.path.join(path, "members")).collect()
    assert len(members) == 100 and all(len(set(m["features"])) == len(m["features"]) == 13 for m in members)
    truth = got.join(shots.filter("shot_made_flag IS NOT NULL").select("shot_id", "shot_made_flag"), "shot_id").collect()
    made = shots.filter(~hidden).agg(F.avg("shot_made_flag")).first()[0]
    loss = lambda p: sum(-math.log(q if r["shot_made_flag"] else 1 - q) for r in truth for q in [p(r)])
    assert truth and loss(lambda r: r["probability"]) < loss(lambda r: made)
    again = shot_spread.score_ensemble(shot_spread.shot_table(spark, data), path)
    assert again.join(got.select("shot_id", F.col("probability").alias("before")), "shot_id").filter("abs(probability - before) > 1e-12").isEmpty()


def test_odd_shots(spark, odd_dir):
    assert shot_spread.shot_bagged_spread(spark, odd_dir, members=3).filter("probability IS NULL").isEmpty()
