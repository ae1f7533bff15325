"""Ensembles: outputs, laws and the out-of-bag bookkeeping."""

from pyspark.ml.linalg import Vectors

from tabwright.functions.columns import uniform
from tabwright.plans import boosting
from tabwright.sources.tables import load


def test_a_weak_first_tree_is_kept(spark):
    rows = [(i, Vectors.dense([1.0]), float(i % 2)) for i in range(10)]
    same = spark.createDataFrame(rows, ["row_id", "features", "label"])
    members = boosting.samme(same, rounds=3, variant="discrete")
    assert len(members) == 1 and boosting.samme_probability(same, members, "discrete").count() == 10
    members = boosting.adaboost_r2(same, 3)
    assert len(members) == 1 and boosting.weighted_median(same, members).filter("prediction IS NULL").isEmpty()
