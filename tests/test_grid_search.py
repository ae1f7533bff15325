"""Cross-validated search over the settings of one estimator."""

import threading

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import functions as F

from tabwright.operators.models import grid_search, reliable


def test_same_errors_as_the_library_search(spark):
    data = reliable(spark.range(200).select((F.col("id") % 7).cast("double").alias("a"), F.col("id").cast("double").alias("b"),
                                            (F.col("id") % 7 * 3 + F.rand(1)).alias("label")))
    stages, reg = [VectorAssembler(inputCols=["a", "b"], outputCol="features")], LinearRegression()
    grid = [{reg.regParam: p} for p in (5.0, 0.01, 1.0)]
    model, means, stds = grid_search(data, stages, reg, grid, 3)
    library = CrossValidator(estimator=Pipeline(stages=stages + [reg]), estimatorParamMaps=grid, numFolds=3, seed=7,
                             evaluator=RegressionEvaluator(metricName="rmse")).fit(data)
    np.testing.assert_allclose(means, library.avgMetrics, rtol=1e-9)
    np.testing.assert_allclose(stds, library.stdMetrics, rtol=1e-9)
    assert model.stages[-1].coefficients.toArray() == pytest.approx(library.bestModel.stages[-1].coefficients.toArray())
