"""Model helpers shared by the learning jobs: feature pipelines, hash folds,
fold-wise evaluation and saved models.

Every fit is a distributed MLlib fit; the driver only sequences folds and settings.
Inputs that feed several fits are checkpointed to the shared checkpoint folder so a
lost executor recomputes from the checkpoint, not from the raw scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.base import Transformer, Estimator
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import uniform
from tabwright.session import checkpoint_dir


def encoded_features(numeric: Sequence[str], categorical: Sequence[str], out: str = "features",
                     impute: bool = True) -> list[Transformer | Estimator]:
    """Stages: median-impute numerics, frequency-index and one-hot categoricals (unseen
    levels get their own slot), assemble one vector. Fitted on training rows only."""
    stages: list[Transformer | Estimator] = []
    num_cols = list(numeric)
    if impute and num_cols:
        filled = [f"{c}__f" for c in num_cols]
        stages.append(Imputer(inputCols=num_cols, outputCols=filled, strategy="median"))
        num_cols = filled
    idx = [f"{c}__i" for c in categorical]
    vec = [f"{c}__v" for c in categorical]
    if categorical:
        stages.append(StringIndexer(inputCols=list(categorical), outputCols=idx, handleInvalid="keep",
                                    stringOrderType="frequencyDesc"))
        stages.append(OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=False, handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=num_cols + vec, outputCol=out, handleInvalid="keep"))
    return stages


def hash_folds(df: DataFrame, key: str, k: int, seed: int = 7) -> DataFrame:
    """Fold id 0..k-1 from a key hash: disjoint, covering, and independent of partitioning."""
    return df.withColumn("fold", F.floor(uniform(seed, key) * k).cast("int"))


def reliable(df: DataFrame) -> DataFrame:
    """Checkpoint a frame that several fits reuse (to the session's checkpoint folder)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def rmse_of(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> float:
    e = F.col(label) - F.col(prediction)
    return float(pred.select(F.sqrt(F.avg(e * e))).first()[0])


def cross_validated(data: DataFrame, make: Callable[[], Pipeline], k: int,
                    score: Callable[[DataFrame], float]) -> list[float]:
    """Fit on k-1 folds and score the held-out fold, for each fold (``data`` has ``fold``)."""
    out = []
    for f in range(k):
        train = data.filter(F.col("fold") != f)
        test = data.filter(F.col("fold") == f)
        model = make().fit(train)
        out.append(score(model.transform(test)))
    return out


def grid_search(data: DataFrame, stages: Sequence[Transformer | Estimator], estimator: Estimator, grid: Sequence[dict],
                k: int, seed: int = 7) -> tuple[PipelineModel, np.ndarray, np.ndarray]:
    """Choose the setting of ``estimator`` with the least cross-validated RMSE and refit it on all of ``data``.

    Returns the fitted pipeline, and per setting the mean and standard deviation of the fold errors. The feature
    ``stages`` do not depend on the setting, so each fold fits and applies them once. ``data`` must be
    checkpointed: its random folds follow its partitions.
    """
    evaluator = RegressionEvaluator(metricName="rmse")
    placed = data.withColumn("__place", F.rand(seed))
    errors = []
    for f in range(k):
        held = (F.col("__place") >= f / k) & (F.col("__place") < (f + 1) / k)
        prep = Pipeline(stages=list(stages)).fit(placed.filter(~held))
        ready = reliable(prep.transform(placed).select("label", "features", held.alias("held")))
        train, test = ready.filter(~F.col("held")), ready.filter("held")
        errors.append([evaluator.evaluate(estimator.fit(train, setting).transform(test)) for setting in grid])
    means = np.mean(errors, axis=0)
    best = estimator.copy(grid[int(np.argmin(means))])
    return Pipeline(stages=[*stages, best]).fit(data), means, np.std(errors, axis=0)


def log_loss_of(pred: DataFrame, label: str = "label", prob: str = "p1") -> float:
    p = F.least(F.greatest(F.col(prob), F.lit(1e-15)), F.lit(1 - 1e-15))
    y = F.col(label)
    return float(pred.select(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p)))).first()[0])
