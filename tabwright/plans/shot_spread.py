"""Chances of unlabelled shots by bagged models, and how far the models disagree."""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.bagged_logistic import fit_members, spread_of
from tabwright.operators.models import encoded_features, reliable
from tabwright.plans.shot_models import CATEGORIES, NUMERIC, shot_table
from tabwright.plans.shots import labelled
from tabwright.session import scratch_path


def slot_features(prepared: DataFrame, column: str) -> list[str]:
    """The feature that each slot of an encoded vector comes from."""
    slots = [a for kind in prepared.schema[column].metadata["ml_attr"]["attrs"].values() for a in kind]
    return [a["name"].split("__")[0] for a in sorted(slots, key=lambda a: a["idx"])]


def fit_ensemble(shots: DataFrame, path: str, members: int, row_share: float, feature_share: float, seed: int) -> None:
    """Fit the ensemble on the labelled shots and save it: ``encoding``, and ``members`` with their features and weights."""
    known = shots.filter(labelled())
    stages = [*encoded_features(NUMERIC, CATEGORIES, "raw"), StandardScaler(inputCol="raw", outputCol="scaled", withMean=True)]
    encoding = Pipeline(stages=stages).fit(known)
    encoding.write().save(os.path.join(path, "encoding"))
    encoded = encoding.transform(known)
    slots, features = np.array(slot_features(encoded, "raw")), np.array(NUMERIC + CATEGORIES)
    choice = np.random.default_rng(seed)
    chosen = [choice.choice(features, int(feature_share * len(features)), replace=False) for _ in range(members)]
    rows = reliable(encoded.select(F.col("shot_id").alias("key"), vector_to_array("scaled").alias("x"), "label"))
    weights = fit_members(rows, np.array([np.isin(slots, c) for c in chosen]), row_share, seed)
    saved = [(m, sorted(map(str, c)), w.tolist()) for m, (c, w) in enumerate(zip(chosen, weights))]
    shots.sparkSession.createDataFrame(saved, "member int, features array<string>, weights array<double>").coalesce(1).write.parquet(os.path.join(path, "members"))


def score_ensemble(shots: DataFrame, path: str) -> DataFrame:
    """Score ``shots`` with a saved ensemble."""
    members = shots.sparkSession.read.parquet(os.path.join(path, "members")).orderBy("member").collect()
    encoded = PipelineModel.load(os.path.join(path, "encoding")).transform(shots)
    return spread_of(encoded.select("shot_id", vector_to_array("scaled").alias("x")), "shot_id", np.array([m["weights"] for m in members]))


def shot_bagged_spread(spark: SparkSession, data_dir: str, path: str | None = None, members: int = 100, row_share: float = 0.9,
                       feature_share: float = 0.9, seed: int = 41) -> DataFrame:
    """Probability of a make of each unlabelled shot under ``members`` logistic regressions, with their spread.

    Each member draws ``row_share`` times the labelled shots on average, with replacement, and sees ``feature_share`` of the features.
    The ensemble is saved under ``path`` (a new folder beside the checkpoints by default), its ``members`` table lists each one's features, and scores come from the saved one.
    """
    path = path or scratch_path(spark, "shot-members")
    shots = shot_table(spark, data_dir)
    fit_ensemble(shots, path, members, row_share, feature_share, seed)
    return score_ensemble(shots.filter(~labelled()), path)
