"""Adaptive boosting with MLlib trees as members: SAMME (discrete) and SAMME.R (real)
for shot outcomes, and AdaBoost.R2 with linear loss and a weighted-median
combination for house prices (Zhu et al. 2009; Drucker 1997).

Every round is one weighted tree fit (``weightCol``) and one pass that updates the
row weights; the weighted table is checkpointed each round so the lineage stays one
round deep.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.models import reliable
from tabwright.plans import house_models, shot_models
from tabwright.plans.shots import labelled


def samme(train: DataFrame, rounds: int = 50, depth: int = 2, rate: float = 1.0, variant: str = "real"):
    """Boost depth-limited trees on ``features``/``label`` (0/1); returns [(model, alpha)]."""
    n = train.count()
    data = reliable(train.select("row_id", "features", "label").withColumn("w", F.lit(1.0 / max(n, 1))))
    members = []
    for m in range(rounds):
        tree = DecisionTreeClassifier(maxDepth=depth, weightCol="w", seed=m).fit(data)
        pred = tree.transform(data)
        if variant == "discrete":
            wrong = (F.col("prediction") != F.col("label")).cast("double")
            err = pred.select(F.sum(F.col("w") * wrong) / F.sum("w")).first()[0]
            if err is None or err >= 0.5:
                members = members or [(tree, 1.0)]  # a first tree no better than chance is all there is
                break
            err = max(err, 1e-10)
            alpha = rate * math.log((1 - err) / err)
            members.append((tree, alpha))
            new_w = F.col("w") * F.exp(F.lit(alpha) * wrong)
        else:
            p = F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-6)), F.lit(1 - 1e-6))
            h = 0.5 * F.log(p / (1 - p))
            ysign = F.col("label") * 2 - 1
            members.append((tree, rate))
            new_w = F.col("w") * F.exp(-F.lit(rate) * ysign * h)
        updated = pred.select("row_id", "features", "label", new_w.alias("w"))
        total = updated.select(F.sum("w")).scalar()
        data = reliable(updated.withColumn("w", F.col("w") / total))
    return members


def samme_probability(df: DataFrame, members, variant: str = "real") -> DataFrame:
    """Probability of class 1: sigmoid of twice the summed half log-odds (real), or the
    alpha-weighted vote share (discrete)."""
    score = None
    total = sum(a for _, a in members) or 1.0
    out = df
    for i, (tree, alpha) in enumerate(members):
        t = tree.transform(out.select(*out.columns)).withColumnRenamed("prediction", f"__p{i}")
        p1 = F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-6)), F.lit(1 - 1e-6))
        contrib = (alpha * 0.5 * F.log(p1 / (1 - p1))) if variant == "real" else (alpha * F.col(f"__p{i}"))
        out = t.withColumn(f"__s{i}", contrib).drop("probability", "rawPrediction", f"__p{i}")
        score = F.col(f"__s{i}") if score is None else score + F.col(f"__s{i}")
    prob = (1 / (1 + F.exp(-2 * score))) if variant == "real" else score / total
    return out.withColumn("probability_1", prob)


def shot_adaboost(spark: SparkSession, data_dir: str, rounds: int = 30, variant: str = "real") -> DataFrame:
    """Boosted shallow trees on shot features; probability of a make per unlabelled shot."""
    data = shot_models.shot_table(spark, data_dir)
    prep = Pipeline(stages=shot_models.stages()).fit(data.filter(labelled()))
    feats = prep.transform(data).withColumn("row_id", F.col("shot_id"))
    members = samme(feats.filter(labelled()), rounds, 2, 1.0, variant)
    scored = samme_probability(feats.filter(~labelled()).select("shot_id", "row_id", "features"), members, variant)
    return scored.select("shot_id", F.col("probability_1").alias("probability"))


def adaboost_r2(train: DataFrame, rounds: int = 50, depth: int = 3, rate: float = 1.0):
    """AdaBoost.R2 with linear loss on ``features``/``label``; returns [(model, weight)]."""
    n = train.count()
    data = reliable(train.select("row_id", "features", "label").withColumn("w", F.lit(1.0 / max(n, 1))))
    members = []
    for m in range(rounds):
        tree = DecisionTreeRegressor(maxDepth=depth, weightCol="w", seed=m).fit(data)
        pred = tree.transform(data).withColumn("__e", F.abs(F.col("label") - F.col("prediction")))
        emax = pred.select(F.max("__e")).first()[0]
        if not emax:
            members.append((tree, 1.0))
            break
        loss = F.col("__e") / emax
        avg = pred.select(F.sum(F.col("w") * loss) / F.sum("w")).first()[0]
        if avg >= 0.5:
            members = members or [(tree, 1.0)]  # a first tree with large errors is all there is
            break
        beta = max(avg, 1e-10) / (1 - avg)
        members.append((tree, rate * math.log(1 / beta)))
        updated = pred.select("row_id", "features", "label",
                              (F.col("w") * F.pow(F.lit(beta), (1 - loss) * rate)).alias("w"))
        total = updated.select(F.sum("w")).scalar()
        data = reliable(updated.withColumn("w", F.col("w") / total))
    return members


def weighted_median(df: DataFrame, members) -> DataFrame:
    """Per row, the member prediction at which the cumulative member weight reaches half."""
    out = df
    for i, (tree, _) in enumerate(members):
        out = tree.transform(out).withColumnRenamed("prediction", f"__p{i}")
    total = sum(w for _, w in members)
    pairs = F.array_sort(F.array(*[F.struct(F.col(f"__p{i}").alias("p"), F.lit(float(w)).alias("w"))
                                   for i, (_, w) in enumerate(members)]))
    cum = F.aggregate(pairs, F.struct(F.lit(0.0).alias("c"), F.lit(None).cast("double").alias("m")),
                      lambda acc, x: F.struct((acc["c"] + x["w"]).alias("c"),
                                              F.when(acc["m"].isNull() & (acc["c"] + x["w"] >= total / 2), x["p"])
                                              .otherwise(acc["m"]).alias("m")))
    return out.withColumn("prediction", cum["m"])


def house_adaboost_price(spark: SparkSession, data_dir: str, rounds: int = 50) -> DataFrame:
    """AdaBoost.R2 of regression trees on ln(price); exp of the weighted median per scoring house."""
    train, score = house_models._train_score(spark, data_dir, "log_price")
    prep = Pipeline(stages=house_models.feature_stages()).fit(train)
    tr = prep.transform(train).withColumn("row_id", F.col("house_id"))
    members = adaboost_r2(tr, rounds)
    sc = prep.transform(score).select("house_id", "features")
    return weighted_median(sc, members).select("house_id", F.exp("prediction").alias("predicted_price"))
