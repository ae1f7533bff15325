"""Dense-network jobs on the data-parallel trainer: a weighted logistic fraud classifier
with hold-out sweeps of iterations, step size and sample fraction, and a ReLU house
price network with L2 penalty, dropout and batch normalisation.
"""

from __future__ import annotations

import itertools

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import uniform
from tabwright.operators.models import reliable
from tabwright.operators.ordered import ranked_running_sum
from tabwright.operators.trainer import DenseSpec, predict, train
from tabwright.plans import house_models
from tabwright.plans.ensembles import _fraud_frame
from tabwright.session import scratch_path

ITERATIONS = [5, 15, 20, 60, 100]
STEP_SIZES = [10.0, 50.0, 200.0]
FRACTIONS = [0.3, 0.5, 0.7, 0.9]
DEFAULTS = {"steps": 100, "step_size": 10.0, "fraction": 1.0}


def auc_by_setting(scored: DataFrame) -> DataFrame:
    """Exact ROC AUC per ``setting`` from (setting, s, y) rows, ties counting one half."""
    by = scored.groupBy("setting", F.col("s").alias("__s")).agg(
        F.count_if(F.col("y") == 1).alias("__pos"), F.count_if(F.col("y") != 1).alias("__neg"))
    ranked = ranked_running_sum(by, "__s", [], "__neg", partition_by=["setting"])
    contrib = F.col("__pos") * (F.col("running") - 0.5 * F.col("__neg"))
    agg = ranked.groupBy("setting").agg(F.sum("__pos").alias("p"), F.sum("__neg").alias("q"),
                                        F.sum(contrib).alias("u"))
    return agg.select("setting", F.when((F.col("p") > 0) & (F.col("q") > 0), F.col("u") / (F.col("p") * F.col("q")))
                      .alias("auc"))


def _frame(spark: SparkSession, data_dir: str) -> DataFrame:
    data = _fraud_frame(spark, data_dir)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(
        data.filter(F.col("split") == "train"))
    out = scaler.transform(data).select("payment_id", "split", F.col("label").alias("y"),
                                        vector_to_array("features").alias("x"))
    # the training part is split again into fitting and validation rows (8:1 of the whole)
    part = F.when(F.col("split") == "test", "test").when(uniform(31, "payment_id") < 8 / 9, "fit") \
        .otherwise("validation")
    out = out.withColumn("part", part)
    pos = out.filter((F.col("part") == "fit") & (F.col("y") == 1)).count()
    neg = out.filter((F.col("part") == "fit") & (F.col("y") == 0)).count()
    w1 = (pos + neg) / (2.0 * max(pos, 1))
    w0 = (pos + neg) / (2.0 * max(neg, 1))
    return reliable(out.withColumn("w", F.when(F.col("y") == 1, w1).otherwise(w0)))


def logistic_settings() -> list[dict]:
    sweeps = ([dict(DEFAULTS, steps=v) for v in ITERATIONS] + [dict(DEFAULTS, step_size=v) for v in STEP_SIZES]
              + [dict(DEFAULTS, fraction=v) for v in FRACTIONS])
    grid = [{"steps": a, "step_size": b, "fraction": c} for a, b, c in itertools.product(ITERATIONS, STEP_SIZES,
                                                                                         FRACTIONS)]
    return sweeps + grid


def logistic_search(spark: SparkSession, data_dir: str):
    """Train every sweep and grid setting in shared passes; return (validation AUC per
    setting, held-out probabilities of the best setting refit on fitting + validation rows)."""
    data = _frame(spark, data_dir)
    settings = logistic_settings()
    specs = [DenseSpec(layers=[29, 1], loss="logistic", optimizer="sgd", **s) for s in settings]
    train(data.filter(F.col("part") == "fit"), specs, "payment_id", w_col="w")
    valid = data.filter(F.col("part") == "validation")
    scored = None
    for i, spec in enumerate(specs):
        p = predict(valid, spec, out="s").select(F.lit(i).alias("setting"), "s", "y")
        scored = p if scored is None else scored.unionByName(p)
    aucs = {r["setting"]: r["auc"] for r in auc_by_setting(scored).collect()}
    best = max(range(len(specs)), key=lambda i: (aucs.get(i) or 0.0, -i))
    report = spark.createDataFrame(
        [(i, s["steps"], s["step_size"], s["fraction"], aucs.get(i)) for i, s in enumerate(settings)],
        "setting int, iterations int, step_size double, fraction double, validation_auc double")
    final = DenseSpec(layers=[29, 1], loss="logistic", optimizer="sgd", **settings[best])
    train(data.filter(F.col("part") != "test"), [final], "payment_id", w_col="w")
    held = predict(data.filter(F.col("part") == "test"), final, out="fraud_probability")
    return report, held.select("payment_id", "fraud_probability")


def fraud_logistic_search(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Held-out fraud probabilities of the best weighted logistic setting.

    The validation AUC of each setting is written to ``report_path`` (a new folder beside the checkpoints by default).
    """
    report, found = logistic_search(spark, data_dir)
    report.write.parquet(report_path or scratch_path(spark, "logistic-settings"))
    return found


def dense_price(spark: SparkSession, data_dir: str, hidden=(32, 16), steps: int = 300) -> DataFrame:
    """ReLU network on standardised house features (L2 0.001, dropout 0.1, batch normalisation of the first layer) for ln(price)."""
    train_rows, score = house_models._train_score(spark, data_dir, "log_price")
    prep = Pipeline(stages=house_models.feature_stages() + [
        StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)]).fit(train_rows)
    tr = prep.transform(train_rows).select("house_id", vector_to_array("scaled").alias("x"), F.col("label").alias("y"))
    sc = prep.transform(score).select("house_id", vector_to_array("scaled").alias("x"))
    width = len(tr.select("x").first()["x"])
    mean_y = tr.select(F.avg("y")).first()[0]
    spec = DenseSpec(layers=[width, *hidden, 1], activation="relu", loss="squared", l2=0.001, dropout=0.1, normalise=True,
                     step_size=0.01, steps=steps)
    train(tr.withColumn("y", F.col("y") - mean_y), [spec], "house_id")
    return predict(sc, spec).select("house_id", F.exp(F.col("prediction") + mean_y).alias("predicted_price"))
