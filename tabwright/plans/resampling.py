"""Rebalancing of rare fraud: fewer normal payments and extra copies of fraud for training,
judged on payments that were left as they are."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import safe_div, uniform
from tabwright.operators.models import reliable
from tabwright.operators.ordered import ranked_running_sum
from tabwright.plans.payments import auc_of, payments

# Share of the normal training payments that is kept, and extra copies of each fraudulent one.
MIXES = ((0.01, 1), (0.01, 3), (0.05, 10), (0.4, 4), (0.5, 1), (1.0, 0))


def rebalanced(train: DataFrame, under: float, over: int, seed: int = 42) -> DataFrame:
    """Exactly floor(under * m) of the m rows with label 0, drawn by a hash of their id, and every other
    row 1 + over times."""
    normal = train.filter("label = 0").withColumns({"__u": uniform(seed, "payment_id"), "__one": F.lit(1)})
    if under < 1:
        keep = int(under * normal.count())
        normal = ranked_running_sum(normal, "__u", ["payment_id"], "__one").filter(F.col("rank") <= keep)
    rare = train.filter("label <> 0").withColumn("__copy", F.explode(F.sequence(F.lit(0), F.lit(over))))
    return normal.select(*train.columns).union(rare.select(*train.columns))


def halves(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and test part: of each class the first half by payment_id, rounded down, is for training."""
    p = payments(spark, data_dir).select(
        "payment_id", F.col("is_fraud").cast("double").alias("label"),
        array_to_vector(F.concat("features", F.array("amount"))).alias("raw"), F.lit(1).alias("__one"))
    sizes = p.groupBy("label").agg(F.floor(F.count("*") / 2).alias("__half"))
    ranked = ranked_running_sum(p, "payment_id", [], "__one", partition_by=["label"]).join(F.broadcast(sizes), "label")  # one row per class
    parts = reliable(ranked.select("payment_id", "label", "raw", (F.col("rank") <= F.col("__half")).alias("train")))
    return parts.filter("train").drop("train"), parts.filter("not train").drop("train")


def resampling_comparison(spark: SparkSession, data_dir: str, mixes: tuple[tuple[float, int], ...] = MIXES) -> DataFrame:
    """How well a classifier finds fraud in untouched payments after training on each mix."""
    train, test = halves(spark, data_dir)
    n_test = test.count()
    rows = []
    for i, (under, over) in enumerate(mixes, start=1):
        mix = reliable(rebalanced(train, under, over))
        n_normal, n_fraud = mix.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") != 0)).first()
        scores = (None, None, None, None)
        if n_normal and n_fraud:
            model = Pipeline(stages=[StandardScaler(inputCol="raw", outputCol="features", withMean=True),
                                     LogisticRegression(regParam=0.01, maxIter=100)]).fit(mix)
            scored = model.transform(test).select(vector_to_array("probability")[1].alias("s"), F.col("label").alias("y"))
            hit = F.count_if(F.expr("s > 0.5 and y = 1"))
            quality = scored.agg(safe_div(hit, F.count_if(F.col("s") > 0.5)).alias("p"), safe_div(hit, F.count_if(F.col("y") == 1)).alias("r"))
            p, r = quality.first()
            f1 = 2 * p * r / (p + r) if p is not None and r is not None and p + r else None
            scores = (p, r, f1, auc_of(scored).first()["auc"])
        rows.append((i, under, over, n_normal, n_fraud, n_test, *scores))
    return spark.createDataFrame(rows, "setting int, under double, over int, n_normal bigint, n_fraud bigint, n_test bigint, "
                                       "precision double, recall double, f1 double, auc double")
