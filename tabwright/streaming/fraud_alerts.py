"""Fraud alerts on a stream of card payments, scored by a model of the payments before it."""

from __future__ import annotations

import os

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.plans.payments import payments
from tabwright.session import holds_files, scratch_path
from tabwright.streaming.ingest import _stream, _unseen

#: Payments before this many seconds are the history that the model learns from.
HISTORY_SECONDS = 86_400


def as_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("vector", array_to_vector(F.concat("features", F.array(F.log1p("amount")))))


def train_on_history(spark: SparkSession, data_dir: str, model_path: str) -> None:
    """Fit the fraud model on the history and save it, unless a model is there already.

    With one class only it gives that class's share, 0 or 1.
    """
    if holds_files(spark, os.path.join(model_path, "data")):
        return
    history = as_vector(payments(spark, data_dir).filter(F.col("elapsed_sec") < HISTORY_SECONDS)).withColumn("label", F.col("is_fraud").cast("double"))
    if history.isEmpty():
        raise ValueError("there are no payments to learn from")
    LogisticRegression(featuresCol="vector", regParam=0.001, maxIter=100).fit(history).save(model_path)


def alert_stream(spark: SparkSession, data_dir: str, model_path: str, alerts_dir: str, checkpoint: str, threshold: float = 0.5):
    """Start the stream that scores all later payments with the saved model; returns its query.

    Each payment is stored once in ``alerts_dir``, however often it is delivered. A batch is stored under its own number and
    a replayed one rewrites what it wrote before, so a restart neither loses nor repeats payments.
    """
    model = LogisticRegressionModel.load(model_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = _unseen(spark, batch, batch_id, alerts_dir, ["payment_id"])
        scored = model.transform(as_vector(new)).withColumn("fraud_probability", vector_to_array("probability")[1])
        scored.select("payment_id", "elapsed_sec", "fraud_probability", (F.col("fraud_probability") > threshold).alias("alert")).write.mode(
            "overwrite").parquet(os.path.join(alerts_dir, f"batch={batch_id}"))

    later = _stream(spark, data_dir, "payments").filter(F.col("elapsed_sec") >= HISTORY_SECONDS)
    return (later.select("payment_id", "elapsed_sec", "features", "amount").writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start())


def fraud_stream_scoring(spark: SparkSession, data_dir: str, job_dir: str | None = None, threshold: float = 0.5) -> DataFrame:
    """Learn from the first day of payments, score all later ones as a stream, and return the alerts table.

    ``job_dir`` holds model, alerts and the stream's progress (a new folder beside the checkpoints by default).
    """
    job_dir = job_dir or scratch_path(spark, "fraud-alerts")
    model, alerts = os.path.join(job_dir, "model"), os.path.join(job_dir, "alerts")
    train_on_history(spark, data_dir, model)
    alert_stream(spark, data_dir, model, alerts, os.path.join(job_dir, "progress"), threshold).awaitTermination()
    return spark.read.parquet(alerts).select("payment_id", "elapsed_sec", "fraud_probability", "alert")
