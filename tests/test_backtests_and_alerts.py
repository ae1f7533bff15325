"""Sales backtest with its own pipeline stages, and streamed fraud alerts."""

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tabwright.plans import backtests
from tabwright.plans.payments import payments
from tabwright.session import committed_versions
from tabwright.streaming import fraud_alerts
from tests.conftest import duck

BASELINE_SQL = """
WITH s AS (SELECT DISTINCT ON (sale_id) * FROM store_sales WHERE sales > 0 AND open = 1),
w AS (SELECT unnest([DATE '2015-03-10', DATE '2015-04-27', DATE '2015-06-14']) AS window_start),
b AS (SELECT window_start, store_id, day_of_week, avg(sales) AS forecast FROM s JOIN w ON sale_date < window_start GROUP BY ALL)
SELECT window_start, count(*) AS n, sqrt(avg(((sales - forecast) / sales) ^ 2)) AS error
FROM s JOIN b USING (store_id, day_of_week) WHERE sale_date >= window_start AND sale_date < window_start + INTERVAL 48 DAY
GROUP BY 1
"""


def test_backtest_beats_weekday_means(spark, small_dir, tmp_path):
    rows = backtests.store_sales_backtest(spark, small_dir, str(tmp_path)).collect()
    expected = {r[0]: r[1:] for r in duck(small_dir).execute(BASELINE_SQL).fetchall()}
    assert len(rows) == 3
    for r in rows:
        assert (r["n"], r["baseline_rmspe"]) == (expected[r["window_start"]][0], pytest.approx(expected[r["window_start"]][1]))
    assert sum(r["rmspe"] for r in rows) < sum(r["baseline_rmspe"] for r in rows)
    start = backtests.WINDOW_STARTS[0]
    days = backtests.with_usual_sales(backtests.sales_days(spark, small_dir), start)
    saved = PipelineModel.load(os.path.join(str(tmp_path), f"model-{start}"))
    again = saved.transform(backtests.window(days, start)).select(F.sqrt(F.avg(F.pow((F.col("sales") - F.col("forecast")) / F.col("sales"), 2)))).first()[0]
    assert again == pytest.approx(next(r["rmspe"] for r in rows if r["window_start"] == start))


def test_backtest_on_odd_tables(spark, odd_dir):
    assert backtests.store_sales_backtest(spark, odd_dir).count() == 3


def test_alerts(spark, small_dir, tmp_path):
    got = fraud_alerts.fraud_stream_scoring(spark, small_dir, str(tmp_path))
    later = payments(spark, small_dir).filter("elapsed_sec >= 86400")
    assert got.count() == got.select("payment_id").distinct().count() == later.count()
    assert got.filter("fraud_probability NOT BETWEEN 0 AND 1 OR alert <> (fraud_probability > 0.5)").isEmpty()
    scored = got.join(later.select("payment_id", F.col("is_fraud").cast("double").alias("label")), "payment_id")
    assert BinaryClassificationEvaluator(rawPredictionCol="fraud_probability").evaluate(scored) > 0.8


def test_restart_and_redelivery_store_each_payment_once(spark, tiny_dir, tmp_path):
    rows, data = spark.read.parquet(f"{tiny_dir}/payments.parquet"), str(tmp_path / "data")
    rows.repartition(3).write.parquet(f"{data}/payments.parquet")
    paths = [str(tmp_path / name) for name in ("model", "alerts", "progress")]
    fraud_alerts.train_on_history(spark, data, paths[0])
    for again in range(2):
        fraud_alerts.alert_stream(spark, data, *paths).awaitTermination()
        rows.limit(500 * (again + 1)).write.mode("append").parquet(f"{data}/payments.parquet")
    fraud_alerts.alert_stream(spark, data, *paths).awaitTermination()
    stored = spark.read.parquet(paths[1])
    assert stored.count() == stored.select("payment_id").distinct().count() == rows.filter("elapsed_sec >= 86400").select("payment_id").distinct().count()


def test_waiting_payments_are_scored_as_one_batch(spark, tiny_dir, tmp_path):
    data = str(tmp_path / "data")
    spark.read.parquet(f"{tiny_dir}/payments.parquet").repartition(3).write.parquet(f"{data}/payments.parquet")
    fraud_alerts.fraud_stream_scoring(spark, data, str(tmp_path / "job"))
    assert committed_versions(spark, str(tmp_path / "job" / "alerts"), "batch") == [0]


def test_history_of_one_class(spark, tmp_path):
    for fraud in (0, 1):
        data = str(tmp_path / str(fraud))
        rows = [(i, 20_000.0 * i, [float(i + k) for k in range(28)], 1.0 * i, fraud) for i in range(8)]
        spark.createDataFrame(rows, "payment_id bigint, elapsed_sec double, features array<double>, amount double, is_fraud int").write.parquet(f"{data}/payments.parquet")
        assert [r["fraud_probability"] for r in fraud_alerts.fraud_stream_scoring(spark, data).collect()] == [fraud] * 3
