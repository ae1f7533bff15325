"""How well a store sales forecast would have done in the past, next to a plain weekday mean."""

from __future__ import annotations

import datetime
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.cleaning import distinct_by
from tabwright.operators.models import encoded_features, reliable
from tabwright.operators.stages import FromLogTarget, LogTarget, RelativeError, relative_error
from tabwright.plans.stores import clean_stores, date_features_of
from tabwright.session import scratch_path
from tabwright.sources.tables import load

WINDOW_DAYS = 48
WINDOW_STARTS = [datetime.date(2015, 3, 10), datetime.date(2015, 4, 27), datetime.date(2015, 6, 14)]
NUMERIC = ["usual", "promo", "day", "competition_distance"]
CATEGORIES = ["weekday", "month_name", "state_holiday", "school_holiday", "store_type", "assortment"]
PENALTIES = [0.0, 0.003, 0.03]


def sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open days with sales, each once, with what is known of them beforehand."""
    sales = distinct_by(load(spark, data_dir, "store_sales"), ["sale_id"]).filter("sales > 0 AND open = 1")
    days = date_features_of(sales).join(clean_stores(load(spark, data_dir, "stores")), "store_id", "left")
    text = {c: F.coalesce(F.lower(F.trim(F.col(c).cast("string"))), F.lit("unknown")) for c in CATEGORIES if c != "weekday"}
    return days.withColumns(text | {"weekday": F.col("day_of_week").cast("string")}).select(
        "sale_id", "store_id", "sale_date", "day_of_week", "sales", F.col("promo").cast("double").alias("promo"),
        F.col("day").cast("double").alias("day"), "competition_distance", *CATEGORIES)


def with_usual_sales(days: DataFrame, before: datetime.date) -> DataFrame:
    """Add ``usual``, the mean log sales of the store on such weekdays, and ``baseline``, the mean sales, both of days before ``before``.

    Days with the same promotion are taken for ``usual`` where there are any. Both are null for a weekday that the store has no earlier sales on.
    """
    past = days.filter(F.col("sale_date") < F.lit(before)).withColumn("log_sales", F.log1p("sales"))
    weekday = past.groupBy("store_id", "day_of_week").agg(F.avg("sales").alias("baseline"), F.avg("log_sales").alias("usual_weekday"))
    promoted = past.groupBy("store_id", "day_of_week", "promo").agg(F.avg("log_sales").alias("usual_promo"))
    return (days.join(weekday, ["store_id", "day_of_week"], "left").join(promoted, ["store_id", "day_of_week", "promo"], "left")
            .withColumn("usual", F.coalesce("usual_promo", "usual_weekday")).drop("usual_promo", "usual_weekday"))


def fit(days: DataFrame, before: datetime.date, penalty: float) -> PipelineModel:
    """A linear model of log sales on the days before ``before``; its own stages turn sales to logs and forecasts back."""
    regression = LinearRegression(labelCol="log_sales", predictionCol="log_forecast", regParam=penalty)
    stages = [LogTarget("sales", "log_sales"), *encoded_features(NUMERIC, CATEGORIES), regression, FromLogTarget("log_forecast", "forecast")]
    return Pipeline(stages=stages).fit(days.filter(F.col("sale_date") < F.lit(before)))


def window(days: DataFrame, start: datetime.date) -> DataFrame:
    """Days of the window that have a baseline."""
    return days.filter(F.col("sale_date").between(start, start + datetime.timedelta(WINDOW_DAYS - 1)) & F.col("baseline").isNotNull())


def store_sales_backtest(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Relative errors of model and weekday mean in three past windows, each forecast from earlier days alone.

    The model's penalty is the one with the smallest relative error in the 48 days before the window, forecast from the days
    before them. Each window's model is saved in ``job_dir`` (a new folder beside the checkpoints by default) and forecasts after being loaded again.
    """
    job_dir = job_dir or scratch_path(spark, "sales-backtest")
    days = reliable(sales_days(spark, data_dir))
    metric = RelativeError("sales", "forecast")
    results = []
    for start in WINDOW_STARTS:
        trial_start = start - datetime.timedelta(WINDOW_DAYS)
        trial, known = (reliable(with_usual_sales(days.filter(F.col("sale_date") < F.lit(end)), before))
                        for end, before in ((start, trial_start), (start + datetime.timedelta(WINDOW_DAYS), start)))
        asked = window(known, start)
        if asked.isEmpty():
            results.append((start, 0, None, None))
            continue
        errors = {}
        if not window(trial, trial_start).isEmpty():
            errors = {p: metric.evaluate(fit(trial, trial_start, p).transform(window(trial, trial_start))) for p in PENALTIES}
        path = os.path.join(job_dir, f"model-{start}")
        fit(known, start, min(errors, key=errors.get, default=PENALTIES[0])).write().save(path)
        forecasts = PipelineModel.load(path).transform(asked)
        results.append((start, *forecasts.select(F.count("*"), relative_error("sales", "forecast"), relative_error("sales", "baseline")).first()))
    return spark.createDataFrame(results, "window_start date, n bigint, rmspe double, baseline_rmspe double")
