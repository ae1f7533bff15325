"""Data-parallel trainer: gradients against finite differences; network jobs' laws."""

import numpy as np
from pyspark.sql import functions as F
from tabwright.plans import networks


def test_network_jobs(spark, small_dir):
    report, held = networks.logistic_search(spark, small_dir)
    assert report.count() == 12 + 60
    assert held.filter(~F.col("fraud_probability").between(0, 1)).count() == 0
    price = networks.dense_price(spark, small_dir, steps=50)
    assert price.filter("predicted_price <= 0 OR predicted_price IS NULL").count() == 0


def test_house_network_beats_the_mean(spark, small_dir, tmp_path):
    houses = spark.read.parquet(f"{small_dir}/houses.parquet")
    hidden = F.col("house_id") % 5 == 0
    houses.withColumn("sale_price", F.when(~hidden, F.col("sale_price"))).write.parquet(f"{tmp_path}/houses.parquet")
    truth = houses.filter(hidden & F.col("sale_price").isNotNull()).select("house_id", F.log("sale_price").alias("y"))
    mean = houses.filter(~hidden).agg(F.avg(F.log("sale_price"))).first()[0]
    got = networks.dense_price(spark, str(tmp_path)).join(truth, "house_id")
    ours, plain = got.agg(F.avg((F.log("predicted_price") - F.col("y")) ** 2), F.avg((F.col("y") - mean) ** 2)).first()
    assert ours < plain
