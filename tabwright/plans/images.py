"""Labelled images: preparation as model input, a store of vectors that grows by what is new, and a classifier on them."""

from __future__ import annotations

import os

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.columns import uniform
from tabwright.operators.images import embedded, folder_label, prepared
from tabwright.session import holds_files, scratch_path
from tabwright.sources.tables import load


def read_labelled_files(spark: SparkSession, folder: str, pattern: str = "*", per_label: int | None = None, seed: int = 5) -> DataFrame:
    """``path``, ``modified_at``, ``content`` and ``label`` of all files in the class folders below ``folder``.

    The label is the lower-cased folder name, so folders that differ only in case are one class.
    ``per_label`` keeps a random choice of that many files of each class. Only listings are read for the choice, and
    each task passes on at most that many files of a class.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).load(folder)
    files = files.select("path", F.col("modificationTime").alias("modified_at"), "content", folder_label(F.col("path")).alias("label"))
    if per_label is None:
        return files
    order = Window.partitionBy("label").orderBy(uniform(seed, "path"), "path")
    chosen = files.select("path", "label").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_label)
    return files.join(chosen.select("path"), "path", "left_semi")


def write_unreadable(images: DataFrame, path: str) -> None:
    """Set the files that could not be decoded aside, with the reason."""
    images.filter("reason IS NOT NULL").select("image_id", "path", "reason").write.parquet(path)


def labelled_image_preparation(spark: SparkSession, data_dir: str, size: int = 32, job_dir: str | None = None) -> DataFrame:
    """``image_id``, ``label`` and ``pixels`` of every readable image file.

    The prepared images are stored in ``job_dir`` (a new folder beside the checkpoints by default), with the unreadable files next to them.
    """
    job_dir = job_dir or scratch_path(spark, "prepared-images")
    everything = os.path.join(job_dir, "files")
    files = load(spark, data_dir, "image_files").select("image_id", "path", folder_label(F.col("path")).alias("label"), "content")
    prepared(files, size).write.parquet(everything)
    images = spark.read.parquet(everything)
    write_unreadable(images, os.path.join(job_dir, "unreadable"))
    return images.filter("reason IS NULL").select("image_id", "label", "pixels")


# ---------------------------------------------------------------- vectors

STORE = "image_id bigint, model_id bigint, fingerprint string, vector array<double>, reason string, stored_at timestamp"


def current_model(models: DataFrame) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Id, input size, weights (a row per unit) and bias of the newest model."""
    row = models.orderBy(F.col("model_id").desc()).first()
    return row["model_id"], row["input_size"], np.array(row["weights"]).reshape(len(row["bias"]), -1), np.array(row["bias"])


def append_vectors(files: DataFrame, models: DataFrame, store: str) -> int:
    """Run the newest model on the files that have no vector of it in ``store``, append theirs, and return the model's id.

    The store is keyed by image, model and a fingerprint of the file's content, so a changed file is run again and a
    new model runs on everything. Unreadable files are stored with their reason and not tried again. A rerun appends nothing.
    """
    spark = files.sparkSession
    model_id, size, weights, bias = current_model(models)
    files = files.select("image_id", F.sha2("content", 256).alias("fingerprint"), "content")
    if holds_files(spark, store):
        done = spark.read.schema(STORE).parquet(store).filter(F.col("model_id") == model_id).select("image_id", "fingerprint")
        files = files.join(done, ["image_id", "fingerprint"], "left_anti")
    new = embedded(files, size, weights, bias).select("image_id", F.lit(model_id).cast("bigint").alias("model_id"), "fingerprint", "vector", "reason",
                                                      F.current_timestamp().alias("stored_at"))
    new.write.mode("append").parquet(store)
    return model_id


def vectors_of(files: DataFrame, store: str, model_id: int) -> DataFrame:
    """Stored result of each file as it is now, under one model."""
    stored = files.sparkSession.read.schema(STORE).parquet(store).filter(F.col("model_id") == model_id)
    return files.withColumn("fingerprint", F.sha2("content", 256)).drop("content").join(
        stored.drop("model_id").dropDuplicates(["image_id", "fingerprint"]), ["image_id", "fingerprint"])


def embedding_incremental(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The vector store after the newest model ran on all files that had no vector of it.

    A new store starts with the vectors of earlier runs; their model is not known, so it is null. Those of deleted files are left out.
    """
    store = store or scratch_path(spark, "image-vectors")
    files = load(spark, data_dir, "image_files")
    if not holds_files(spark, store):
        older = load(spark, data_dir, "image_vectors").filter("vector IS NOT NULL").join(files.select("image_id"), "image_id", "left_semi")
        older.dropDuplicates(["image_id"]).select(
            "image_id", F.lit(None).cast("bigint").alias("model_id"), F.lit(None).cast("string").alias("fingerprint"), "vector",
            F.lit(None).cast("string").alias("reason"), "stored_at").write.parquet(store)
    append_vectors(files, load(spark, data_dir, "image_models"), store)
    return spark.read.schema(STORE).parquet(store).filter("vector IS NOT NULL").select("image_id", "model_id", "vector", "stored_at")


# ---------------------------------------------------------------- classes

def split_of() -> F.Column:
    u = uniform(31, "image_id")
    return F.when(u < 0.8, "training").when(u < 0.9, "validation").otherwise("testing")


def image_class_transfer(spark: SparkSession, data_dir: str, store: str | None = None, job_dir: str | None = None) -> DataFrame:
    """Each readable image with its vector under the newest model and the class that a classifier on such vectors predicts.

    ``store`` keeps the vectors for later runs. ``job_dir`` receives the unreadable files with reasons, the saved
    classifier, and its accuracy on validation and testing images. Both are new folders beside the checkpoints by
    default. Without training images nothing is predicted.
    """
    store, job_dir = store or scratch_path(spark, "image-vectors"), job_dir or scratch_path(spark, "image-classes")
    files = load(spark, data_dir, "image_files")
    model_id = append_vectors(files, load(spark, data_dir, "image_models"), store)
    images = vectors_of(files.select("image_id", "path", folder_label(F.col("path")).alias("label"), "content"), store, model_id)
    write_unreadable(images, os.path.join(job_dir, "unreadable"))
    readable = images.filter("reason IS NULL").select("image_id", "label", split_of().alias("split"), "vector", array_to_vector("vector").alias("features"))
    training = readable.filter("split = 'training' AND label IS NOT NULL")
    columns = ["image_id", "label", "split", "vector", "predicted", "probability"]
    if training.isEmpty():
        return readable.withColumns({"predicted": F.lit(None).cast("string"), "probability": F.lit(None).cast("double")}).select(columns)
    classes = StringIndexer(inputCol="label", outputCol="class", stringOrderType="frequencyDesc").fit(training)
    classifier = LogisticRegression(labelCol="class", regParam=0.01, maxIter=200)
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=classes.labels)
    path = os.path.join(job_dir, "classifier")
    Pipeline(stages=[classifier, named]).fit(classes.transform(training)).write().save(path)
    scored = PipelineModel.load(path).transform(readable).withColumn("probability", F.array_max(vector_to_array("probability"))).select(columns)
    report = scored.filter("split <> 'training'").groupBy("split").agg(F.count("*").alias("n"), F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy"))
    report.write.parquet(os.path.join(job_dir, "accuracy"))
    return scored
