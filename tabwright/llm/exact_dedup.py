"""Exact deduplication by recipes of content-defined chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.common import documents, few_or_shuffled, once_each, staged

#: A chunk ends at the first full stop or line end after MIN_CHUNK characters, or at MAX_CHUNK characters.
MIN_CHUNK = 1024
MAX_CHUNK = 8192


def chunks(text: Column, shortest: int = MIN_CHUNK, longest: int = MAX_CHUNK) -> Column:
    """Cut a text into chunks whose ends depend on nearby content only; they join up to the text."""
    pattern = rf"(?s).{{{shortest},{longest}}}?[.\n]|.{{1,{longest}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def recipes(docs: DataFrame) -> DataFrame:
    """Per row the SHA-256 of its text and its recipe: the ordered identifiers of its chunks.

    A chunk's identifier is a 64-bit hash that all chunks with another SHA-256 must not share.
    Hashes that fail this test (about n * n / 2**65 of n chunks, so none or a handful) are
    collected, and their chunks are told apart by SHA-256 in ``told_apart``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    part = F.transform(chunks(text), lambda c: F.struct(F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("sha")))
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.sha2(text, 256).alias("text_sha256"), part.alias("parts"))
    rows = staged(rows, "recipes")
    shared = (
        rows.select(F.inline("parts")).distinct().groupBy("id").agg(F.count("*").alias("texts"))
        .filter("texts > 1").select("id")
    )
    clashes = [r["id"] for r in shared.collect()]
    told = F.filter("parts", lambda p: p["id"].isin(clashes)) if clashes else F.slice("parts", 1, 0)
    return rows.select("doc_id", "row", "text_sha256", F.col("parts.id").alias("recipe"),
                       F.transform(told, lambda p: p["sha"]).alias("told_apart"))


def copies(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` by text and keep the one with the largest doc_id.

    Null counts as an empty text, and all empty texts are copies. Of rows that share
    the largest doc_id exactly one is kept; a null doc_id is the smallest.
    Groups are summed in part before the shuffle and only groups of two or more are
    joined back, so a text that a third of the rows hold costs no more than others.
    """
    rows = recipes(docs)
    groups = (
        rows.groupBy("recipe", "told_apart")
        .agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        rows.join(groups, ["recipe", "told_apart"], "left")
        .select(
            "doc_id",
            F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
            F.coalesce("n", F.lit(1)).cast("bigint").alias("group_size"),
            F.coalesce(F.col("row") == F.col("keep.row"), F.lit(True)).alias("kept"),
            "text_sha256",
        )
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id of the copy that stays, its group's size and its text's SHA-256."""
    return copies(documents(spark, data_dir))


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id stays, repeated ones once. Rows without a doc_id stay; rows that share one share its fate."""
    docs = once_each(docs)
    gone = copies(docs).groupBy("doc_id").agg(F.max("kept").alias("kept")).filter("not kept").select("doc_id")
    return docs.join(few_or_shuffled(staged(gone, "dropped-copies")), "doc_id", "left_anti").select(*docs.columns)
