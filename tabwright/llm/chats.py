"""Chat formatting: logged conversations without those that only begin a longer one.

A logger that saves a conversation after every turn leaves many snapshots of it. Each snapshot
is a prefix of the last one, and only the last one is rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.llm.common import staged


def turn_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))


def prefixes(turns: DataFrame) -> DataFrame:
    """Two rolling hashes of each conversation's beginning after every turn, and its number of turns.

    A turn counts by its place, role and text. Each place's hash is folded into the running value,
    so a conversation is read once, in order, without its texts. Turns without an id belong to no
    conversation and are left out.
    """
    hashed = turns.filter("conv_id is not null").select("conv_id", "turn", turn_hash(1).alias("a"), turn_hash(2).alias("b")).distinct()
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "a", "b")
    placed = hashed.withColumn("length", F.row_number().over(order))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return placed.select(
        "conv_id", "length",
        F.bit_xor(F.xxhash64("length", "a")).over(so_far).alias("a"),
        F.bit_xor(F.xxhash64("length", "b")).over(so_far).alias("b"),
        F.count("*").over(Window.partitionBy("conv_id")).alias("turns"))


def maximal(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` of the conversations that are no beginning of another. Of equal ones the smallest id stays."""
    begun = staged(prefixes(turns), "turn-prefixes")
    whole = begun.filter("length = turns").groupBy("turns", "a", "b").agg(F.min("conv_id").alias("conv_id"))
    inner = begun.filter("length < turns").select(F.col("length").alias("turns"), "a", "b").distinct()
    return whole.join(inner, ["turns", "a", "b"], "left_anti").select("conv_id", "turns")


def rendered(turns: DataFrame, begin: str = "<|", end: str = "|>\n") -> DataFrame:
    """One row per maximal conversation with its turns as one text.

    Turns follow their number, nulls last; repeated rows count once; a null role or text is empty.
    Turns with a null ``conv_id`` are left out.
    A rendered conversation is one value, so it must fit into memory.
    """
    kept = staged(maximal(turns), "maximal-chats")
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).join(kept, "conv_id")
    place = F.struct(F.col("turn").isNull().alias("last"), "turn", turn_hash(1).alias("a"), turn_hash(2).alias("b"), "role", "text")
    parts = F.transform(F.array_sort(F.collect_set(place)), lambda t: F.concat(F.lit(begin), t["role"], F.lit(end), t["text"]))
    return said.groupBy("conv_id", "turns").agg(F.array_join(parts, "\n").alias("rendered"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every maximal conversation of the ``conversations`` table."""
    return rendered(spark.read.parquet(f"{data_dir.rstrip('/')}/conversations.parquet"))
