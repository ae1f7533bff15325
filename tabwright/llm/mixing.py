"""Mixing sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.llm.common import documents, n_words, staged

SHARE = 1.5
MAX_EPOCHS = 2.0
SEED = 17
WEIGHT_PATTERN = (5.0, 2.0, 1.0)

#: A document's place in its source's random order is a 64-bit hash; its top 12 bits number a bucket.
BUCKET_SHIFT = 52


def source_targets(sources: DataFrame, share: float = SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target``, the amount each source gives to the mix.

    ``sources`` has one row per source: ``source``, ``source_size`` and ``weight``. The mix is
    ``share`` times all sizes. Each source gets its part by weight, but never more than
    ``max_epochs`` times its size; what is cut off goes to the others by weight, again and
    again until no source is above its limit. The end of that process is one water level:
    every target is the smaller of the limit and weight times level. With the sources sorted by
    limit over weight, the sources at their limit come first, and the level that each
    place would give is highest at the right one. Sources with no (or null) weight get 0.
    When all limits together are below the mix, each source gives its limit.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    limit = F.col("source_size") * F.lit(max_epochs)
    by_ratio = Window.orderBy(F.col("_ratio").asc_nulls_last(), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    limits_before = F.coalesce(F.sum("_limit").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights_from = F.sum("_weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("_weight", weight)
        .withColumn("_limit", limit)
        .withColumn("_ratio", F.try_divide("_limit", "_weight"))
        .withColumn("_total", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("_level", F.try_divide(F.col("_total") - limits_before, weights_from))
        .withColumn("_level", F.coalesce(F.max("_level").over(everything), F.lit(0.0)))
        .withColumn("target", F.least("_limit", F.col("_weight") * F.col("_level")))
        .drop("_weight", "_limit", "_ratio", "_total", "_level")
    )


def place(key: Column, seed: int) -> Column:
    """A document's place in the random order of its source."""
    return F.xxhash64(F.lit(seed), key)


def repetition_cuts(sized: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """One row per source with the repetitions of its documents.

    ``sized`` has ``doc_id``, ``source`` and ``size``. A source whose target is e times its size
    is taken floor(e) times in whole (``whole``); the rest is met by one more copy of the
    documents that come first in a seeded random order, up to the bucket ``cut_bucket`` and
    within it the place ``cut``. Only the one bucket that holds the cut is ever sorted.
    """
    spot = sized.select("source", "size", place(F.col("doc_id"), seed).alias("place"))
    spot = spot.withColumn("bucket", F.shiftright("place", BUCKET_SHIFT))
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    needs = (
        targets.withColumn("whole", F.floor(epochs))
        .withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
        .select(F.col("source").alias("of"), "source_size", "target", "whole", "rest")
    )
    running = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("bucket_size").over(running), F.lit(0))
    crossing = (
        spot.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
        .withColumn("before", before)
        .join(needs, F.col("source").eqNullSafe(F.col("of")))
        .filter(F.col("before") <= F.col("rest"))
        .groupBy("of", "source_size", "target", "whole", "rest")
        .agg(F.max(F.struct("bucket", "before")).alias("last"))
        .select("of", "source_size", "target", "whole", "rest", F.col("last.bucket").alias("cut_bucket"), "last.before")
    )
    inside = Window.partitionBy("source").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        spot.join(crossing, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("cut_bucket")))
        .withColumn("middle", F.col("before") + F.coalesce(F.sum("size").over(inside), F.lit(0)) + F.col("size") / 2)
        .groupBy("of", "source_size", "target", "whole", "cut_bucket")
        .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("place"))).alias("cut"))
    )
    return cuts


def with_repeats(docs: DataFrame, cuts: DataFrame, seed: int = SEED) -> DataFrame:
    """Add ``repeats`` and the columns of ``cuts`` to each document. A document's repetitions depend
    on its source's row of ``cuts`` and its own id alone, so no text is shuffled."""
    spot = place(F.col("doc_id"), seed)
    bucket = F.shiftright(spot, BUCKET_SHIFT)
    extra = (bucket < F.col("cut_bucket")) | ((bucket == F.col("cut_bucket")) & F.coalesce(spot <= F.col("cut"), F.lit(False)))
    joined = docs.join(cuts, docs["source"].eqNullSafe(cuts["of"]), "left")
    return joined.withColumn("repeats", F.coalesce(F.col("whole") + extra.cast("bigint"), F.lit(0)).cast("bigint"))


def pattern_weights(sized: DataFrame, pattern: tuple[float, ...] = WEIGHT_PATTERN) -> DataFrame:
    """Sizes of the sources, with weights that follow ``pattern`` in code-point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, pattern)), (rank % len(pattern) + 1).cast("int"))
    return sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)


def mixed_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents: how many words of each document the mix takes, repeats counted.

    Null texts have size 0. Rows that share a doc_id share its place in the order and so are
    taken together. The result is empty for an empty table.
    """
    docs = documents(spark, data_dir)
    sized = staged(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")), "mix-sizes")
    cuts = repetition_cuts(sized, source_targets(pattern_weights(sized)))
    return with_repeats(sized, cuts).select(
        "doc_id", "source", "size", F.col("source_size").cast("bigint").alias("source_size"), "target",
        (F.col("size") * F.col("repeats")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as the mix holds them: each row as often as it is taken, with its own columns."""
    sized = staged(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")), "mix-sizes")
    cuts = staged(repetition_cuts(sized, source_targets(pattern_weights(sized))), "mix-cuts")
    taken = with_repeats(docs.select(F.struct("*").alias("_doc"), "doc_id", "source"), cuts)
    return taken.select("_doc", F.explode(F.array_repeat(F.lit(0), F.col("repeats").cast("int")))).select("_doc.*")
