"""Prefix trie of conversations: which beginnings they share, and what one pass over each would save.

Every conversation is cut into blocks of BLOCK turns. A block is one row: the hash of all turns
before it and one column per turn. ROLLUP over these columns aggregates all prefixes of all
conversations at once; a longer conversation goes on in further rows, grouped under the node
in which its last block ended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.llm.common import n_words, staged

#: Turns per block, one ROLLUP column each.
BLOCK = 8
NODE = ["depth", "a", "b"]
COLUMNS = [f"t{i + 1}" for i in range(BLOCK)]

ROLLUP_SQL = f"""
SELECT before, before_a, before_b, {', '.join(COLUMNS)}, {BLOCK} - bit_count(grouping_id()) AS level,
       min(conv_id) AS conv_id, count(*) AS n_convs, sum(saved) AS saved, sum(leaves) AS leaves
FROM {{blocks}}
GROUP BY before, before_a, before_b, ROLLUP ({', '.join(COLUMNS)})
"""


def turn_blocks(turns: DataFrame) -> DataFrame:
    """One row per conversation and BLOCK turns: the prefix before them, and a struct per turn.

    A prefix is told by its number of turns and two 64-bit hashes, each the XOR of its turns' hashes
    salted with their places. ``ends`` says whether the conversation ends in the block.
    Only hashes and word counts are shuffled, never texts.
    """
    said = lambda seed: F.xxhash64(F.lit(seed), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    turn = turns.filter("conv_id is not null").select("conv_id", "turn", said(1).alias("a"), said(2).alias("b"), n_words(F.col("text")).alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    salted = turn.withColumn("place", F.row_number().over(order)).select(
        "conv_id", "place", F.struct(F.xxhash64("place", "a").alias("a"), F.xxhash64("place", "b").alias("b"), "words").alias("t"))
    order = Window.partitionBy("conv_id").orderBy("place")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    blocks = salted.select(
        "conv_id", (F.col("place") - 1).alias("before"),
        *[F.coalesce(F.bit_xor(f"t.{h}").over(earlier), F.lit(0)).alias(f"before_{h}") for h in "ab"],
        F.collect_list("t").over(order.rowsBetween(0, BLOCK)).alias("next"),
    ).filter(F.col("before") % BLOCK == 0)
    return blocks.select("conv_id", "before", "before_a", "before_b", *[F.get("next", F.lit(i)).alias(c) for i, c in enumerate(COLUMNS)],
                         (F.size("next") <= BLOCK).alias("ends"))


def hashed(h: str) -> Column:
    """Hash of the prefix that a block's turns continue up to its last one that is not null."""
    value = F.col(f"before_{h}")
    for c in COLUMNS:
        value = value.bitwiseXOR(F.coalesce(F.col(c)[h], F.lit(0)))
    return value


def rolled_up(blocks: DataFrame) -> DataFrame:
    """Every prefix with its parent, the number of its conversations, the smallest of them, and the sums of their shares."""
    last = F.coalesce(*[F.col(c) for c in reversed(COLUMNS)])
    rolled = blocks.sparkSession.sql(ROLLUP_SQL, blocks=blocks)
    reached = F.get(F.array(*[F.col(c).isNotNull() for c in COLUMNS]), F.col("level") - 1)
    nodes = rolled.filter(F.when(F.col("level") == 0, F.col("before") == 0).otherwise(reached))
    return nodes.select(
        (F.col("before") + F.col("level")).cast("bigint").alias("depth"), hashed("a").alias("a"), hashed("b").alias("b"),
        F.coalesce(last["words"], F.lit(0)).alias("words"),
        *[hashed(h).bitwiseXOR(F.coalesce(last[h], F.lit(0))).alias(f"parent_{h}") for h in "ab"],
        "conv_id", "n_convs", "saved", "leaves")


def id_digests(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of its conversations' ids in ascending order, joined by commas.

    The ids come sorted and are hashed as they pass, so a node in which a third of all conversations end needs no more memory than others.
    """
    schema = "depth bigint, a bigint, b bigint, ends_sha256 string"

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, conv_id in zip(*[c.to_pylist() for c in batch.columns]):
                if key == node:
                    digest.update(b",%d" % conv_id)
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(b"%d" % conv_id)
            yield rows(done)
        if node:
            yield rows([(*node, digest.hexdigest())])

    def rows(found: list[tuple]) -> pa.RecordBatch:
        types = [("depth", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]
        return pa.RecordBatch.from_pylist([dict(zip(NODE + ["ends_sha256"], r)) for r in found], pa.schema(types))

    placed = ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return placed.mapInArrow(digests, schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of all conversations: one row per distinct sequence of first turns, the empty one included.

    ``turns`` holds conv_id, turn, role and text; ``conversations`` may name further ids that have no
    turns. Turns follow their number, nulls first; ties follow an order that depends on role and text alone.
    Repeated rows are turns of their own. A null role or text is empty; turns without conv_id are left out.
    Without conversations there are no nodes.

    A node is named by its smallest conversation ``conv_id`` and its ``depth``. ``saved_tokens`` are the words
    that need not be read again in its subtree when each node is read once instead of once per conversation.
    A conversation *owns* the nodes that it names: a stretch from some depth to its end. So the sum over a
    subtree is the sum of what its conversations own, less what the naming one owns above the node.
    """
    share = [F.lit(0).cast("bigint").alias("saved"), F.lit(0).cast("bigint").alias("leaves")]
    blocks = turn_blocks(turns)
    if conversations is not None:
        ids = conversations.select("conv_id").filter("conv_id is not null").distinct()
        blocks = ids.join(blocks, "conv_id", "full").fillna(0, ["before", "before_a", "before_b"]).fillna(True, ["ends"])
    blocks = staged(blocks, "turn-blocks")
    nodes = rolled_up(blocks.select("*", *share)).drop("saved", "leaves")
    parent = [(F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")]
    nodes = staged(nodes, "trie-nodes")
    children = nodes.filter("depth > 0").groupBy(*parent).agg(F.count("*").alias("n_children"))
    nodes = staged(nodes.join(children, NODE, "left").fillna(0, ["n_children"]).withColumn("saved", (F.col("n_convs") - 1) * F.col("words")), "trie-children")

    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    sums = rolled_up(blocks.join(owned, "conv_id", "left").fillna(0, ["saved", "leaves"])).select(*NODE, F.col("saved").alias("owned"), "leaves")
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    ends = blocks.filter("ends").select(
        (F.col("before") + sum(F.col(c).isNotNull().cast("int") for c in COLUMNS)).cast("bigint").alias("depth"),
        hashed("a").alias("a"), hashed("b").alias("b"), "conv_id")
    names = nodes.select(*NODE, F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.withColumn("above", F.coalesce(F.sum("saved").over(above), F.lit(0)))
        .join(sums, NODE).join(id_digests(ends), NODE, "left")
        .select("conv_id", F.col("depth").alias("node_depth"), *parent, "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
                (F.col("owned") - F.col("above")).alias("saved_tokens"),
                F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
        .join(names, NODE, "left")
        .select("conv_id", F.col("node_depth").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    )
