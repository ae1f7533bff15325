"""Near-duplicate documents: an exact Jaccard join of word shingles by parity sketches.

Every shingle of a set flips one bit of a sketch, so the sketches of two sets differ in at most as many
bits as the sets differ in shingles. For sets of a size band the similarity bounds that difference
by some D. A sketch cut into D + 1 + e blocks therefore agrees with that of every similar
set in at least 1 + e blocks. Documents that agree in so many blocks are gathered into clusters, and
within a cluster every pair is compared by its whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tabwright.llm.common import bound, documents, few_or_shuffled, once_each, one_result, staged, words
from tabwright.llm.components import components

#: Each size band ends at this many times its start.
BAND_RATIO = 1.4
#: Blocks with at most so many documents are compared pair by pair; larger ones by their hub.
SMALL_BLOCK = 16
#: A cluster is split into tiles of about so many documents and shingles, and compared tile by tile.
TILE_DOCS = 1024
TILE_SHINGLES = 2_000_000


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``words`` words; sets are linked from ``percent`` per cent of common shingles on."""

    words: int = 5
    percent: int = 80

    def differing(self, largest: int) -> int:
        """Most shingles in which two linked sets of at most ``largest`` shingles can differ."""
        return 2 * largest * (100 - self.percent) // (100 + self.percent)

    def spare(self, differing: int) -> int:
        """Extra blocks: the more of them, the more blocks must agree, and the fewer agree by chance."""
        return 1 + -(-(differing + 1) * (5 if self.percent >= 90 else 7) // 20)


def shingle_hashes(text: Column, size: int) -> Column:
    """Hashes of the runs of ``size`` words, A-Z lower-cased. A shorter text is one run; without words there is none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    ids = F.transform(words(lowered), lambda w: F.xxhash64(w))
    runs = lambda h: F.transform(F.slice(h, 1, F.size(h) - (size - 1)), lambda a, i: F.xxhash64(a, *[F.get(h, i + j) for j in range(1, size)]))
    return bound(ids, lambda h: F.when(F.size(h) >= size, runs(h)).when(F.size(h) > 0, F.array(F.xxhash64(F.size(h), h))).otherwise(
        F.array().cast("array<bigint>")))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def band_starts() -> np.ndarray:
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND_RATIO)))
    return np.array(starts)


def block_keys(shingles: np.ndarray, band: int, starts: np.ndarray, like: Similarity) -> tuple[np.ndarray, int]:
    """One key for each block of the set's sketch in a size band, and how many must agree.

    A block's key is the XOR of numbers that stand for its set bits; a shingle that flips a bit
    back cancels its number. The last bit of a key tells whether no shingle fell into the block. Sets so small that
    linked ones are equal have no keys.
    """
    differing = like.differing(int(starts[band + 1]) - 1)
    if not differing:
        return np.empty(0, np.uint64), 1
    spare = like.spare(differing)
    n = differing + 1 + spare
    spread = mixed(shingles + np.uint64(7919 * band + 1))
    block = (spread % np.uint64(n)).astype(np.int64)
    order = np.argsort(block, kind="stable")
    held = np.bincount(block, minlength=n)
    filled = np.flatnonzero(held)
    content = np.zeros(n, np.uint64)
    content[filled] = np.bitwise_xor.reduceat(mixed(spread[order]), (np.cumsum(held) - held)[filled])
    place = mixed(np.arange(n, dtype=np.uint64) + np.uint64(band << 40))
    return mixed(content ^ place) & ~np.uint64(1) | (held == 0), spare + 1


def sketches(docs: DataFrame, like: Similarity) -> DataFrame:
    """Per row its number of shingles, a hash of its set, and its block keys in its own size band and, where a
    linked set may lie in the next band, in that one."""
    starts = band_starts()
    names = ["doc_id", "row", "text_hash", "n", "set_hash", "set_check", "keys", "need", "next_keys", "next_need"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("shingles")
            flat, ends = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), column.offsets.to_numpy() - column.offsets[0].as_py()
            out: dict[str, list] = {k: [] for k in names[3:]}
            for a, b in zip(ends[:-1], ends[1:]):
                s = np.unique(flat[a:b])
                n = len(s)
                band = int(np.searchsorted(starts, n, "right")) - 1
                keys, need = block_keys(s, band, starts, like) if n else (np.empty(0, np.uint64), 1)
                later, next_need = block_keys(s, band + 1, starts, like) if n and 100 * n // like.percent >= starts[band + 1] else (np.empty(0, np.uint64), 1)
                values = n, np.bitwise_xor.reduce(mixed(s)) if n else 0, np.add.reduce(mixed(s + np.uint64(1))) if n else 0, keys, need, later, next_need
                for k, v in zip(out, values):
                    out[k].append(v)
            signed = lambda v: pa.array(np.array(v, np.uint64).view(np.int64))

            def lists(v: list[np.ndarray]) -> pa.Array:
                offsets = np.cumsum([0, *map(len, v)]).astype(np.int32)
                return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(v).view(np.int64)))

            whole = lambda v: pa.array(v, pa.int64())
            columns = [batch.column(c) for c in names[:3]] + [whole(out["n"]), signed(out["set_hash"]), signed(out["set_check"]), lists(out["keys"]), whole(out["need"]), lists(out["next_keys"]), whole(out["next_need"])]
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.xxhash64("text").alias("text_hash"), shingle_hashes(F.col("text"), like.words).alias("shingles"))
    return rows.mapInArrow(run, f"doc_id {kind}, row bigint, text_hash bigint, n bigint, set_hash bigint, set_check bigint, "
                                "keys array<bigint>, need bigint, next_keys array<bigint>, next_need bigint")


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` whose components hold every linked pair of the different sets ``sets``.

    Blocks that only one set has are dropped first, then sets that agree with others in too few blocks. Pairs are
    counted in blocks of at most SMALL_BLOCK sets. In larger blocks each set is tied to one hub, so the
    number of rows stays in proportion to the input however large a group of near copies is.
    """
    blocks = sets.select("row", F.lit(False).alias("later"), F.explode("keys").alias("key")).union(
        sets.select("row", F.lit(True), F.explode("next_keys")))
    met = staged(blocks.withColumn("size", F.count("*").over(Window.partitionBy("key"))).filter("size > 1").drop("size"), "met-blocks")
    needs = sets.select("row", F.lit(False).alias("later"), "need").union(sets.select("row", F.lit(True), "next_need"))
    enough = met.groupBy("row", "later").agg(F.count("*").alias("met")).join(needs, ["row", "later"]).filter("met >= need").drop("met")
    met = met.join(enough, ["row", "later"])
    sizes = met.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
    met = staged(met.join(sizes, "key"), "met-enough")

    large = met.filter(F.col("size") > SMALL_BLOCK)
    in_large = staged(large.groupBy("row", "later").agg(F.count("*").alias("large"), F.sum(F.col("key").bitwiseAND(F.lit(1))).alias("empty")), "large-blocks")
    pairs = (
        met.filter(F.col("size") <= SMALL_BLOCK).groupBy("key", "need").agg(F.sort_array(F.collect_list(F.struct("row", "later"))).alias("of"))
        .select("need", F.posexplode("of").alias("i", "a"), "of")
        .select("need", "a", F.explode(F.slice("of", F.col("i") + 2, SMALL_BLOCK)).alias("b"))
        .groupBy("a", "b", "need").agg(F.count("*").alias("small"))
    )
    of = lambda side: in_large.select(F.struct("row", "later").alias(side), F.col("large").alias(f"large_{side}"))
    agreeing = F.col("small") + F.least(F.coalesce("large_a", F.lit(0)), F.coalesce("large_b", F.lit(0)))
    pairs = pairs.join(of("a"), "a", "left").join(of("b"), "b", "left").filter(agreeing >= F.col("need"))
    tied = large.join(in_large, ["row", "later"]).filter("large >= need and (key & 1 = 0 or empty >= need)").select("key", "row")
    hubs = tied.groupBy("key").agg(F.min("row").alias("hub"))
    return pairs.select(F.col("a.row").alias("a"), F.col("b.row").alias("b")).union(tied.join(hubs, "key").select("row", "hub"))


def linked_in_tile(rows: np.ndarray, flat: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set the smallest row that links within the tile lead to. ``flat`` holds the sets one after another."""
    m = len(rows)
    values, column, held = np.unique(flat, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(m), sizes)
    number = np.cumsum(held > 1) - 1
    common = held[column] > 1
    column, owner = number[column[common]], owner[common]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    both = np.zeros((m, m), np.float32)
    width = 2048
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((m, width), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        both += has @ has.T
    links = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(links, True)
    label = rows.copy()
    while True:
        lower = np.array([label[x].min() for x in links])
        if (lower == label).all():
            return label
        label = lower


def verified_links(docs: DataFrame, sets: DataFrame, clusters: DataFrame, like: Similarity) -> DataFrame:
    """Exact links within ``clusters`` (node, component), each set tied to the smallest row of its tile that it reaches."""
    chosen = sets.join(clusters, F.col("row") == F.col("node")).select("row", "doc_id", "text_hash", "n", "component")
    chosen = staged(chosen, "compared-sets")
    tiles = chosen.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / TILE_DOCS), F.ceil(F.sum("n") / TILE_SHINGLES)).alias("tiles"))
    chosen = staged(chosen.join(tiles, "component").withColumn("tile", F.pmod(F.xxhash64("row"), F.col("tiles"))), "compared-tiles")
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("tiles") - 1), lambda j: (j != F.col("tile")) | (F.col("tiles") == 1))
    texts = docs.select(F.col("doc_id").alias("of"), "text", F.xxhash64("text").alias("hash"))
    held = (
        texts.join(few_or_shuffled(chosen), F.col("of").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
        .select("component", "row", "tile", F.array_distinct(shingle_hashes(F.col("text"), like.words)).alias("shingles"), others.alias("others"))
        .select("component", "row", "tile", "shingles", F.explode("others").alias("other"))
        .select("component", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), "row", "shingles")
    )

    def compare(table: pa.Table) -> pa.Table:
        rows, first = np.unique(table.column("row").to_numpy(), return_index=True)  # copies under one id come twice
        found = table.column("shingles").combine_chunks().take(pa.array(first))
        sizes = np.diff(found.offsets.to_numpy()).astype(np.int64)
        label = linked_in_tile(rows, found.flatten().to_numpy(zero_copy_only=False), sizes, like.percent)
        moved = label != rows
        return pa.table({"a": rows[moved], "b": label[moved]})

    return held.groupBy("component", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def near_copies(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that links lead to, for every row.

    Equal sets are collapsed to one first, so copies are never paired. Rows without words are linked with
    nothing. Rows that share a doc_id are compared each by its own text; a null doc_id is never the smallest unless alone.
    """
    with one_result(docs.sparkSession):
        rows = staged(sketches(docs, like), "sketches")
        equal = rows.filter("n > 0").groupBy("n", "set_hash", "set_check").agg(F.min("row").alias("first"), F.count("*").alias("copies")).filter("copies > 1").drop("copies")
        members = rows.select("doc_id", "row", "n", "set_hash", "set_check").join(equal, ["n", "set_hash", "set_check"], "left")
        members = staged(members.select("doc_id", "row", "n", F.coalesce("first", "row").alias("first")), "set-members")
        sets = rows.join(few_or_shuffled(staged(members.filter("first <> row").select("row"), "equal-sets")), "row", "left_anti")
        clusters = components(candidate_links(sets))
        groups = components(verified_links(docs, sets, clusters, like))
        grouped = members.join(groups, F.col("first") == F.col("node"), "left").select("doc_id", "n", F.coalesce("component", "first").alias("component"))
        grouped = staged(grouped, "near-copies")
    smallest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("size")).filter("size > 1").drop("size")
    return grouped.join(smallest, "component", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that share at least nine tenths of their three-word shingles, directly or through others."""
    return near_copies(documents(spark, data_dir), Similarity(words=3, percent=90))


def without_near_copies(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id, once. Rows without a doc_id stay."""
    docs = once_each(docs)
    gone = near_copies(docs, like).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(few_or_shuffled(staged(gone, "dropped-near-copies")), "doc_id", "left_anti").select(*docs.columns)
