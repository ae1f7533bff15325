"""Passages that documents share, word for word or with small changes.

Documents are matched where they share a few words in a row (a seed). Matches that follow each other in both are
chained at the least gap costs, and the documents are aligned along each chain.
"""

from __future__ import annotations

import itertools
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.common import documents, few_or_shuffled, one_result, staged, words

#: Words in a seed. Of every SPACING neighbouring seeds at least one is used, the same in every text.
SEED_WORDS = 5
SPACING = 8
#: Seeds with at most so many places are matched between all of them; others are frequent, and marked by their last bits.
FEW = 16
FREQUENT_BITS = 22
#: A seed or key with more than this share of all places is joined by broadcast, so at most 1 / HOT_SHARE of them are.
HOT_SHARE = 0.001
#: A chain costs so much for each word, of either text, between two matches; a matched word gains 1.
GAP_COST = 0.1
#: Matches of two texts that are further apart, in words, are looked at separately.
MAX_GAP = 60
#: Shared passages have at least so many words, and so large a share of them agrees.
MIN_WORDS = 50
MIN_AGREEING = 0.8
#: An alignment skips at most so many words at once, and a passage begins and ends with so many equal words in a row.
MAX_SKIP = 8
SOLID = 3
#: Words beside the matches that are aligned too: a passage has no longer part without a match.
MARGIN = MIN_WORDS + SPACING + SEED_WORDS
#: Alignments are computed together for so many words.
WORDS_AT_ONCE = 2_000_000


def mixed(parts: list[np.ndarray]) -> np.ndarray:
    """One 64-bit hash of the numbers that stand at the same place of each part, in their order."""
    value = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        value = (value ^ part) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    return value


def thinned(seeds: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keep a seed only about every second SPACING where the same few words, and so the same seed, come back over and over."""
    order = np.lexsort((places, seeds))
    seed, at = seeds[order], places[order]
    new = np.ones(len(at), bool)
    new[1:] = (seed[1:] != seed[:-1]) | (np.diff(at) >= 2 * SPACING)
    step = (at - at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]) // (2 * SPACING)
    kept = np.sort(order[new | (np.diff(step, prepend=-1) != 0)])
    return seeds[kept], places[kept]


def text_seeds(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of the seeds that have the smallest hash among SPACING neighbours."""
    n = len(h) - SEED_WORDS + 1
    if n < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    every = mixed([h[j : n + j] for j in range(SEED_WORDS)])
    windows = np.lib.stride_tricks.sliding_window_view(every, min(SPACING, n))
    at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return thinned(every[at], at)


def keyed(rows: DataFrame, keys: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``seed``, ``row`` and ``at`` (a word) of the keys that a function finds in the word hashes of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch.column("hashes").value_lengths().fill_null(0).to_numpy(zero_copy_only=False).cumsum()
            words_of = np.split(batch.column("hashes").flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), ends[:-1])
            found = [keys(h) for h in words_of]
            row = np.repeat(batch.column("row").to_numpy(), [len(at) for _, at in found])
            if len(row):
                seed, at = (np.concatenate(part) for part in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(seed.view(np.int64)), pa.array(row), pa.array(at.astype(np.int32))], ["seed", "row", "at"])

    return rows.select("row", "hashes").mapInArrow(run, "seed bigint, row bigint, at int")


def long_keys(frequent: np.ndarray) -> Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Keys that span a passage, for the parts of a text where all seeds are frequent.

    ``frequent`` marks the last FREQUENT_BITS bits of frequent seeds; a rare seed marked by chance only adds keys.
    A key is MIN_WORDS words in a row, for passages word for word, or two seeds that lie
    at least MIN_WORDS / 2 words apart in so many words, for changed ones. The seeds near the ends of a
    passage depend on the words around it, so only those further inside have to be frequent.
    """
    inner = SPACING - 1, MIN_WORDS - SEED_WORDS - SPACING + 2

    def keys(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        seed, at = text_seeds(h)
        often = frequent[seed & np.uint64(len(frequent) - 1)]
        if not often.any():
            return seed[:0], at[:0]
        seen, places = [], []
        if len(h) >= MIN_WORDS:
            rare = np.zeros(len(h) + 1, np.int64)
            rare[at[~often] + 1] = 1
            rare = rare.cumsum()
            start = np.arange(len(h) - MIN_WORDS + 1)
            start = start[rare[start + inner[1]] == rare[start + inner[0]]]
            seen.append(mixed([h[start + j] for j in range(MIN_WORDS)]))
            places.append(start)
        seed, at = seed[often], at[often]
        for step in range(1, MIN_WORDS):
            apart = at[step:] - at[:-step]
            if not (apart <= MIN_WORDS - SEED_WORDS).any():
                break
            fits = np.flatnonzero((apart >= MIN_WORDS // 2) & (apart <= MIN_WORDS - SEED_WORDS))
            seen.append(mixed([seed[fits], seed[fits + step]]))
            places.append(at[fits])
        return thinned(np.concatenate([seed[:0], *seen]), np.concatenate([at[:0], *places]))

    return keys


def chained(at: list[int], other: list[int], last: list[int]) -> Iterator[list[int]]:
    """Chain the matches of two texts: lists of indices that follow each other in both texts.

    Match k runs from word ``at[k]`` to ``last[k]`` of one text, and as far from ``other[k]`` of the other. The best chain
    that ends in a match is its own length and the best earlier chain less GAP_COST for each word between. As that cost
    is a sum over both texts, the best earlier chain is a largest value among smaller places, which a Fenwick tree keeps.
    Each match is in one chain. Chains are cut where an alignment could not follow.
    """
    n = len(at)
    last_other = [o + b - a for a, o, b in zip(at, other, last)]
    places = sorted(last_other)
    tree: list[tuple[float, int]] = [(0.0, -1)] * (n + 1)
    score, before = [0.0] * n, [-1] * n
    ended = sorted(range(n), key=last.__getitem__)
    done = 0
    for k in sorted(range(n), key=at.__getitem__):
        while last[ended[done]] < at[k]:
            e = ended[done]
            value, place = (score[e] + GAP_COST * (last[e] + last_other[e]), e), bisect_left(places, last_other[e]) + 1
            while place <= n:
                tree[place] = max(tree[place], value)
                place += place & -place
            done += 1
        best, place = (0.0, -1), bisect_left(places, other[k])
        while place:
            best = max(best, tree[place])
            place -= place & -place
        gain = best[0] - GAP_COST * (at[k] + other[k])
        score[k] = last[k] - at[k] + SEED_WORDS + max(gain, 0.0)
        before[k] = best[1] if gain > 0 else -1
    used = [False] * n
    for k in sorted(range(n), key=score.__getitem__, reverse=True):
        chain: list[int] = []
        while k >= 0 and not used[k]:
            used[k] = True
            if chain:
                x, y = at[chain[-1]] - last[k], other[chain[-1]] - last_other[k]
                if max(x, y) > MAX_GAP or abs(x - y) > MAX_SKIP:
                    yield chain[::-1]
                    chain = []
            chain.append(k)
            k = before[k]
        if chain:
            yield chain[::-1]


def pair_chains(pair: np.ndarray, at: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Chains of the matches of many pairs of texts: the pair of each chain, its number of points, and the points in both texts.

    Matches a constant distance apart, with less than two SPACINGs between neighbours, are first joined to one.
    """
    order = np.lexsort((at, at - other, pair))
    pair, at, other = pair[order], at[order], other[order]
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (np.diff(pair) != 0) | (np.diff(at - other) != 0) | (np.diff(at) > 2 * SPACING)
    first, end = np.flatnonzero(new[:-1]), np.flatnonzero(new[1:])
    pair, last, at, other = pair[first], at[end], at[first], other[first]
    bounds = np.flatnonzero(np.diff(pair, prepend=-1, append=-1))
    alone = np.diff(bounds) == 1
    members, sizes = [bounds[:-1][alone]], [np.ones(alone.sum(), np.int64)]
    for low, high in zip(bounds[:-1][~alone].tolist(), bounds[1:][~alone].tolist()):
        found = list(chained(at[low:high].tolist(), other[low:high].tolist(), last[low:high].tolist()))
        members.append(low + np.array([k for chain in found for k in chain]))
        sizes.append(np.array([len(chain) for chain in found]))
    k, size = np.concatenate(members), np.concatenate(sizes)
    points = np.stack([at[k], last[k]], 1).ravel()
    return pair[k[np.cumsum(size) - size]], 2 * size, points, points - np.repeat((at - other)[k], 2)


def equal_words(x: np.ndarray, y: np.ndarray, parts: np.ndarray, size: np.ndarray, at: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, ...]:
    """Align many pairs of texts through their chains' points: the chain, and the place in both texts, of each equal word.

    ``parts`` has the bounds of each chain's part of ``x`` and ``y``, and ``at`` and ``other`` are places in these. From one point
    to the next, words are compared at the distance of the first point, and then at that of the second, with the
    change where most words agree. Before the first and after the last point the distance stays.
    """
    chain = np.repeat(np.arange(len(size)), size)
    end = np.cumsum(size)
    start = end - size
    head = np.minimum(at[start] - parts[0], other[start] - parts[2])
    tail = np.minimum(parts[1] - at[end - 1], parts[3] - other[end - 1])
    inner = np.delete(np.arange(len(at)), end - 1)
    long, wide = at[inner + 1] - at[inner], other[inner + 1] - other[inner]
    n = np.concatenate([head, np.minimum(long, wide), tail])
    i = np.concatenate([at[start] - head, at[inner], at[end - 1]])
    j = np.concatenate([other[start] - head, other[inner], other[end - 1]])
    more_i, more_j = np.zeros_like(i), np.zeros_like(j)
    more_i[len(size) : len(size) + len(inner)] = np.maximum(long - wide, 0)
    more_j[len(size) : len(size) + len(inner)] = np.maximum(wide - long, 0)
    of = np.concatenate([chain[start], chain[inner], chain[start]])
    order = np.lexsort((i, of))
    order = order[n[order] > 0]
    n, i, j, more_i, more_j, of = (v[order] for v in (n, i, j, more_i, more_j, of))

    low = np.cumsum(n) - n
    step = np.arange(n.sum()) - np.repeat(low, n)
    i, j = np.repeat(i, n) + step, np.repeat(j, n) + step
    equal = x[i] == y[j]
    moved = np.repeat(more_i + more_j > 0, n)
    if moved.any():
        later_i, later_j = i + np.repeat(more_i, n), j + np.repeat(more_j, n)
        later = equal.copy()
        later[moved] = x[later_i[moved]] == y[later_j[moved]]
        gain = np.cumsum(equal.astype(np.int64) - later)
        gain -= np.repeat(gain[low] - equal[low] + later[low], n)
        best = np.maximum.reduceat((gain << 32) - step, low)
        change = np.where(best > 0, (-best & 0xFFFFFFFF) + 1, 0)
        second = step >= np.repeat(change, n)
        i, j, equal = np.where(second, later_i, i), np.where(second, later_j, j), np.where(second, later, equal)
    return np.repeat(of, n)[equal], i[equal], j[equal]


def agreeing(i: np.ndarray, j: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and last index of the stretches of the equal words (i, j) in which enough words agree, the longest first."""
    left = [(0, len(i))]
    while left:
        low, high = left.pop()
        if high - low < MIN_AGREEING * MIN_WORDS:
            continue
        place, count = np.maximum(i[low:high] - i[low], j[low:high] - j[low]), np.arange(high - low)
        spare = count + 1 - MIN_AGREEING * (place + 1) + 1e-6
        furthest = np.maximum.accumulate(spare[::-1])[::-1]
        stop = np.searchsorted(-furthest, MIN_AGREEING * place - count, side="right") - 1
        length = np.where(stop >= count, place[stop] - place + 1, 0)
        first = int(length.argmax())
        if length[first] >= MIN_WORDS:
            last = int(stop[first])
            yield low + first, low + last
            left += [(low, low + first), (low + last + 1, high)]


def stretches(chain: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Shared passages among the equal words of alignments: index of their first and last equal word."""
    if not len(chain):
        return np.empty((0, 2), np.int64)
    other = np.diff(chain, prepend=-1) != 0
    di, dj = np.diff(i, prepend=0), np.diff(j, prepend=0)
    run = np.append(np.flatnonzero(other | (di != 1) | (dj != 1)), len(i))
    solid = np.diff(run) >= SOLID
    part = np.cumsum(other | (np.maximum(di, dj) > MAX_SKIP + 1))
    first, last = run[:-1][solid], run[1:][solid] - 1
    new = np.diff(part[first], prepend=-1) != 0
    first, last = first[new], last[np.append(new[1:], True)[: len(last)]]
    length = np.stack([i[last] - i[first], j[last] - j[first]]) + 1
    long = length.min(axis=0) >= MIN_WORDS
    whole = long & (last - first + 1 >= MIN_AGREEING * length.max(axis=0))
    found = [np.stack([first[whole], last[whole]], 1)]
    for a, b in zip(first[long & ~whole].tolist(), last[long & ~whole].tolist()):
        found += [np.array([(a + u, a + v)]) for u, v in agreeing(i[a : b + 1], j[a : b + 1]) if min(i[a + v] - i[a + u], j[a + v] - j[a + u]) + 1 >= MIN_WORDS]
    return np.concatenate(found)


def with_held(places: DataFrame, held: DataFrame) -> DataFrame:
    """Join places to the few columns that are held by seed. The most frequent seeds are joined where their places are."""
    often = F.col("places") > HOT_SHARE * places.count()
    hot = F.broadcast(held.filter(often))
    rest = places.join(hot.select("seed"), "seed", "left_anti").join(held.filter(~often), "seed")
    return places.join(hot, "seed").unionByName(rest)


def matches(rows: DataFrame) -> DataFrame:
    """Places ``at`` in text ``row`` and ``other_at`` in a later text ``other`` from which they may share a passage.

    A seed with at most FEW places is matched between all of them. Elsewhere keys that span a whole passage are
    matched, each place with the first text that has the key: any text that has it has the passage. So
    a passage in a third of all texts gives a few matches in each and never all pairs.
    """
    found = staged(keyed(rows, text_seeds), "seeds")
    held = found.groupBy("seed").agg(F.count("*").alias("places"), F.min("row").alias("low"), F.max("row").alias("high")).filter("low < high")
    held = staged(held.select("seed", "places"), "shared-seeds")
    place = F.struct("row", "at")
    few = with_held(found, held).filter(F.col("places") <= FEW).groupBy("seed").agg(F.collect_list(place).alias("all"))
    few = few.select(F.explode("all").alias("one"), "all").select("one", F.explode("all").alias("two"))

    marks = held.filter(F.col("places") > FEW).select(F.col("seed").bitwiseAND((1 << FREQUENT_BITS) - 1).alias("mark")).distinct().toArrow()
    frequent = np.zeros(1 << FREQUENT_BITS, bool)
    frequent[marks.column("mark").to_numpy()] = True
    if marks.num_rows:
        spans = staged(keyed(rows, long_keys(frequent)), "long-keys")
        ends = spans.groupBy("seed").agg(F.count("*").alias("places"), F.min(place).alias("low"), F.max(place).alias("high"))
        spans = with_held(spans, staged(ends.filter("low.row < high.row"), "key-ends")).withColumn("place", place)
        first = F.col("low.row") == F.col("row")
        many = spans.select(F.when(first, F.col("place")).otherwise(F.col("low")).alias("one"), F.when(first, F.col("high")).otherwise(F.col("place")).alias("two"))
        few = few.unionAll(many)
    return few.filter("one.row < two.row").select("one.row", "one.at", F.col("two.row").alias("other"), F.col("two.at").alias("other_at"))


def chains(found: DataFrame) -> DataFrame:
    """Chain the matches of each two texts: a row per chain, with its points ``at`` and ``other_at`` in both texts."""
    names = ["row", "other", "at", "other_at"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, np.int64)] * 4
        for batch in itertools.chain((b for b in batches if b.num_rows), [None]):
            if batch is not None:
                rest = [np.concatenate([r, batch.column(n).to_numpy().astype(np.int64)]) for r, n in zip(rest, names)]
            row, other, at, other_at = rest
            if not len(row):
                return
            new = np.append(True, (np.diff(row) != 0) | (np.diff(other) != 0))
            # the last pair may go on in the next batch
            ready = len(row) if batch is None else int(np.flatnonzero(new)[-1])
            if not ready:
                continue
            rest = [r[ready:] for r in rest]
            pair, size, points, others = pair_chains(np.cumsum(new[:ready]), at[:ready], other_at[:ready])
            first = np.flatnonzero(new[:ready])[pair - 1]
            offsets = pa.array(np.append(0, np.cumsum(size)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(p, pa.int32())) for p in (points, others)]
            yield pa.RecordBatch.from_arrays([pa.array(row[first]), pa.array(other[first]), *lists], names)

    pairs = found.select(names).repartition("row", "other").sortWithinPartitions("row", "other")
    return pairs.mapInArrow(run, "row bigint, other bigint, at array<int>, other_at array<int>")


def aligned(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Passages along the chains of a batch: index of the chain, first word and length in both texts, and number of equal words."""
    flat = {n: batch.column(n).flatten().to_numpy() for n in ("one_part", "two_part", "at", "other_at")}
    size = {n: batch.column(n).value_lengths().to_numpy().astype(np.int64) for n in flat}
    end = {n: np.cumsum(size[n]) for n in ("one_part", "two_part")}
    start = {n: end[n] - size[n] for n in end}
    shift, other_shift = (start[p] - batch.column(low).to_numpy() for p, low in (("one_part", "one_low"), ("two_part", "two_low")))
    at, other = flat["at"] + np.repeat(shift, size["at"]), flat["other_at"] + np.repeat(other_shift, size["at"])
    bounds = np.stack([start["one_part"], end["one_part"], start["two_part"], end["two_part"]])
    of, i, j = equal_words(flat["one_part"], flat["two_part"], bounds, size["at"], at, other)
    first, last = stretches(of, i, j).T
    # what lies wholly beside the points belongs to another chain
    points = np.cumsum(size["at"])
    own = (i[first] < at[points - 1][of[first]] + SEED_WORDS) & (i[last] >= at[points - size["at"]][of[first]])
    first, last = first[own], last[own]
    k = of[first]
    return k, i[first] - shift[k], i[last] - i[first] + 1, j[first] - other_shift[k], j[last] - j[first] + 1, last - first + 1


def copied_texts(rows: DataFrame) -> DataFrame:
    """``row`` of each text whose words all equal those of an earlier one, its ``doc_id`` and length, and the ``first`` such row."""
    same = ["mark", "n_words"]
    again = rows.groupBy(same).agg(F.min("row").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return staged(rows.drop("hashes").join(few_or_shuffled(staged(again, "copied")), same).filter("row > first"), "copies")


def shared_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``n_words`` of every passage that another document has too, with that document and place.

    A passage that many documents have is given with some of them, and each two documents are given from both sides.
    Null and short texts have no passages. A copy of a text shares all of it with the first such text, which stands for
    its copies in the passages shared with others. Passages word for word are always found, changed ones from a seed
    that is unchanged in both, or from two seeds where these are frequent. Where a text repeats the same few words over and
    over, a passage is given in overlapping pieces.
    """
    hashes = F.transform(words(F.lower("text")), lambda w: F.hash(F.rtrim(w, F.lit(".,;:!?"))))
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), hashes.alias("hashes"))
    rows = staged(rows.withColumns({"mark": F.xxhash64("hashes"), "n_words": F.size("hashes").cast("bigint")}), "word-hashes")
    rows = rows.filter(F.col("n_words") >= MIN_WORDS)
    copies = copied_texts(rows)
    texts = rows.select("row", "doc_id", "hashes")
    with one_result(docs.sparkSession):
        spans = staged(chains(matches(texts.join(few_or_shuffled(copies.select("row")), "row", "left_anti"))), "chains")

    def cut(spans: DataFrame, of: str, at: str, mark: str) -> DataFrame:
        """Add the words of one text from MARGIN before the matches to MARGIN after them."""
        low = F.greatest(F.get(at, F.lit(0)) - MARGIN, F.lit(0))
        part = F.slice("hashes", low + 1, F.element_at(at, -1) + SEED_WORDS + MARGIN - low)
        found = spans.withColumnRenamed(of, "row").join(texts, "row")
        return found.withColumns({f"{mark}_id": F.col("doc_id"), f"{mark}_low": low, f"{mark}_part": part}).drop("row", "doc_id", "hashes")

    pairs = cut(cut(spans, "row", "at", "one"), "other", "other_at", "two")
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "n_words", "other_id", "other_start", "equal_words"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            block = np.cumsum(batch.column("one_part").value_lengths().to_numpy().astype(np.int64)) // WORDS_AT_ONCE
            cuts = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
            for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                part = batch.slice(low, high - low)
                k, *found = aligned(part)
                one, two = (part.column(c).take(pa.array(k, pa.int64())) for c in ("one_id", "two_id"))
                start, n_words, other_start, other_words, equal = (pa.array(f, pa.int64()) for f in found)
                yield pa.RecordBatch.from_arrays([one, start, n_words, two, other_start, equal], names)
                yield pa.RecordBatch.from_arrays([two, other_start, other_words, one, start, equal], names)

    found = pairs.mapInArrow(align, f"doc_id {kind}, start bigint, n_words bigint, other_id {kind}, other_start bigint, equal_words bigint")
    firsts = rows.select(F.col("row").alias("first"), F.col("doc_id").alias("other_id"))
    whole, zero = copies.join(firsts, "first"), F.lit(0).cast("bigint")
    for one, two in (("doc_id", "other_id"), ("other_id", "doc_id")):
        copied = [F.col(one), zero, F.col("n_words"), F.col(two), zero, F.col("n_words")]
        found = found.union(whole.select([c.alias(n) for c, n in zip(copied, names)]))
    return found


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All passages of 50 words or more that a document shares with another."""
    return shared_passages(documents(spark, data_dir))
