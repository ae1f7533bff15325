"""Spelling variants: words of a corpus that are one edit apart, each with its most frequent neighbour.

One inserted, deleted or replaced letter changes a word's letter counts by at most two in all. So
the words of each length lie in a k-d tree over their letter counts, and each word searches the
trees of its own length and of the next one within that distance. What is found is verified letter
by letter. The upper levels of the trees are cut on a sample and deal the words over tasks; each
task builds the lower levels over its own words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.llm.common import few_or_shuffled, staged

RUN = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LETTERS = 5
MIN_COUNT = 3
#: A word's neighbour is its form when it is at least so many times as frequent.
MIN_RATIO = 2

#: The upper tree levels are cut on at most so many words. This affects how evenly words are dealt, not what is found.
SAMPLE = 100_000
#: Words in a cell of the upper levels, and in a leaf of the lower ones.
CELL = 8_000
LEAF = 48
#: Letters a to z have a dimension each; the others share the rest.
DIMENSIONS = 32


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` of the runs of letters in all texts, A-Z lower-cased. A null text has none.

    Counts are summed per task in a table of bounded size before they are shuffled.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    seen.update(RUN.findall(text.as_py().encode().lower().decode()))
            if len(seen) > 500_000:
                yield rows(seen)
                seen.clear()
        yield rows(seen)

    def rows(seen: Counter) -> pa.RecordBatch:
        kept = [w for w in seen if len(w) >= min_letters]
        return pa.record_batch([pa.array(kept, pa.string()), pa.array([seen[w] for w in kept], pa.int64())], ["word", "n"])

    found = docs.select("text").mapInArrow(counted, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def letters(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row per word."""
    return np.frombuffer("".join(words).encode("utf-16-le"), np.uint16).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs per word, up to 127 times."""
    dimension = np.where(codes < 128, codes - 97, 26 + codes % (DIMENSIONS - 26)).astype(np.int64)
    places = dimension + DIMENSIONS * np.arange(len(codes))[:, None]
    counts = np.bincount(places.ravel(), minlength=DIMENSIONS * len(codes)).reshape(-1, DIMENSIONS)
    return np.minimum(counts, 127).astype(np.int8)


def grow(counts: np.ndarray, largest: float) -> tuple | np.ndarray:
    """K-d tree over ``counts``: (dimension, cut, below, from the cut on), or the rows of a leaf of up to ``largest`` ones.

    Rows with equal counts cannot be cut apart and may make a larger leaf.
    """
    def cut(rows: np.ndarray) -> tuple | np.ndarray:
        if len(rows) <= largest:
            return rows
        here = counts[rows]
        dimension = int(here.var(0).argmax())
        column = here[:, dimension]
        at = max(int(np.median(column)), int(column.min()) + 1)
        low = column < at
        if low.all():
            return rows
        return dimension, at, cut(rows[low]), cut(rows[~low])

    return cut(np.arange(len(counts)))


def reached(tree, counts: np.ndarray, added: int, removed: int) -> Iterator[tuple]:
    """Every leaf with the rows of ``counts`` that reach its box by so many added and removed letters."""
    every = np.arange(len(counts))
    stack = [(tree, every, np.full(len(every), added), np.full(len(every), removed), {}, {})]
    while stack:
        node, rows, more, less, low, high = stack.pop()
        if not len(rows):
            continue
        if not isinstance(node, tuple):
            yield node, rows
            continue
        dimension, at, below, above = node
        value = counts[rows, dimension].astype(np.int64)
        left = less - np.maximum(np.minimum(value, high.get(dimension, 127)) - (at - 1), 0)
        right = more - np.maximum(at - np.maximum(value, low.get(dimension, 0)), 0)
        stack.append((below, rows[left >= 0], more[left >= 0], left[left >= 0], low, high | {dimension: at - 1}))
        stack.append((above, rows[right >= 0], right[right >= 0], less[right >= 0], low | {dimension: at}, high))


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of ``short`` becomes the same row of ``long`` by one replaced or one inserted letter."""
    size = short.shape[1]
    if long.shape[1] == size:
        return (short != long).sum(1) == 1
    same = np.logical_and.accumulate(short == long[:, :-1], 1).sum(1)
    return same + np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], 1).sum(1) >= size


def near_pairs(queries: list[str], points: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of a query and a point one edit apart. Queries share one length, points have the same or one more."""
    asked, held = letters(queries), letters(points)
    asked_counts, held_counts = letter_counts(asked), letter_counts(held)
    removed = 1 if asked.shape[1] == held.shape[1] else 0
    pairs = [np.empty((2, 0), np.int64)]
    for leaf, rows in reached(grow(held_counts, LEAF), asked_counts, 1, removed):
        step = max(1, 2_000_000 // (len(leaf) * DIMENSIONS))
        for some in (rows[i:i + step] for i in range(0, len(rows), step)):
            apart = np.abs(asked_counts[some][:, None] - held_counts[leaf][None]).sum(2, dtype=np.int16)
            q, p = np.nonzero(apart <= 1 + removed)
            for i in range(0, len(q), max(1, 4_000_000 // held.shape[1])):
                part = slice(i, i + max(1, 4_000_000 // held.shape[1]))
                a, b = some[q[part]], leaf[p[part]]
                near = one_edit(asked[a], held[b])
                pairs.append(np.stack([a[near], b[near]]))
    return tuple(np.concatenate(pairs, 1))


def best_neighbours(words: list[str], n: np.ndarray, of: np.ndarray, near: np.ndarray) -> pa.Table:
    """Per word in ``of`` its number of neighbours and the most frequent one, the first in code-point order of equals."""
    rank = np.empty(len(words), np.int64)
    rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((rank[near], -n[near], of))
    of, near = of[order], near[order]
    first = np.flatnonzero(np.diff(of, prepend=-1))
    held = pa.array(words, pa.string())
    return pa.table({"word": held.take(pa.array(of[first])), "n_near": pa.array(np.diff(first, append=len(of)), pa.int64()),
                     "form": held.take(pa.array(near[first])), "form_n": pa.array(n[near[first]], pa.int64())})


FOUND = "word string, n_near bigint, form string, form_n bigint"


def search_tile(tile: pa.Table) -> pa.Table:
    """Search the points of a tile for the neighbours of its queries."""
    words, n = tile.column("word").to_pylist(), tile.column("n").to_numpy()
    asks, size = tile.column("asks").to_numpy(zero_copy_only=False), np.array([len(w) for w in words])
    points = np.flatnonzero(~asks)
    of, near = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    if len(points):
        for length in np.unique(size[asks]):
            queries = np.flatnonzero(asks & (size == length))
            q, p = near_pairs([words[i] for i in queries], [words[i] for i in points])
            of.append(queries[q]), near.append(points[p])
            if length < size[points[0]]:
                of.append(points[p]), near.append(queries[q])
    return best_neighbours(words, n, np.concatenate(of), np.concatenate(near))


def upper_trees(counts: DataFrame) -> dict[int, tuple | int]:
    """Per word length the upper levels of its k-d tree, cut on a sample; leaves are numbered cells."""
    total = counts.count()
    sample = [r["word"] for r in counts.orderBy(F.xxhash64("word")).select("word").limit(SAMPLE).collect()]
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    numbers = iter(range(total + 1))
    numbered = lambda t: (t[0], t[1], numbered(t[2]), numbered(t[3])) if isinstance(t, tuple) else next(numbers)
    return {size: numbered(grow(letter_counts(letters(words)), CELL * len(sample) / total)) for size, words in by_length.items()}


def dealt(counts: DataFrame) -> DataFrame:
    """Each word as a point of its own cell and as a query (``asks``) of all cells that may hold a neighbour."""
    trees = upper_trees(counts)
    schema = "word string, n bigint, asks boolean, length int, cell int"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.schema([("word", pa.string()), ("n", pa.int64()), ("asks", pa.bool_()), ("length", pa.int32()), ("cell", pa.int32())])
        for batch in batches:
            sizes = np.array([len(w) for w in batch.column(0).to_pylist()])
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                vectors = letter_counts(letters(batch.column(0).take(pa.array(rows)).to_pylist()))
                for asks, length, added, removed in ((False, size, 0, 0), (True, size, 1, 1), (True, size + 1, 1, 0)):
                    for cell, some in reached(trees.get(int(length), 0), vectors, added, removed):
                        part = batch.take(pa.array(rows[some]))
                        same = lambda value: pa.array(np.full(len(some), value))
                        yield pa.RecordBatch.from_arrays([*part.columns, same(asks), same(length).cast("int32"), same(cell).cast("int32")], schema=types)

    return counts.select("word", "n").mapInArrow(deal, schema)


def neighbours(counts: DataFrame, largest: int = 4 * CELL) -> DataFrame:
    """``word``, ``n_near``, ``form`` and ``form_n`` (the most frequent near word) of every word with a near one.

    A cell with more than ``largest`` points or queries is searched in tiles, each with a part of either.
    """
    cell = ["length", "cell"]
    rows = staged(dealt(counts), "spelling-cells")
    parts = lambda asked: F.ceil(F.count_if(F.col("asks") == asked) / largest).cast("int")
    sizes = rows.groupBy(*cell).agg(parts(False).alias("points"), parts(True).alias("queries")).filter("points > 0 and queries > 0")
    own = lambda parts: F.pmod(F.xxhash64("word"), F.col(parts)).cast("int")
    every = lambda parts: F.sequence(F.lit(0), F.col(parts) - 1)
    tiled = (
        rows.join(sizes, cell)
        .withColumn("i", F.explode(F.when(F.col("asks"), every("points")).otherwise(F.array(own("points")))))
        .withColumn("j", F.explode(F.when(F.col("asks"), F.array(own("queries"))).otherwise(every("queries"))))
    )
    found = tiled.groupBy(*cell, "i", "j").applyInArrow(search_tile, FOUND)
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms. Each round doubles the steps taken."""
    now = staged(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = few_or_shuffled(now.select(F.col("word").alias("root"), F.col("root").alias("further")))
        moved = staged(now.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        if not moved.filter("moved").take(1):
            return now
        now = moved.drop("moved")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every frequent word with the spelling that it is probably a variant of.

    A word's form is its most frequent near word, if that is at least MIN_RATIO times as frequent;
    ``root`` follows the forms to the last one. Repeated rows count again. Words of any length are compared
    whole. No texts, no words.
    """
    counts = staged(word_counts(docs), "word-counts")
    held = neighbours(counts)
    usual = F.col("form_n") >= MIN_RATIO * F.col("n")
    words = staged(
        counts.join(held, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(usual, F.col("form")).alias("form"), F.when(usual, F.col("form_n")).alias("form_n")),
        "word-forms")
    ends = roots(words.filter("form is not null"))
    return words.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
