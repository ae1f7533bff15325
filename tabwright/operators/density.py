"""Exact density clustering (DBSCAN) of fixed-length vectors.

Neighbours are found without comparing all pairs. Space is cut in two, again and again, until a part holds about
``PART_ROWS`` points; the cuts come from a sample, which decides only how even the parts are. Each point belongs to one
part and is also copied to every part that lies within ``eps`` of it, so a part holds all neighbours of its own points
and is compared by matrix products. Cuts fall where they copy the fewest points. A part too dense to be cut is compared
block by block, in as many groups as it has pairs of blocks, so no task holds more than two blocks at a time.

Pairs are never stored, since a dense region has about as many as the square of its points. Points with at least
``min_points`` neighbours (themselves included) are core. Each part links its connected core points to the smallest
one; clusters are the connected components of these links, labelled by their smallest core id. A border point has fewer
than ``min_points`` neighbours and joins the cluster of its nearest core point, ties to the smaller cluster id; the
rest are noise (-1).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.operators.models import reliable

PART_ROWS = 2000
PART_SAMPLE = 20


def grid_axes(points: DataFrame, vec: str, dim: int, axes: int = 8) -> list[int]:
    """The ``axes`` coordinates with the largest variance (space is cut across them)."""
    row = points.select(F.array(*[F.var_pop(F.col(vec)[i]) for i in range(dim)]).alias("v")).first()
    var = [v if v is not None else 0.0 for v in row["v"]]
    return sorted(range(dim), key=lambda i: -var[i])[:axes]


def _comparable(points: DataFrame, key: str, vec: str) -> DataFrame:
    """Points with an id and finite coordinates; others are nobody's neighbours."""
    return points.filter(F.col(key).isNotNull() & F.forall(vec, lambda x: F.abs(x) < F.lit(math.inf)))


def space_parts(points: DataFrame, key: str, vec: str, eps: float, axes: Sequence[int]) -> tuple:
    """Cuts (axis, value, below, above), nested; a part that is not cut is (its first group, its number of blocks)."""
    usable = _comparable(points, key, vec)
    rows = usable.count()
    share = min(1.0, max(PART_SAMPLE / PART_ROWS, 10000 / max(rows, 1)))
    sample = usable.sample(share, 7).select(*[F.col(vec)[i].alias(f"x{i}") for i in axes]).toPandas().to_numpy(dtype=float)
    groups = 0

    def cut(own: np.ndarray, near: np.ndarray) -> tuple:
        nonlocal groups
        size = len(near) / share
        if size > PART_ROWS and len(own) > 1:
            middle = np.median(own, axis=0)
            copies = (np.abs(near - middle) <= eps).sum(0)
            best = int(np.argmin(copies))
            value, below = float(middle[best]), own[:, best] < middle[best]
            if copies[best] < len(near) / 2 and below.any():
                return (axes[best], value, cut(own[below], near[near[:, best] <= value + eps]),
                        cut(own[~below], near[near[:, best] >= value - eps]))
        blocks = max(1, math.ceil(size / PART_ROWS / 2))
        groups += blocks * blocks
        return groups - blocks * blocks, blocks

    return cut(sample, sample)


def _deal(points: DataFrame, key: str, vec: str, eps: float, parts: tuple) -> DataFrame:
    """``points`` once per group they are compared in: ``asks`` marks those whose neighbours are sought there,
    ``answers`` those that may be neighbours."""
    reach = eps * (1 + 1e-9)

    def groups_of(part: tuple, x: np.ndarray, block: np.ndarray, rows: np.ndarray, own: np.ndarray) -> Iterator[tuple]:
        if not len(rows):
            return
        if len(part) == 4:
            axis, value, below, above = part
            at = x[rows, axis]
            low, high = at <= value + reach, at >= value - reach
            yield from groups_of(below, x, block, rows[low], (own & (at < value))[low])
            yield from groups_of(above, x, block, rows[high], (own & (at >= value))[high])
            return
        first, blocks = part
        mine = block[rows] % blocks
        for other in range(blocks):
            same = mine == other
            asks = own & ~same
            yield rows[asks], first + mine[asks] * blocks + other, True, False
            yield rows[~same], first + other * blocks + mine[~same], False, True
        yield rows[own], first + mine[own] * (blocks + 1), True, True
        yield rows[~own], first + mine[~own] * (blocks + 1), False, True

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            block = (batch.column(key).to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
            everyone = np.arange(len(batch))
            for rows, group, asks, answers in groups_of(parts, _vectors(batch.column(vec)), block, everyone, everyone >= 0):
                if len(rows):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(group, pa.int64()), pa.array(np.full(len(rows), asks)), pa.array(np.full(len(rows), answers)),
                         *batch.take(pa.array(rows)).columns], ["group", "asks", "answers", *batch.schema.names])

    usable = _comparable(points, key, vec).withColumn(key, F.col(key).cast("bigint"))
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in usable.schema)
    # comparisons cost far more than their rows weigh, so small tables are spread over all tasks too
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return usable.repartition(tasks, key).mapInArrow(deal, f"group bigint, asks boolean, answers boolean, {columns}").repartition(tasks, "group")


def _vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _flag(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy().astype(bool)


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Between rows of equal position, summed coordinate by coordinate."""
    total = np.zeros(len(x))
    for k in range(x.shape[1]):
        total += (x[:, k] - y[:, k]) ** 2
    return total


def within(x: np.ndarray, y: np.ndarray, eps: float) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, which rows of ``y`` lie within ``eps`` of it and the rows after it), a block of ``x`` at a time.

    A matrix product gives the squared distances; those too close to the limit for its rounding are computed anew.
    """
    if not len(x) or not len(y):
        return
    limit, error = eps * eps, 1e-12
    centre = y.mean(0)
    a, b = x - centre, y - centre
    long_a, long_b = (a * a).sum(1), (b * b).sum(1)
    step = max(1, 1_000_000 // len(y))
    for i in range(0, len(x), step):
        least = a[i:i + step] @ (-2 * b.T)
        least += (long_a[i:i + step] * (1 - error))[:, None]
        least += long_b * (1 - error)
        near = least <= limit
        unsure = near & (least > (limit - 2 * error * (long_a[i:i + step] + long_b.max()))[:, None])
        if unsure.any():
            rows, columns = np.nonzero(unsure)
            near[rows, columns] = squared_distances(x[i + rows], y[columns]) <= limit
        yield i, near


def core_flags(points: DataFrame, key: str, vec: str, eps: float, min_points: int, parts: tuple) -> DataFrame:
    """``points`` with neighbours and is_core; a point counts as its own neighbour."""
    def count(table: pa.Table) -> pa.Table:
        asks = _flag(table, "asks")
        x = _vectors(table.column(vec))
        found = [near.sum(1) for _, near in within(x[asks], x[_flag(table, "answers")], eps)]
        counts = np.concatenate(found) if found else np.zeros(asks.sum())
        return pa.table({"k": table.column(key).filter(pa.array(asks)), "n": pa.array(counts.astype(np.int64))})

    met = _deal(points.select(key, vec), key, vec, eps, parts).groupBy("group").applyInArrow(count, "k bigint, n bigint")
    counts = met.groupBy(F.col("k").alias(key)).agg(F.sum("n").alias("__n"))
    return points.select(key, vec).join(counts, key, "left").select(key, vec, F.coalesce("__n", F.lit(1)).alias("neighbours")).withColumn(
        "is_core", F.col("neighbours") >= min_points)


def connected(x: np.ndarray, eps: float) -> np.ndarray:
    """A number per row of ``x``, equal for rows that steps of at most ``eps`` from row to row connect."""
    number, left, n = np.zeros(len(x), np.int64), np.arange(len(x)), 0
    while len(left):
        front, left = left[:1], left[1:]
        while len(front):
            number[front] = n
            reached = np.zeros(len(left), bool)
            for _, near in within(x[front], x[left], eps):
                reached |= near.any(0)
            front, left = left[reached], left[~reached]
        n += 1
    return number


def core_ties(points: DataFrame, key: str, vec: str, eps: float, parts: tuple) -> DataFrame:
    """(a, b, d2) from points with ``is_core``: b is the smallest core point that core point a is connected with in a
    group (d2 is null), or one connected with the core point nearest to border point a, at squared distance d2."""
    def tie(table: pa.Table) -> pa.Table:
        keys, x, core = table.column(key).to_numpy(), _vectors(table.column(vec)), _flag(table, "is_core")
        ids, places = keys[core], x[core]
        number = connected(places, eps)
        smallest = np.full(number.max(initial=-1) + 1, np.iinfo(np.int64).max)
        np.minimum.at(smallest, number, ids)
        tied = ids != smallest[number]
        found = [pd.DataFrame({"a": ids[tied], "b": smallest[number][tied], "d2": None})]
        answers = _flag(table, "answers")[core]
        border = _flag(table, "asks") & ~core
        for i, near in within(x[border], places[answers], eps):
            rows, columns = np.nonzero(near)
            pairs = pd.DataFrame({"a": keys[border][i + rows], "b": smallest[number[answers][columns]],
                                  "d2": squared_distances(x[border][i + rows], places[answers][columns])})
            found.append(pairs[pairs["d2"] == pairs.groupby("a")["d2"].transform("min")].drop_duplicates())
        return pa.concat_tables([pa.Table.from_pandas(f, pa.schema([("a", pa.int64()), ("b", pa.int64()), ("d2", pa.float64())]), preserve_index=False)
                                 for f in found]).replace_schema_metadata()

    return _deal(points.select(key, vec, "is_core"), key, vec, eps, parts).groupBy("group").applyInArrow(tie, "a bigint, b bigint, d2 double")


def connecting_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The pairs (a, b) that connect two parts not yet connected by earlier pairs of the same task."""
    parent: dict[int, int] = {}

    def top(node: int) -> int:
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = parent[above]
            node = parent[node]
        return node

    for batch in batches:
        kept = []
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            left, right = top(a), top(b)
            if left != right:
                parent[max(left, right)] = min(left, right)
                kept.append((a, b))
        yield pd.DataFrame(kept, columns=["a", "b"], dtype="int64")


def smallest_connected(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, label): the smallest node that each of ``nodes`` reaches over ``links`` (a, b), itself included.

    Labels spread until none changes. In each round a node also takes over the label of the node
    that its label names, so a chain of n nodes needs about log2(n) rounds.
    """
    both = reliable(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    labels = nodes.select("node", F.col("node").alias("label"))
    while True:
        spread = both.join(labels.withColumnRenamed("node", "a"), "a").groupBy(F.col("b").alias("node")).agg(F.min("label").alias("near"))
        new = reliable(labels.join(spread, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")))
        named = new.select(F.col("node").alias("label"), F.col("label").alias("further"))
        new = reliable(new.join(named, "label").select("node", "old", F.least("label", "further").alias("label")))
        labels = new.drop("old")
        if new.filter("label != old").isEmpty():
            return labels


def dbscan(points: DataFrame, key: str, vec: str, eps: float, min_points: int, axes: Sequence[int]) -> DataFrame:
    """(key, cluster, is_core, neighbours) per point; cluster ids are the smallest core key (an integer)."""
    parts = space_parts(points, key, vec, eps, axes)
    flags = reliable(core_flags(points, key, vec, eps, min_points, parts))
    ties = reliable(core_ties(flags, key, vec, eps, parts))
    links = ties.filter("d2 IS NULL").select("a", "b").mapInPandas(connecting_links, "a bigint, b bigint")
    labels = smallest_connected(flags.filter("is_core").select(F.col(key).cast("bigint").alias("node")), links)
    near = ties.filter("d2 IS NOT NULL").join(labels.withColumnRenamed("node", "b"), "b")
    border = near.groupBy(F.col("a").alias(key)).agg(F.min_by("label", F.struct("d2", "label")).alias("cluster"))
    found = labels.select(F.col("node").alias(key), F.col("label").alias("cluster")).unionByName(border)
    return flags.join(found, key, "left").select(
        key, F.coalesce("cluster", F.lit(-1)).cast("bigint").alias("cluster"), "is_core", "neighbours")


def noise_pass(points: DataFrame, key: str, vec: str, eps: float, min_points: int,
               axes: Sequence[int]) -> DataFrame:
    """Points that are neither core nor within eps of a core point, with their neighbour count."""
    def reached(table: pa.Table) -> pa.Table:
        x, core = _vectors(table.column(vec)), _flag(table, "is_core")
        others = _flag(table, "asks") & ~core
        found = [near.any(1) for _, near in within(x[others], x[_flag(table, "answers") & core], eps)]
        return pa.table({"k": table.column(key).to_numpy()[others][np.concatenate(found) if found else np.zeros(others.sum(), bool)]})

    parts = space_parts(points, key, vec, eps, axes)
    flags = reliable(core_flags(points, key, vec, eps, min_points, parts))
    near_core = _deal(flags.select(key, vec, "is_core"), key, vec, eps, parts).groupBy("group").applyInArrow(reached, "k bigint")
    return flags.filter("NOT is_core").join(near_core.withColumnRenamed("k", key), key, "left_anti").select(key, "neighbours")
