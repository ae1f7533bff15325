"""Many logistic regressions on samples of rows and features, all fitted in the same passes over the data.

A pass gives every member its gradient and curvature, which tasks add up and the driver solves. So
a hundred members need as many passes as one, and the driver only ever holds numbers per member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def draws(keys: np.ndarray, members: int, share: float, seed: int) -> np.ndarray:
    """How often each member draws each key, ``share`` times on average, with replacement.

    The count is a Poisson quantile of a hash of key, member and seed, so it does not depend on partitioning.
    """
    mixed = keys.astype(np.uint64)[:, None] * np.uint64(members) + np.arange(members, dtype=np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    uniform = ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) / 2.0**53
    chances = np.exp(-share) * np.cumprod(np.concatenate([[1.0], share / np.arange(1, 20)]))
    return np.searchsorted(np.cumsum(chances), uniform, side="right")


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of equally long lists as a matrix with a leading column of ones."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return np.column_stack([np.ones(len(column)), values.reshape(len(column), -1)])


def chances(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights.T, -500, 500)))


def fit_members(rows: DataFrame, used: np.ndarray, share: float, seed: int, penalty: float = 1.0, passes: int = 25) -> np.ndarray:
    """Weights of each member (intercept first) for ``rows`` of ``key``, ``x`` (array) and ``label`` (0 or 1).

    ``used`` says which features each member sees; its other weights are 0. ``penalty`` times half the squared weights is
    added to each member's summed loss. Newton steps end when no weight moves by more than 1e-6.
    """
    members, width = used.shape[0], used.shape[1] + 1
    weights = np.zeros((members, width))
    seen = np.column_stack([np.ones(members, bool), used])
    types = pa.schema([("member", pa.int32()), ("sums", pa.list_(pa.float64()))])

    def emit(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"member": m, "sums": s} for m, s in sums.items()], types)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for m, s in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[m] = sums.get(m, 0.0) + s.values.to_numpy()
        yield emit(sums)

    for _ in range(passes):
        def slopes(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            gradient, curvature = np.zeros((members, width)), np.zeros((members, width, width))
            for batch in batches:
                x, label = matrix(batch.column("x")), batch.column("label").to_numpy(zero_copy_only=False)
                p, times = chances(x, weights), draws(batch.column("key").to_numpy(), members, share, seed)
                gradient += (times * (label[:, None] - p)).T @ x
                for m, bend in enumerate((times * p * (1 - p)).T):
                    curvature[m] += (x * bend[:, None]).T @ x
            yield emit({m: np.concatenate([gradient[m], curvature[m].ravel()]) for m in range(members)})

        parts = rows.select("key", "x", "label").mapInArrow(slopes, "member int, sums array<double>")
        moved = 0.0
        for row in parts.repartition(F.col("member")).mapInArrow(add, "member int, sums array<double>").collect():  # one row per member
            m, sums = row["member"], np.array(row["sums"])
            on = seen[m]
            ridge = penalty * np.eye(width)
            ridge[0, 0] = 1e-6
            bend = sums[width:].reshape(width, width) + ridge
            step = np.linalg.solve(bend[np.ix_(on, on)], (sums[:width] - ridge @ weights[m])[on])
            weights[m, on] += np.clip(step, -5, 5)
            moved = max(moved, np.abs(step).max())
        weights = weights.copy()
        if moved < 1e-6:
            break
    return weights


def spread_of(rows: DataFrame, key: str, weights: np.ndarray) -> DataFrame:
    """Mean, standard deviation, smallest and largest of the members' probabilities for each of ``rows`` (``key`` and ``x``)."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = chances(matrix(batch.column("x")), weights) if len(batch) else np.zeros((0, len(weights)))
            low, high = p.min(1), p.max(1)
            columns = np.clip(p.mean(1), low, high), np.minimum(p.std(1), (high - low) / 2), low, high
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns)], [key, "probability", "spread", "low", "high"])

    return rows.select(key, "x").mapInArrow(score, f"{key} bigint, probability double, spread double, low double, high double")
