"""Distributed sums of small dense matrices (Gram matrices, moments) per group.

Each partition reduces its rows to ``(group, n, sum x, X^T X)`` with NumPy in an
Arrow batch; Spark then adds the partials per group. Only d x d matrices per group
come back to the driver, whatever the row count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def class_gram(df: DataFrame, array_col: str, group_col: str, dim: int) -> dict[object, tuple[int, np.ndarray, np.ndarray]]:
    """Per group: row count, column sums and Gram matrix ``X^T X`` of a fixed-length array column."""

    def partials(batches):
        acc: dict[object, list] = {}
        for pdf in batches:
            for g, part in pdf.groupby(group_col, dropna=False):
                x = np.vstack(part[array_col].to_numpy()).astype(float)
                cur = acc.setdefault(g, [0, np.zeros(dim), np.zeros((dim, dim))])
                cur[0] += x.shape[0]
                cur[1] += x.sum(axis=0)
                cur[2] += x.T @ x
        rows = [{"g": g, "n": v[0], "s": v[1].tolist(), "gram": v[2].ravel().tolist()} for g, v in acc.items()]
        yield pd.DataFrame(rows, columns=["g", "n", "s", "gram"])

    schema = f"g {df.schema[group_col].dataType.simpleString()}, n bigint, s array<double>, gram array<double>"
    part = df.select(F.col(group_col), F.col(array_col)).mapInPandas(partials, schema)
    # partials are one row per (partition, group); add them element-wise per group
    flat = part.select("g", "n", F.posexplode(F.concat("s", "gram")).alias("i", "v"))
    summed = flat.groupBy("g", "i").agg(F.sum("v").alias("v"))
    counts = part.groupBy("g").agg(F.sum("n").alias("n"))
    out: dict[object, tuple[int, np.ndarray, np.ndarray]] = {}
    n_by = {r["g"]: int(r["n"]) for r in counts.collect()}
    vals: dict[object, np.ndarray] = {g: np.zeros(dim + dim * dim) for g in n_by}
    for r in summed.collect():
        vals[r["g"]][r["i"]] = r["v"]
    for g, v in vals.items():
        out[g] = (n_by[g], v[:dim], v[dim:].reshape(dim, dim))
    return out
