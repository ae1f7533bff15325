"""Global order without a single-task window.

A rank or running total over a whole table is usually written as a window with no
partition, which moves every row into one task. Here the sort key is cut into
ranges at approximate quantiles; each range is ranked and summed by its own window
partition, and the ranges are stitched together with per-range offsets. The offset
table has one row per range, so its size is bounded by ``n_ranges``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _range_edges(df: DataFrame, key: str, n_ranges: int) -> list[float]:
    probs = [i / n_ranges for i in range(1, n_ranges)]
    row = df.agg(F.percentile_approx(F.col(key), probs, 10000).alias("e")).first()
    edges = sorted({float(e) for e in (row["e"] or []) if e is not None})
    return edges


def _range_id(key: Column, edges: Sequence[float]) -> Column:
    expr = F.lit(0)
    for e in edges:
        expr = expr + F.when(key >= F.lit(e), 1).otherwise(0)
    return expr


def ranked_running_sum(df: DataFrame, key: str, tiebreak: Sequence[str], value: str,
                       n_ranges: int = 64, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``rank`` (1-based, ascending ``key`` then ``tiebreak``) and ``running`` (sum of
    ``value`` over ranks 1..rank) to every row, within each ``partition_by`` group.

    ``key`` must be a non-null numeric column; sort descending by negating it first.
    A hot group does not land in one task: its rows are spread over the key ranges.
    """
    parts = list(partition_by)
    edges = _range_edges(df, key, n_ranges)
    staged = df.withColumn("__range", _range_id(F.col(key), edges))
    per_range = staged.groupBy(*parts, "__range").agg(F.count(F.lit(1)).alias("__cnt"),
                                                      F.sum(value).alias("__sum"))
    # one row per (group, range): bounded by the number of groups times n_ranges
    w_all = Window.partitionBy(*parts).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *parts, "__range",
        F.coalesce(F.sum("__cnt").over(w_all), F.lit(0)).alias("__cnt_before"),
        F.coalesce(F.sum("__sum").over(w_all), F.lit(0)).alias("__sum_before"),
    )
    w = Window.partitionBy(*parts, "__range").orderBy(F.col(key), *[F.col(t) for t in tiebreak])
    ranked = staged.withColumns({
        "__rn": F.row_number().over(w),
        "__run": F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    })
    out = ranked.join(offsets, [*parts, "__range"])
    return out.withColumns({
        "rank": (F.col("__rn") + F.col("__cnt_before")).cast("int"),
        "running": F.col("__run") + F.col("__sum_before"),
    }).drop("__range", "__rn", "__run", "__cnt_before", "__sum_before")
