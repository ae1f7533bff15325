"""Cleaning operators: de-duplication, sentinels, fills and imputation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.operators.quantiles import exact_quantiles


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key where rows equal in the key are exact copies.

    ``dropDuplicates`` on the key is a single hash aggregate with a map-side partial
    step, so repeated deliveries collapse before the shuffle.
    """
    return df.dropDuplicates(list(keys))


def replace_sentinels(df: DataFrame, rules: Mapping[str, tuple[object, object]]) -> DataFrame:
    """Per column, replace a sentinel value with a default (``None`` gives null).

    ``rules`` maps a column to ``(sentinel, replacement)``.
    """
    exprs = {}
    for name, (sentinel, replacement) in rules.items():
        c = F.col(name)
        exprs[name] = F.when(c == F.lit(sentinel), F.lit(replacement).cast(df.schema[name].dataType)) \
            .otherwise(c)
    return df.withColumns(exprs)


def mask_out_of_range(c: str | Column, lo: float | Column | None, hi: float | Column | None,
                      value: object = None) -> Column:
    """Values strictly outside ``[lo, hi]`` become ``value`` (null by default)."""
    x = F.col(c) if isinstance(c, str) else c
    out = F.lit(False)
    if lo is not None:
        out = out | (x < lo)
    if hi is not None:
        out = out | (x > hi)
    return F.when(out, F.lit(value)).otherwise(x)


def fill_by_rules(df: DataFrame, rules: Sequence[tuple[Column, Mapping[str, Column | object]]]) -> DataFrame:
    """Apply ordered "where condition, set columns" rules; later rules see earlier results."""
    for cond, sets in rules:
        df = df.withColumns({
            name: F.when(cond, v if isinstance(v, Column) else F.lit(v)).otherwise(F.col(name))
            for name, v in sets.items()
        })
    return df


def fitted_stats(train: DataFrame, spec: Mapping[str, str]) -> dict[str, object]:
    """Fitted statistics over non-null training values, returned as model state.

    ``spec`` maps a column to ``mean``, ``median`` (exact, interpolated) or ``mode``
    (most frequent value, ties to the smallest). Means come from one aggregate, medians
    from a narrowing search, and each mode from a grouped count reduced by ``min_by``.
    """
    means = [F.avg(name).alias(name) for name, stat in spec.items() if stat == "mean"]
    medians = {name: [0.5] for name, stat in spec.items() if stat == "median"}
    out: dict[str, object] = dict(train.agg(*means).first().asDict()) if means else {}
    if medians:
        out |= {name: value for name, (value,) in exact_quantiles(train, medians).items()}
    for name, stat in spec.items():
        if stat != "mode":
            continue
        counts = train.filter(F.col(name).isNotNull()).groupBy(name).count()
        row = counts.agg(F.min_by(F.col(name), F.struct(-F.col("count"), F.col(name))).alias("m")).first()
        out[name] = row["m"]
    return out


def impute_with(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls from fitted scalars, inlined as literals so Catalyst folds them."""
    return df.withColumns({
        c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
        for c, v in values.items() if v is not None
    })
