"""Wide-to-long reshaping and fitted per-column statistics as long tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "column_name",
            value: str = "x", cast: str = "double", drop_nulls: bool = True) -> DataFrame:
    """Unpivot ``cols`` into ``(ids..., name, value)`` rows, cast to one type."""
    casted = df.select(*ids, *[F.col(c).cast(cast).alias(c) for c in cols])
    long = casted.unpivot(list(ids), list(cols), name, value)
    return long.filter(F.col(value).isNotNull()) if drop_nulls else long


def stack_wide(wide: DataFrame, cols: Sequence[str], stats: Sequence[str], name: str = "column_name",
               keep: Sequence[str] = ()) -> DataFrame:
    """Turn a one-row table with ``<col>__<stat>`` columns into one row per column,
    carrying the ``keep`` columns onto every row."""
    body = ", ".join(
        "'{c}', {vals}".format(c=c, vals=", ".join(f"`{c}__{s}`" for s in stats)) for c in cols)
    return wide.selectExpr(*[f"`{k}`" for k in keep], f"stack({len(cols)}, {body}) as ({name}, {', '.join(stats)})")
