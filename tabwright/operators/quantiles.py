"""Exact quantiles of whole columns without sorting them or holding one in a single task.

The rows around a quantile are bracketed by approximate quantiles, counted, and bracketed again, until few enough
are left to pick the value from. Each pass reads the columns once for all quantiles and shuffles a few numbers per task.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The value is picked on the driver once its bracket holds at most so many rows.
FEW = 50_000
#: Approximate quantiles are off by at most this share of the rows; a bracket reaches twice as far to both sides.
ERROR = 0.002


@dataclass
class Bracket:
    """The values from ``low`` to ``high`` of a column, of which the wanted one has the rank ``rank`` (from 0)."""
    column: str
    rank: int
    low: float
    high: float
    size: int

    def inside(self) -> Column:
        return F.when(F.col(self.column).between(self.low, self.high), F.col(self.column))


def _narrowed(df: DataFrame, brackets: list[Bracket]) -> None:
    """Make every bracket smaller: to the rows between two approximate quantiles, or to those on one side of them."""
    shares = [[min(max((b.rank + 0.5) / b.size + off, 0.0), 1.0) for off in (-2 * ERROR, 2 * ERROR)] for b in brackets]
    cuts = df.agg(*[F.percentile_approx(b.inside(), s, round(1 / ERROR)).alias(f"c{i}") for i, (b, s) in enumerate(zip(brackets, shares))]).first()
    counts = df.agg(*[F.struct(*[F.count_if(test).alias(name) for name, test in (
        ("below", b.inside() < low), ("at_low", b.inside() == low), ("between", (b.inside() > low) & (b.inside() < high)), ("at_high", b.inside() == high))]).alias(f"n{i}")
        for i, (b, (low, high)) in enumerate(zip(brackets, cuts))],
        *[F.struct(F.max(F.when(b.inside() < low, b.inside())).alias("below"), F.min(F.when(b.inside() > low, b.inside())).alias("after"),
                   F.max(F.when(b.inside() < high, b.inside())).alias("before"), F.min(F.when(b.inside() > high, b.inside())).alias("above")).alias(f"v{i}")
          for i, (b, (low, high)) in enumerate(zip(brackets, cuts))]).first()
    for i, (b, (low, high)) in enumerate(zip(brackets, cuts)):
        n, v = counts[f"n{i}"], counts[f"v{i}"]
        parts = [(n["below"], b.low, v["below"]), (n["at_low"], low, low), (n["between"], v["after"], v["before"]),
                 (n["at_high"] if high > low else 0, high, high)]
        parts.append((b.size - sum(p[0] for p in parts), v["above"], b.high))
        for size, first, last in parts:
            if b.rank < size:
                b.low, b.high, b.size = first, last, size
                break
            b.rank -= size


def values_at(df: DataFrame, ranks: Mapping[str, Sequence[int]]) -> dict[tuple[str, int], float]:
    """The values with the given ranks (from 0) among the non-null values of each column."""
    columns = list(ranks)
    ends = df.agg(*[F.struct(F.min(c).alias("low"), F.max(c).alias("high"), F.count(c).alias("n")).alias(c) for c in columns]).first()
    wanted = {(c, r): Bracket(c, r, ends[c]["low"], ends[c]["high"], ends[c]["n"]) for c in columns for r in set(ranks[c])}
    while wide := [b for b in wanted.values() if b.low < b.high and b.size > FEW]:
        _narrowed(df, wide)
    found = {key: float(b.low) for key, b in wanted.items() if b.low == b.high}
    for bracket in {(b.column, b.low, b.high): b for key, b in wanted.items() if key not in found}.values():
        rows = df.groupBy(bracket.inside().alias("x")).count().filter("x IS NOT NULL").orderBy("x").collect()  # at most FEW rows
        values, reached = np.array([r["x"] for r in rows], float), np.cumsum([r["count"] for r in rows])
        same = [key for key, b in wanted.items() if key not in found and (b.column, b.low, b.high) == (bracket.column, bracket.low, bracket.high)]
        found |= {key: float(values[np.searchsorted(reached, wanted[key].rank, side="right")]) for key in same}
    return found


def exact_quantiles(df: DataFrame, shares: Mapping[str, Sequence[float]]) -> dict[str, list[float | None]]:
    """Quantiles of numeric columns over their non-null values, linear between neighbouring values; null for a column without any."""
    sizes = df.agg(*[F.count(c).alias(c) for c in shares]).first()
    places = {c: [q * (sizes[c] - 1) for q in qs] for c, qs in shares.items() if sizes[c]}
    if not places:
        return {c: [None] * len(qs) for c, qs in shares.items()}
    at = values_at(df, {c: [r for p in ps for r in (math.floor(p), math.ceil(p))] for c, ps in places.items()})
    between = lambda c, p: at[c, math.floor(p)] + (p - math.floor(p)) * (at[c, math.ceil(p)] - at[c, math.floor(p)])
    return {c: [between(c, p) for p in places[c]] if c in places else [None] * len(qs) for c, qs in shares.items()}
