"""Reusable Column expressions.

All of these stay inside the JVM (no Python UDF), so they compose into one
whole-stage-codegen span with the surrounding projection.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform(seed: int | str, *keys: str | Column) -> Column:
    """A uniform value in [0, 1) that depends only on the seed and the key columns.

    It uses the first 8 hex digits of ``md5('<seed>:<key>[:<key>...]')``, so the result
    is the same for every partitioning, rerun and engine that has md5 (DuckDB:
    ``('0x' || substr(md5(...), 1, 8))::BIGINT / 4294967296``).
    """
    return uniform_by(F.lit(str(seed)), *keys)


def uniform_by(seed: Column, *keys: str | Column) -> Column:
    """``uniform`` with a seed that a string column gives to each row."""
    digest = F.md5(F.concat_ws(":", seed, *[col_(k).cast("string") for k in keys]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, null when the denominator is zero or null."""
    return F.when(den != 0, num / den)


def ws_trim(c: str | Column) -> Column:
    """Trim leading and trailing white space of any kind (not only blanks)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def clean_lower(c: str | Column) -> Column:
    return F.lower(ws_trim(c))


def left_closed_bin(c: str | Column, splits: Sequence[float]) -> Column:
    """0-based index of the left-closed bin ``[splits[i], splits[i+1])`` holding the value.

    The last bin is closed on the right when its upper edge is finite, as in MLlib's
    ``Bucketizer``. Values outside the splits, and nulls, give null.
    """
    x = col_(c)
    expr = None
    n = len(splits) - 1
    for i in range(n):
        lo, hi = splits[i], splits[i + 1]
        cond = x >= F.lit(lo) if not math.isinf(lo) else F.lit(True)
        if i == n - 1 and not math.isinf(hi):
            cond = cond & (x <= F.lit(hi))
        elif not math.isinf(hi):
            cond = cond & (x < F.lit(hi))
        expr = F.when(x.isNotNull() & cond, F.lit(i)) if expr is None else expr.when(
            x.isNotNull() & cond, F.lit(i))
    return expr.cast("int")


def right_closed_bin(x: Column, edges: Column, k: int) -> Column:
    """Bin of ``x`` among right-closed bins with ``k + 1`` ascending edges in an array column.

    The value goes to the lowest bin whose upper edge it does not exceed; the minimum
    falls into bin 0, and values above the last edge go to the last bin.
    """
    expr = F.when(x.isNull(), F.lit(None))
    for i in range(k - 1):
        expr = expr.when(x <= F.element_at(edges, i + 2), F.lit(i))
    return expr.otherwise(F.lit(k - 1)).cast("int")


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def array_dot(a: Column, b: Column) -> Column:
    """Dot product of two equally long numeric arrays."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def array_norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + v * v))


def normal_quantile(p: Column) -> Column:
    """Inverse standard normal CDF by Acklam's rational approximation (relative error < 1.2e-9).

    Coefficients of the published approximation, in order:
    a1..a6, b1..b5, c1..c6, d1..d4, and the tail break point 0.02425.
    """
    a = [-3.969683028665376e01, 2.209460984245205e02, -2.759285104469687e02,
         1.383577518672690e02, -3.066479806614716e01, 2.506628277459239e00]
    b = [-5.447609879822406e01, 1.615858368580409e02, -1.556989798598866e02,
         6.680131188771972e01, -1.328068155288572e01]
    c = [-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e00,
         -2.549732539343734e00, 4.374664141464968e00, 2.938163982698783e00]
    d = [7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e00,
         3.754408661907416e00]
    p_low = 0.02425

    def poly(coefs, x):
        acc = F.lit(coefs[0])
        for cf in coefs[1:]:
            acc = acc * x + F.lit(cf)
        return acc

    q_low = F.sqrt(-2.0 * F.log(p))
    low = poly(c, q_low) / (poly(d, q_low) * q_low + 1.0)
    q_high = F.sqrt(-2.0 * F.log(1.0 - p))
    high = -poly(c, q_high) / (poly(d, q_high) * q_high + 1.0)
    q = p - 0.5
    r = q * q
    mid = poly(a, r) * q / (poly(b, r) * r + 1.0)
    return (F.when((p <= 0) | (p >= 1), F.lit(None))
            .when(p < p_low, low)
            .when(p > 1 - p_low, high)
            .otherwise(mid))
