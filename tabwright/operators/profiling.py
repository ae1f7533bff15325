"""Profiling operators: grouped summaries, box outliers, shape statistics, correlations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import safe_div


def summary_aggs(x: str) -> list[Column]:
    """Count, mean, sample std, min, quartiles and max of one column, as aggregate expressions.

    Quantiles are exact and interpolate linearly at 0-based position ``p(n-1)``.
    """
    c = F.col(x)
    return [
        F.count(c).alias("n"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("std"),
        F.min(c).alias("min"),
        F.percentile(c, 0.25).alias("q1"),
        F.percentile(c, 0.5).alias("median"),
        F.percentile(c, 0.75).alias("q3"),
        F.max(c).alias("max"),
    ]


def describe_by(df: DataFrame, by: Sequence[str], x: str) -> DataFrame:
    """Grouped describe: summary statistics plus range, coefficient of variation and IQR."""
    out = df.groupBy(*by).agg(*summary_aggs(x))
    return out.withColumns({
        "value_range": F.col("max") - F.col("min"),
        "cv": safe_div(F.col("std"), F.col("mean")),
        "iqr": F.col("q3") - F.col("q1"),
    })


def box_fences(df: DataFrame, by: Sequence[str], x: str, whisker: float = 1.5) -> DataFrame:
    """Per group quartiles and the fences ``q1 - w*IQR`` and ``q3 + w*IQR``."""
    q = df.groupBy(*by).agg(F.percentile(F.col(x), 0.25).alias("q1"),
                            F.percentile(F.col(x), 0.75).alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    return q.select(*by, (F.col("q1") - whisker * iqr).alias("lower"),
                    (F.col("q3") + whisker * iqr).alias("upper"))


def box_outliers(df: DataFrame, by: Sequence[str], x: str, whisker: float = 1.5) -> DataFrame:
    """Rows strictly beyond their group's fences, tagged with side 'low' or 'high'.

    The fences table has one row per group; it is joined back on the group key
    (a shuffle join, or a broadcast when adaptive execution sees it is small).
    """
    fences = box_fences(df, by, x, whisker)
    j = df.join(fences, list(by), "inner")
    side = F.when(F.col(x) < F.col("lower"), "low").when(F.col(x) > F.col("upper"), "high")
    return j.withColumn("side", side).filter(F.col("side").isNotNull())


def shape_moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Population and sample-adjusted skewness and excess kurtosis, one row per column.

    Central moments are formed from raw power sums in one aggregate pass, then
    the long table is produced by ``stack``.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__m")]
    means = df.agg(*aggs)
    # second pass over the data with the means as literals keeps the moments accurate
    row = means.first()
    aggs2 = []
    for c in cols:
        m = row[f"{c}__m"]
        x = F.col(c).cast("double") - F.lit(m if m is not None else 0.0)
        aggs2 += [
            F.count(F.col(c)).cast("bigint").alias(f"{c}__n"),
            F.avg(x * x).alias(f"{c}__m2"),
            F.avg(x * x * x).alias(f"{c}__m3"),
            F.avg(x * x * x * x).alias(f"{c}__m4"),
        ]
    wide = df.agg(*aggs2)
    stack = "stack({}, {}) as (column_name, n, m2, m3, m4)".format(
        len(cols), ", ".join(f"'{c}', `{c}__n`, `{c}__m2`, `{c}__m3`, `{c}__m4`" for c in cols))
    long = wide.selectExpr(stack)
    n = F.col("n").cast("double")
    m2, m3, m4 = F.col("m2"), F.col("m3"), F.col("m4")
    skew_pop = F.when(m2 > 0, m3 / F.pow(m2, 1.5))
    kurt_pop = F.when(m2 > 0, m4 / (m2 * m2) - 3.0)
    return long.select(
        "column_name", F.col("n"),
        skew_pop.alias("skew_pop"),
        kurt_pop.alias("kurt_pop"),
        F.when(n > 2, skew_pop * F.sqrt(n * (n - 1)) / (n - 2)).alias("skew_adj"),
        F.when(n > 3, ((n + 1) * kurt_pop + 6) * (n - 1) / ((n - 2) * (n - 3))).alias("kurt_adj"),
    )


def pairwise_correlation(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every unordered pair, over rows where both values are present.

    Each row gives its value pairs to one group per column pair, which is summed before the
    shuffle, so only the pairs' co-moments move. r is null when n < 2 or either column
    is constant over the rows where both are present.
    """
    names = sorted(cols)
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"))
                      for i in range(len(names)) for j in range(i + 1, len(names))])
    values = df.select(F.array(*[F.col(c).cast("double") for c in names]).alias("x"))
    # a row of nulls keeps pairs that never meet, with n = 0
    nothing = df.sparkSession.range(1).select(F.array_repeat(F.lit(None).cast("double"), len(names)).alias("x"))
    met = values.union(nothing).select("x", F.explode(pairs).alias("p")).select(
        "p.i", "p.j", F.get("x", F.col("p.i")).alias("a"), F.get("x", F.col("p.j")).alias("b"))
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    xa, xb = F.when(both, F.col("a")), F.when(both, F.col("b"))
    sums = met.groupBy("i", "j").agg(F.count(xa).alias("n"), F.covar_samp(xa, xb).alias("cov"),
                                     F.var_samp(xa).alias("va"), F.var_samp(xb).alias("vb"))
    r = F.when((F.col("n") >= 2) & (F.col("va") > 0) & (F.col("vb") > 0),
               F.col("cov") / F.sqrt(F.col("va") * F.col("vb")))
    name = F.array(*[F.lit(c) for c in names])
    return sums.select(F.get(name, F.col("i")).alias("col_a"), F.get(name, F.col("j")).alias("col_b"), "n",
                       F.when(r > 1, 1.0).when(r < -1, -1.0).otherwise(r).alias("r"))
