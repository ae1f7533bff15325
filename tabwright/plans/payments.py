"""Card-payment jobs: amount binning, histograms and kernel densities, filter-style feature
scores, mutual information, class separation, score metrics, stratified splits,
undersampling, sparse labelled points, principal components and Fisher's discriminant.

Payments equal in ``payment_id`` are exact copies and count once. Features are the 28
elements of ``features`` (named f1..f28) plus ``amount``.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.columns import right_closed_bin, safe_div, sigmoid, uniform
from tabwright.operators.cleaning import distinct_by
from tabwright.operators.matrix import class_gram
from tabwright.operators.models import reliable
from tabwright.operators.ordered import ranked_running_sum
from tabwright.operators.quantiles import exact_quantiles
from tabwright.operators.reshape import stack_wide
from tabwright.sources.tables import load

N_FEATURES = 28
FEATURES = [f"f{i}" for i in range(1, N_FEATURES + 1)]
FEATURES_AND_AMOUNT = FEATURES + ["amount"]
# Stand-in fraud score thresholds 0.1 .. 0.9.
THRESHOLDS = [i / 10 for i in range(1, 10)]


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct payments (repeated deliveries collapse)."""
    return distinct_by(load(spark, data_dir, "payments"), ["payment_id"])


def with_feature_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({f"f{i}": F.col("features")[i - 1] for i in range(1, N_FEATURES + 1)})


def log_amount(df: DataFrame) -> DataFrame:
    return df.withColumn("x", F.log1p("amount"))


def stand_in_score() -> F.Column:
    """A fixed stand-in fraud score ``1 / (1 + exp(f12 + f14))``."""
    return sigmoid(-(F.col("features")[11] + F.col("features")[13]))


# ---------------------------------------------------------------- amount binning

def amount_binning(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten equal-width and ten equal-frequency right-closed bins of the amount."""
    p = payments(spark, data_dir).select("payment_id", "amount")
    q = exact_quantiles(reliable(p.select("amount")), {"amount": [i / k for i in range(k + 1)]})["amount"]
    mn, mx = q[0], q[-1]
    x = F.col("amount")
    if mn is None:
        return p.select("payment_id", "amount", F.lit(None).cast("int").alias("width_bin"),
                        F.lit(None).cast("int").alias("freq_bin"))
    width_edges = F.array(*[F.lit(mn) + F.lit(i) * (F.lit(mx) - F.lit(mn)) / F.lit(k) for i in range(k + 1)])
    freq_edges = F.array(*[F.lit(float(v)) for v in q])
    width = F.when(F.lit(mx) == F.lit(mn), F.lit(0)).otherwise(right_closed_bin(x, width_edges, k))
    return p.select("payment_id", "amount", width.cast("int").alias("width_bin"),
                    right_closed_bin(x, freq_edges, k).alias("freq_bin"))


def _binning_sql(k: int = 10) -> str:
    wcase = " ".join(f"WHEN amount <= mn + {i + 1} * (mx - mn) / {k} THEN {i}" for i in range(k - 1))
    fcase = " ".join(f"WHEN amount <= q[{i + 2}] THEN {i}" for i in range(k - 1))
    probs = ", ".join(str(i / k) for i in range(k + 1))
    return f"""
WITH p AS (SELECT DISTINCT payment_id, amount FROM payments),
s AS (SELECT min(amount) AS mn, max(amount) AS mx, quantile_cont(amount, [{probs}]) AS q FROM p)
SELECT payment_id, amount,
       CAST(CASE WHEN mx = mn THEN 0 {wcase} ELSE {k - 1} END AS INTEGER) AS width_bin,
       CAST(CASE {fcase} ELSE {k - 1} END AS INTEGER) AS freq_bin
FROM p, s
"""


AMOUNT_BINNING_SQL = _binning_sql()


# ---------------------------------------------------------------- histogram and density

def amount_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Counts and densities of log amount per class in equal-width bins, zeros included."""
    p = log_amount(payments(spark, data_dir).select("is_fraud", "amount"))
    mn = p.select(F.min("x")).scalar()
    mx = p.select(F.max("x")).scalar()
    w = (mx - mn) / F.lit(float(bins))
    x = F.col("x")
    bin_of = F.lit(0)
    for i in range(1, bins):
        bin_of = bin_of + F.when(x >= mn + F.lit(i) * w, 1).otherwise(0)
    counts = p.groupBy("is_fraud", bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    classes = p.groupBy("is_fraud").agg(F.count(F.lit(1)).alias("class_rows"))
    cells = classes.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    out = cells.join(counts, ["is_fraud", "bin"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return out.select(
        "is_fraud", F.col("bin").cast("int").alias("bin"),
        (mn + F.col("bin") * w).alias("lower"), (mn + (F.col("bin") + 1) * w).alias("upper"),
        n.alias("n"), F.when(w > 0, n / (F.col("class_rows") * w)).alias("density"))


def _histogram_sql(bins: int = 20) -> str:
    case = " + ".join(f"CASE WHEN x >= mn + {i} * w THEN 1 ELSE 0 END" for i in range(1, bins))
    return f"""
WITH p AS (SELECT DISTINCT payment_id, is_fraud, ln(1 + amount) AS x FROM payments),
s AS (SELECT min(x) AS mn, (max(x) - min(x)) / {float(bins)} AS w FROM p),
b AS (SELECT is_fraud, {case} AS bin FROM p, s),
c AS (SELECT is_fraud, count(*) AS class_rows FROM p GROUP BY 1),
g AS (SELECT is_fraud, class_rows, unnest(range({bins})) AS bin FROM c),
n AS (SELECT is_fraud, bin, count(*) AS n FROM b GROUP BY 1, 2)
SELECT g.is_fraud, CAST(g.bin AS INTEGER) AS bin, mn + g.bin * w AS lower, mn + (g.bin + 1) * w AS upper,
       coalesce(n.n, 0) AS n, CASE WHEN w > 0 THEN coalesce(n.n, 0) / (class_rows * w) END AS density
FROM g JOIN s ON TRUE LEFT JOIN n ON g.is_fraud = n.is_fraud AND g.bin = n.bin
"""


AMOUNT_HISTOGRAM_SQL = _histogram_sql()


def amount_density(spark: SparkSession, data_dir: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density of log amount per class on a shared grid, Scott's bandwidth.

    Each row meets the fixed grid (``points`` values) and the kernel values are averaged
    per (class, grid point) with a partial aggregate, so the work is rows x points.
    """
    p = log_amount(payments(spark, data_dir).select("is_fraud", "amount"))
    mn = p.select(F.min("x")).scalar()
    mx = p.select(F.max("x")).scalar()
    bw = (p.groupBy("is_fraud")
          .agg((F.stddev_samp("x") * F.pow(F.count(F.lit(1)).cast("double"), F.lit(-0.2))).alias("h")))
    g = mn + F.col("grid_index") * (mx - mn) / F.lit(float(points - 1))
    kernel = F.exp(-0.5 * F.pow((F.col("g") - F.col("x")) / F.col("h"), 2)) / F.lit(np.sqrt(2 * np.pi))
    # one bandwidth row per class: a bounded table
    rows = (p.join(F.broadcast(bw), "is_fraud")
            .withColumn("grid_index", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
            .withColumn("g", g))
    agg = rows.groupBy("is_fraud", "grid_index").agg(
        F.first("g").alias("x"), F.first("h").alias("h"), F.avg(kernel).alias("k"))
    return agg.select("is_fraud", F.col("grid_index").cast("int").alias("grid_index"), "x",
                      F.when(F.col("h") > 0, F.col("k") / F.col("h")).alias("density"))


def _density_sql(points: int = 50) -> str:
    return f"""
WITH p AS (SELECT DISTINCT payment_id, is_fraud, ln(1 + amount) AS x FROM payments),
s AS (SELECT min(x) AS mn, max(x) AS mx FROM p),
h AS (SELECT is_fraud, stddev_samp(x) * pow(count(*), -0.2) AS h FROM p GROUP BY 1),
gr AS (SELECT unnest(range({points})) AS grid_index),
g AS (SELECT grid_index, mn + grid_index * (mx - mn) / {float(points - 1)} AS g FROM gr, s)
SELECT p.is_fraud, CAST(grid_index AS INTEGER) AS grid_index, any_value(g) AS x,
       CASE WHEN any_value(h.h) > 0 THEN avg(exp(-0.5 * pow((g - p.x) / h.h, 2)) / sqrt(2 * pi())) / any_value(h.h) END AS density
FROM p JOIN h ON p.is_fraud = h.is_fraud, g
GROUP BY p.is_fraud, grid_index
"""


AMOUNT_DENSITY_SQL = _density_sql()


# ---------------------------------------------------------------- filter-style scores

def feature_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population variance, Pearson r, normalised F score and chi-square per feature."""
    p = with_feature_columns(payments(spark, data_dir)).withColumn("y", F.col("is_fraud").cast("double"))
    aggs = [F.count(F.lit(1)).alias("__n"), F.var_pop("y").alias("__vy"),
            F.sum(F.when(F.col("is_fraud") == 1, 1).otherwise(0)).alias("__n1")]
    for f in FEATURES_AND_AMOUNT:
        x = F.col(f)
        aggs += [F.var_pop(x).alias(f"{f}__var_pop"), F.covar_pop(x, F.col("y")).alias(f"{f}__cov"),
                 F.min(x).alias(f"{f}__mn"), F.max(x).alias(f"{f}__mx"),
                 F.sum(x).alias(f"{f}__s"), F.sum(F.when(F.col("is_fraud") == 1, x)).alias(f"{f}__s1")]
    wide = p.agg(*aggs)
    j = stack_wide(wide, FEATURES_AND_AMOUNT, ["var_pop", "cov", "mn", "mx", "s", "s1"], "feature",
                   keep=["__n", "__vy", "__n1"])
    n = F.col("__n").cast("double")
    n1 = F.col("__n1").cast("double")
    n0 = n - n1
    r = F.when((F.col("var_pop") > 0) & (F.col("__vy") > 0),
               F.col("cov") / F.sqrt(F.col("var_pop") * F.col("__vy")))
    rng = F.col("mx") - F.col("mn")
    # sums of min-max scaled values per class, from raw class sums
    o1 = F.when(rng > 0, (F.col("s1") - n1 * F.col("mn")) / rng).otherwise(F.lit(0.0))
    o0 = F.when(rng > 0, ((F.col("s") - F.col("s1")) - n0 * F.col("mn")) / rng).otherwise(F.lit(0.0))
    tot = o1 + o0
    e1, e0 = n1 / n * tot, n0 / n * tot
    chi2 = (F.when(n1 > 0, safe_div((o1 - e1) * (o1 - e1), e1)).otherwise(F.lit(0.0))
            + F.when(n0 > 0, safe_div((o0 - e0) * (o0 - e0), e0)).otherwise(F.lit(0.0)))
    chi2 = F.when(tot != 0, chi2)
    f_score = safe_div(r * r * (n - 2), 1 - r * r)
    scored = j.select("feature", "var_pop", r.alias("r"), f_score.alias("f"), chi2.alias("chi2"))
    # one row per feature: a window over 29 rows
    fmax = F.max("f").over(Window.partitionBy())
    return scored.select("feature", "var_pop", "r", safe_div(F.col("f"), fmax).alias("f_norm"), "chi2")


def _feature_scores_sql() -> str:
    def fx(f):
        return "amount" if f == "amount" else f"features[{f[1:]}]"
    cols = ", ".join(f"{fx(f)} AS {f}" for f in FEATURES_AND_AMOUNT)
    parts = []
    for f in FEATURES_AND_AMOUNT:
        parts.append(f"""SELECT '{f}' AS feature, var_pop({f}) AS var_pop,
  CASE WHEN var_pop({f}) > 0 AND var_pop(y) > 0 THEN covar_pop({f}, y) / sqrt(var_pop({f}) * var_pop(y)) END AS r,
  count(*) AS n, min({f}) AS mn, max({f}) AS mx, '{f}' AS name FROM p""")
    stats = "\nUNION ALL\n".join(parts)
    chis = "\nUNION ALL\n".join(
        f"SELECT '{f}' AS feature, is_fraud, sum(CASE WHEN mx > mn THEN ({f} - mn) / (mx - mn) ELSE 0 END) AS o, count(*) AS nc "
        f"FROM p, (SELECT mn, mx FROM st WHERE feature = '{f}') GROUP BY is_fraud"
        for f in FEATURES_AND_AMOUNT)
    return f"""
WITH p AS (SELECT {cols}, CAST(is_fraud AS DOUBLE) AS y, is_fraud FROM (SELECT DISTINCT * FROM payments)),
st AS ({stats}),
c AS ({chis}),
t AS (SELECT feature, sum(o) AS tot, sum(nc) AS n FROM c GROUP BY 1),
x AS (SELECT c.feature, CASE WHEN t.tot <> 0 THEN sum(CASE WHEN c.nc * t.tot / t.n <> 0 THEN pow(o - c.nc * t.tot / t.n, 2) / (c.nc * t.tot / t.n) ELSE 0 END) END AS chi2
      FROM c JOIN t ON c.feature = t.feature GROUP BY c.feature, t.tot),
f AS (SELECT feature, var_pop, r, CASE WHEN 1 - r * r <> 0 THEN r * r * (n - 2) / (1 - r * r) END AS f FROM st)
SELECT f.feature, var_pop, r, CASE WHEN max(f) OVER () <> 0 THEN f / max(f) OVER () END AS f_norm, x.chi2
FROM f JOIN x ON f.feature = x.feature
"""


FEATURE_SCORES_SQL = _feature_scores_sql()


def _feature_long(p: DataFrame) -> DataFrame:
    """(payment_id, is_fraud, feature, x) rows for the 28 features and the amount."""
    arr = F.concat(F.col("features"), F.array(F.col("amount")))
    names = F.array(*[F.lit(f) for f in FEATURES_AND_AMOUNT])
    return p.select("payment_id", "is_fraud",
                    F.explode(F.arrays_zip(names.alias("feature"), arr.alias("x"))).alias("z")) \
        .select("payment_id", "is_fraud", F.col("z.feature").alias("feature"), F.col("z.x").alias("x"))


def mutual_information(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Binned mutual information (nats) of each feature with the label, and its share of the largest."""
    long = _feature_long(payments(spark, data_dir))
    rng = long.groupBy("feature").agg(F.min("x").alias("mn"), F.max("x").alias("mx"))
    j = long.join(F.broadcast(rng), "feature")
    x, mn, mx = F.col("x"), F.col("mn"), F.col("mx")
    b = F.lit(0)
    for i in range(1, bins):
        b = b + F.when(x > mn + F.lit(i) * (mx - mn) / F.lit(bins), 1).otherwise(0)
    cells = j.groupBy("feature", b.alias("bin"), "is_fraud").agg(F.count(F.lit(1)).alias("n"))
    # the cell table has at most features x bins x classes rows
    wf = Window.partitionBy("feature")
    total = F.sum("n").over(wf)
    pb = F.sum("n").over(Window.partitionBy("feature", "bin")) / total
    py = F.sum("n").over(Window.partitionBy("feature", "is_fraud")) / total
    pj = F.col("n") / total
    terms = cells.select("feature", (pj * F.log(pj / (pb * py))).alias("t"))
    mi = terms.groupBy("feature").agg(F.sum("t").alias("mi"))
    mmax = F.max("mi").over(Window.partitionBy())
    return mi.select("feature", "mi", F.when(mmax != 0, F.col("mi") / mmax).alias("mi_norm"))


def _mi_sql(bins: int = 10) -> str:
    names = ", ".join(f"'{f}'" for f in FEATURES_AND_AMOUNT)
    case = " + ".join(f"CASE WHEN x > mn + {i} * (mx - mn) / {bins} THEN 1 ELSE 0 END" for i in range(1, bins))
    return f"""
WITH p AS (SELECT DISTINCT payment_id, is_fraud, features, amount FROM payments),
l AS (SELECT payment_id, is_fraud, unnest([{names}]) AS feature, unnest(list_append(features, amount)) AS x FROM p),
r AS (SELECT feature, min(x) AS mn, max(x) AS mx FROM l GROUP BY 1),
c AS (SELECT l.feature, {case} AS bin, is_fraud, count(*) AS n FROM l JOIN r ON l.feature = r.feature GROUP BY 1, 2, 3),
s AS (SELECT feature, bin, is_fraud, n / sum(n) OVER (PARTITION BY feature) AS pj,
             sum(n) OVER (PARTITION BY feature, bin) / sum(n) OVER (PARTITION BY feature) AS pb,
             sum(n) OVER (PARTITION BY feature, is_fraud) / sum(n) OVER (PARTITION BY feature) AS py FROM c),
m AS (SELECT feature, sum(pj * ln(pj / (pb * py))) AS mi FROM s GROUP BY 1)
SELECT feature, mi, CASE WHEN max(mi) OVER () <> 0 THEN mi / max(mi) OVER () END AS mi_norm FROM m
"""


MUTUAL_INFORMATION_SQL = _mi_sql()


def class_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by |mean0 - mean1| / max(mean0, mean1)."""
    p = with_feature_columns(payments(spark, data_dir))
    aggs = []
    for f in FEATURES_AND_AMOUNT:
        aggs += [F.avg(F.when(F.col("is_fraud") == 0, F.col(f))).alias(f"{f}__mean0"),
                 F.avg(F.when(F.col("is_fraud") == 1, F.col(f))).alias(f"{f}__mean1")]
    long = stack_wide(p.agg(*aggs), FEATURES_AND_AMOUNT, ["mean0", "mean1"], "feature")
    top = F.greatest("mean0", "mean1")
    sep = F.when(F.col("mean0").isNotNull() & F.col("mean1").isNotNull() & (top != 0),
                 F.abs(F.col("mean0") - F.col("mean1")) / top)
    scored = long.withColumn("separation", sep)
    # one row per feature: a 29-row window
    w = Window.orderBy(F.col("separation").desc_nulls_last(), F.col("feature"))
    return scored.select("feature", "mean0", "mean1", "separation", F.row_number().over(w).cast("int").alias("rank"))


def _separation_sql() -> str:
    def fx(f):
        return "amount" if f == "amount" else f"features[{f[1:]}]"
    parts = "\nUNION ALL\n".join(
        f"SELECT '{f}' AS feature, avg(CASE WHEN is_fraud = 0 THEN {fx(f)} END) AS mean0, "
        f"avg(CASE WHEN is_fraud = 1 THEN {fx(f)} END) AS mean1 FROM p" for f in FEATURES_AND_AMOUNT)
    return f"""
WITH p AS (SELECT DISTINCT * FROM payments),
m AS ({parts}),
s AS (SELECT *, CASE WHEN mean0 IS NOT NULL AND mean1 IS NOT NULL AND greatest(mean0, mean1) <> 0
                     THEN abs(mean0 - mean1) / greatest(mean0, mean1) END AS separation FROM m)
SELECT feature, mean0, mean1, separation,
       CAST(row_number() OVER (ORDER BY separation DESC NULLS LAST, feature) AS INTEGER) AS rank FROM s
"""


CLASS_SEPARATION_SQL = _separation_sql()


# ---------------------------------------------------------------- stand-in score metrics

def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the stand-in score at thresholds 0.1 .. 0.9, in one pass."""
    p = payments(spark, data_dir).select(stand_in_score().alias("s"), "is_fraud")
    aggs = []
    y1 = F.col("is_fraud") == 1
    for t in THRESHOLDS:
        flag = F.col("s") > F.lit(t)
        tag = f"t{int(round(t * 10))}"
        aggs += [F.count_if(flag & y1).alias(f"{tag}__tp"), F.count_if(flag & ~y1).alias(f"{tag}__fp"),
                 F.count_if(~flag & y1).alias(f"{tag}__fn"), F.count_if(~flag & ~y1).alias(f"{tag}__tn")]
    wide = p.agg(*aggs)
    tags = [f"t{int(round(t * 10))}" for t in THRESHOLDS]
    long = stack_wide(wide, tags, ["tp", "fp", "fn", "tn"], "tag")
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision = safe_div(tp, tp + fp)
    recall = safe_div(tp, tp + fn)
    out = long.select(
        (F.substring("tag", 2, 1).cast("double") / 10).alias("threshold"),
        *[F.col(c).cast("bigint").alias(c) for c in ("tp", "fp", "fn", "tn")],
        precision.alias("precision"), recall.alias("recall"))
    return out.withColumn("f1", safe_div(2 * F.col("precision") * F.col("recall"),
                                         F.col("precision") + F.col("recall")))


THRESHOLD_SWEEP_SQL = """
WITH p AS (SELECT DISTINCT payment_id, 1 / (1 + exp(features[12] + features[14])) AS s, is_fraud FROM payments),
t AS (SELECT unnest([1, 2, 3, 4, 5, 6, 7, 8, 9]) / 10 AS threshold),
c AS (SELECT threshold, count(*) FILTER (WHERE s > threshold AND is_fraud = 1) AS tp,
             count(*) FILTER (WHERE s > threshold AND is_fraud <> 1) AS fp,
             count(*) FILTER (WHERE NOT s > threshold AND is_fraud = 1) AS fn,
             count(*) FILTER (WHERE NOT s > threshold AND is_fraud <> 1) AS tn
      FROM t, p GROUP BY threshold),
m AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c)
SELECT threshold, tp, fp, fn, tn, precision, recall,
       CASE WHEN precision + recall <> 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM m
"""


def auc_of(scored: DataFrame, score: str = "s", label: str = "y") -> DataFrame:
    """Exact ROC AUC (ties count one half) as a one-row table with ``n``, ``n_pos``, ``auc``.

    Rows are first grouped by distinct score; negatives below each score come from a
    distributed running sum over the distinct scores, so no task sees every row.
    """
    by_score = scored.groupBy(F.col(score).alias("__s")).agg(
        F.count_if(F.col(label) == 1).alias("__pos"), F.count_if(F.col(label) != 1).alias("__neg"))
    ranked = ranked_running_sum(by_score, "__s", [], "__neg")
    contrib = F.col("__pos") * ((F.col("running") - F.col("__neg")) + 0.5 * F.col("__neg"))
    agg = ranked.agg(F.sum(F.col("__pos") + F.col("__neg")).cast("bigint").alias("n"),
                     F.sum("__pos").cast("bigint").alias("n_pos"),
                     F.sum("__neg").alias("n_neg"), F.sum(contrib).alias("u"))
    return agg.select("n", "n_pos", F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                                           F.col("u") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"))


def score_auc_logloss(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC and mean log loss of the stand-in score."""
    p = payments(spark, data_dir).select(stand_in_score().alias("s"), F.col("is_fraud").alias("y"))
    auc = auc_of(p)
    pc = F.least(F.greatest(F.col("s"), F.lit(1e-15)), F.lit(1 - 1e-15))
    ll = p.select(F.avg(-(F.col("y") * F.log(pc) + (1 - F.col("y")) * F.log(1 - pc)))).scalar()
    return auc.select(F.col("n"), F.col("n_pos").alias("n_fraud"), "auc", ll.alias("log_loss"))


SCORE_AUC_LOGLOSS_SQL = """
WITH p AS (SELECT DISTINCT payment_id, 1 / (1 + exp(features[12] + features[14])) AS s, is_fraud AS y FROM payments),
r AS (SELECT y, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS rk FROM p),
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE y = 1) AS n1, sum(rk) FILTER (WHERE y = 1) AS r1 FROM r)
SELECT n, n1 AS n_fraud,
       CASE WHEN n1 > 0 AND n - n1 > 0 THEN (r1 - n1 * (n1 + 1) / 2.0) / (n1 * (n - n1)) END AS auc,
       (SELECT avg(-(y * ln(least(greatest(s, 1e-15), 1 - 1e-15)) + (1 - y) * ln(1 - least(greatest(s, 1e-15), 1 - 1e-15)))) FROM p) AS log_loss
FROM a
"""


# ---------------------------------------------------------------- splits and balancing

def stratified_split(spark: SparkSession, data_dir: str, fraction: float = 0.7, seed: int = 42) -> DataFrame:
    """Exactly floor(fraction * n) rows of each class go to training, chosen by a key hash."""
    p = payments(spark, data_dir).select("payment_id", "is_fraud").withColumns(
        {"__u": uniform(seed, "payment_id"), "__one": F.lit(1)})
    ranked = ranked_running_sum(p, "__u", ["payment_id"], "__one", partition_by=["is_fraud"])
    sizes = p.groupBy("is_fraud").agg(F.floor(F.count(F.lit(1)) * F.lit(fraction)).alias("__k"))
    out = ranked.join(F.broadcast(sizes), "is_fraud")
    return out.select("payment_id", "is_fraud",
                      F.when(F.col("rank") <= F.col("__k"), "train").otherwise("test").alias("split"))


STRATIFIED_SPLIT_SQL = """
WITH p AS (SELECT DISTINCT payment_id, is_fraud,
                  CAST(('0x' || substr(md5('42:' || CAST(payment_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS u
           FROM payments)
SELECT payment_id, is_fraud,
       CASE WHEN row_number() OVER (PARTITION BY is_fraud ORDER BY u, payment_id)
                 <= floor(count(*) OVER (PARTITION BY is_fraud) * 0.7) THEN 'train' ELSE 'test' END AS split
FROM p
"""


def undersample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every fraud row plus an equal-sized hash-chosen set of non-fraud rows."""
    p = payments(spark, data_dir)
    n_fraud = p.filter(F.col("is_fraud") == 1).select(F.count(F.lit(1))).scalar()
    neg = p.filter(F.col("is_fraud") != 1).withColumns({"__u": uniform(seed, "payment_id"), "__one": F.lit(1)})
    ranked = ranked_running_sum(neg, "__u", ["payment_id"], "__one")
    keep = ranked.filter(F.col("rank") <= n_fraud).select(*p.columns)
    return p.filter(F.col("is_fraud") == 1).unionByName(keep)


UNDERSAMPLE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payments),
n AS (SELECT CAST(('0x' || substr(md5('42:' || CAST(payment_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS u, *
      FROM p WHERE is_fraud <> 1)
SELECT payment_id, elapsed_sec, features, amount, is_fraud FROM p WHERE is_fraud = 1
UNION ALL
SELECT payment_id, elapsed_sec, features, amount, is_fraud FROM n
QUALIFY row_number() OVER (ORDER BY u, payment_id) <= (SELECT count(*) FROM p WHERE is_fraud = 1)
"""


# ---------------------------------------------------------------- sparse labelled points

def labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse labelled points: 0-based indices and values of the non-zero slots."""
    p = payments(spark, data_dir)
    arr = F.concat(F.col("features"), F.array(F.col("amount")))
    pairs = F.filter(F.transform(arr, lambda v, i: F.struct(i.alias("i"), v.alias("v"))),
                     lambda s: s["v"] != 0)
    return p.select("payment_id", F.col("is_fraud").cast("double").alias("label"),
                    F.size(arr).cast("int").alias("size"),
                    F.transform(pairs, lambda s: s["i"]).alias("indices"),
                    F.transform(pairs, lambda s: s["v"]).alias("values"))


LABELLED_POINTS_SQL = """
WITH p AS (SELECT DISTINCT payment_id, is_fraud, list_append(features, amount) AS a FROM payments)
SELECT payment_id, CAST(is_fraud AS DOUBLE) AS label, CAST(len(a) AS INTEGER) AS size,
       CAST(list_filter(range(len(a)), lambda i: a[i + 1] <> 0) AS INTEGER[]) AS indices,
       list_filter(a, lambda v: v <> 0) AS "values"
FROM p
"""


def write_libsvm(points: DataFrame, path: str) -> None:
    """Write labelled points as sparse text lines ``label i+1:v ...`` (fails if the path exists)."""
    pairs = F.transform(F.arrays_zip("indices", "values"),
                        lambda z: F.concat((z["indices"] + 1).cast("string"), F.lit(":"), z["values"].cast("string")))
    line = F.concat_ws(" ", F.col("label").cast("string"), F.array_join(pairs, " "))
    points.select(F.trim(line).alias("value")).write.mode("errorifexists").text(path)


def read_libsvm(spark: SparkSession, path: str, size: int) -> DataFrame:
    """Read sparse text lines back as ``label`` and a sparse ``features`` vector (0-based)."""
    return spark.read.format("libsvm").option("numFeatures", str(size)).load(path)


# ---------------------------------------------------------------- projections

def pca_scores(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Centred principal component scores with explained variance ratios and fixed signs.

    MLlib's PCA computes the sample covariance with a distributed aggregate and
    solves the 28 x 28 eigenproblem on the driver; scores are then a projection.
    """
    p = payments(spark, data_dir).select("payment_id", "features")
    vec = p.select(array_to_vector("features").alias("v"))
    model = PCA(k=k, inputCol="v", outputCol="pc").fit(vec)
    pcs = model.pc.toArray()  # (28, k)
    largest = pcs[np.argmax(np.abs(pcs), axis=0), np.arange(pcs.shape[1])]
    pcs = np.where(largest < 0, -pcs, pcs)
    means = p.select(F.posexplode("features").alias("i", "v")).groupBy("i").agg(F.avg("v").alias("m"))
    mean_vec = [r["m"] for r in means.orderBy("i").collect()]
    centred = F.zip_with(F.col("features"), F.array(*[F.lit(float(m)) for m in mean_vec]), lambda a, b: a - b)
    comps = F.array(*[F.array(*[F.lit(float(v)) for v in pcs[:, j]]) for j in range(k)])
    scores = F.transform(comps, lambda comp: F.aggregate(F.zip_with(centred, comp, lambda a, b: a * b),
                                                         F.lit(0.0), lambda acc, v: acc + v))
    explained = F.array(*[F.lit(float(v)) for v in model.explainedVariance.toArray()])
    return p.select("payment_id", scores.alias("scores"), explained.alias("explained"))


def discriminant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projection onto Fisher's discriminant direction ``S^-1 (m1 - m0)``, unit length.

    Per-class sums and Gram matrices are accumulated per partition with NumPy and
    added up by Spark; only the 28 x 28 matrices reach the driver.
    """
    p = payments(spark, data_dir).select("payment_id", "features", "is_fraud")
    stats = class_gram(p, "features", "is_fraud", N_FEATURES)
    w = None
    if 0 in stats and 1 in stats:
        scatter = np.zeros((N_FEATURES, N_FEATURES))
        means = {}
        for c, (n, s, g) in stats.items():
            m = s / n
            means[c] = m
            scatter += g - n * np.outer(m, m)
        diff = means[1] - means[0]
        if np.linalg.matrix_rank(scatter) == N_FEATURES:
            w = np.linalg.solve(scatter, diff)
            w = w / np.linalg.norm(w)
            if w @ diff < 0:
                w = -w
    if w is None:
        return p.select("payment_id", F.lit(None).cast("double").alias("score"))
    wl = F.array(*[F.lit(float(v)) for v in w])
    return p.select("payment_id", F.aggregate(F.zip_with("features", wl, lambda a, b: a * b),
                                              F.lit(0.0), lambda acc, v: acc + v).alias("score"))
