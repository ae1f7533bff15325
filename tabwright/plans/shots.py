"""Basketball shot jobs: derived features, action-type tiers, crosstabs, a stand-in
classification report, contiguous folds, per-type samples and bootstrap counts.

Labelled shots have a non-null ``shot_made_flag``; the rest are to be predicted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import safe_div, uniform
from tabwright.operators.ordered import ranked_running_sum
from tabwright.sources.tables import load

# Success-rate tiers: a rate strictly above the bound gives the tier; otherwise 0.
RATE_TIERS = [(0.8, 7), (0.7, 6), (0.6, 5), (0.5, 4), (0.4, 3), (0.3, 2)]


def _shots(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "shots")


def labelled():
    return F.col("shot_made_flag").isNotNull()


def shot_feature_columns(df: DataFrame) -> DataFrame:
    """Derived shot features added as columns."""
    seconds_left = F.col("minutes_remaining") * 60 + F.col("seconds_remaining")
    game_day = F.try_to_date(F.col("game_date"), "yyyy-MM-dd")
    return df.withColumns({
        "seconds_left": seconds_left.cast("int"),
        "last_seconds": F.when(seconds_left < 5, 1).otherwise(0),
        "home": F.when(F.col("matchup").contains("vs."), 1).when(F.col("matchup").contains("@"), 0),
        "game_year": F.year(game_day),
        "game_month": F.month(game_day),
        "season_start": F.split(F.col("season"), "-")[0].try_cast("int"),
        "overtime": F.when(F.col("period") > 4, 1).otherwise(0),
        "distance": F.least(F.col("shot_distance"), F.lit(45)).cast("int"),
    })


def shot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds left, last-seconds flag, home game, date parts, season start, overtime, distance."""
    return shot_feature_columns(_shots(spark, data_dir)).select(
        "shot_id", "seconds_left", "last_seconds", "home", "game_year", "game_month",
        "season_start", "overtime", "distance")


SHOT_FEATURES_SQL = """
SELECT shot_id, CAST(minutes_remaining * 60 + seconds_remaining AS INTEGER) AS seconds_left,
       CASE WHEN minutes_remaining * 60 + seconds_remaining < 5 THEN 1 ELSE 0 END AS last_seconds,
       CASE WHEN contains(matchup, 'vs.') THEN 1 WHEN contains(matchup, '@') THEN 0 END AS home,
       CAST(year(try_strptime(game_date, '%Y-%m-%d')) AS INTEGER) AS game_year,
       CAST(month(try_strptime(game_date, '%Y-%m-%d')) AS INTEGER) AS game_month,
       TRY_CAST(split_part(season, '-', 1) AS INTEGER) AS season_start,
       CASE WHEN period > 4 THEN 1 ELSE 0 END AS overtime,
       CAST(least(shot_distance, 45) AS INTEGER) AS distance
FROM shots
"""


def tier_of(rate: F.Column) -> F.Column:
    expr = F.when(rate.isNull(), F.lit(0))
    for bound, tier in RATE_TIERS:
        expr = expr.when(rate > F.lit(bound), F.lit(tier))
    return expr.otherwise(F.lit(0)).cast("int")


def action_tier_table(shots: DataFrame) -> DataFrame:
    """Per action type: labelled count, success rate and its tier (fitted on labelled shots)."""
    return (shots.groupBy("action_type")
            .agg(F.count(F.col("shot_made_flag")).alias("n"), F.avg("shot_made_flag").alias("rate"))
            .select("action_type", F.col("n").cast("bigint").alias("n"), "rate",
                    tier_of(F.col("rate")).alias("tier")))


def action_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action types encoded as tiers of their labelled success rate."""
    return action_tier_table(_shots(spark, data_dir))


ACTION_TIERS_SQL = """
SELECT action_type, count(shot_made_flag) AS n, avg(shot_made_flag) AS rate,
       CAST(CASE WHEN avg(shot_made_flag) > 0.8 THEN 7 WHEN avg(shot_made_flag) > 0.7 THEN 6
                 WHEN avg(shot_made_flag) > 0.6 THEN 5 WHEN avg(shot_made_flag) > 0.5 THEN 4
                 WHEN avg(shot_made_flag) > 0.4 THEN 3 WHEN avg(shot_made_flag) > 0.3 THEN 2 ELSE 0 END AS INTEGER) AS tier
FROM shots GROUP BY action_type
"""


def type_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shots per combined type and outcome (unlabelled as its own outcome), with the type share."""
    s = _shots(spark, data_dir)
    counts = s.groupBy("combined_shot_type", F.col("shot_made_flag").alias("outcome")).agg(
        F.count(F.lit(1)).alias("n"))
    totals = s.groupBy("combined_shot_type").agg(F.count(F.lit(1)).alias("__t"))
    return counts.join(totals, "combined_shot_type").select(
        "combined_shot_type", F.col("outcome").cast("int"), F.col("n").cast("bigint"),
        (F.col("n") / F.col("__t")).alias("share"))


TYPE_CROSSTAB_SQL = """
SELECT combined_shot_type, shot_made_flag AS outcome, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY combined_shot_type) AS share
FROM shots GROUP BY 1, 2
"""


def classification_report(pairs: DataFrame, y: str = "y", pred: str = "pred",
                          classes: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Per class tp, fp, fn, precision, recall, F1 and support, with overall accuracy, from
    one aggregate over the (actual, predicted) pairs."""
    aggs = [F.count(F.lit(1)).alias("__n"), F.count_if(F.col(y) == F.col(pred)).alias("__ok")]
    for c in classes:
        aggs += [F.count_if((F.col(pred) == c) & (F.col(y) == c)).alias(f"c{c}__tp"),
                 F.count_if((F.col(pred) == c) & (F.col(y) != c)).alias(f"c{c}__fp"),
                 F.count_if((F.col(pred) != c) & (F.col(y) == c)).alias(f"c{c}__fn"),
                 F.count_if(F.col(y) == c).alias(f"c{c}__support")]
    wide = pairs.agg(*aggs)
    body = ", ".join(f"{c}, `c{c}__tp`, `c{c}__fp`, `c{c}__fn`, `c{c}__support`" for c in classes)
    long = wide.selectExpr("__n", "__ok", f"stack({len(classes)}, {body}) as (class, tp, fp, fn, support)")
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    p = safe_div(tp, tp + fp)
    r = safe_div(tp, tp + fn)
    return long.select(
        F.col("class").cast("int"), tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"),
        fn.cast("bigint").alias("fn"), p.alias("precision"), r.alias("recall"),
        safe_div(2 * p * r, p + r).alias("f1"), F.col("support").cast("bigint"),
        safe_div(F.col("__ok"), F.col("__n")).alias("accuracy"))


def distance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of the rule 'made when closer than ten feet' on labelled shots."""
    s = _shots(spark, data_dir).filter(labelled())
    pairs = s.select(F.col("shot_made_flag").alias("y"),
                     F.when(F.col("shot_distance") < 10, 1).otherwise(0).alias("pred"))
    return classification_report(pairs)


DISTANCE_REPORT_SQL = """
WITH p AS (SELECT shot_made_flag AS y, CASE WHEN shot_distance < 10 THEN 1 ELSE 0 END AS pred
           FROM shots WHERE shot_made_flag IS NOT NULL),
c AS (SELECT unnest([0, 1]) AS class),
m AS (SELECT class, count(*) FILTER (WHERE pred = class AND y = class) AS tp,
             count(*) FILTER (WHERE pred = class AND y <> class) AS fp,
             count(*) FILTER (WHERE pred <> class AND y = class) AS fn,
             count(*) FILTER (WHERE y = class) AS support FROM c, p GROUP BY class),
a AS (SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE y = pred) / count(*) END AS accuracy FROM p),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM m)
SELECT CAST(class AS INTEGER) AS class, tp, fp, fn, precision, recall,
       CASE WHEN precision + recall <> 0 THEN 2 * precision * recall / (precision + recall) END AS f1,
       support, accuracy
FROM r, a
"""


def contiguous_folds(df: DataFrame, order: str, k: int) -> DataFrame:
    """Cut rows sorted by ``order`` into k consecutive blocks; the first n mod k blocks
    hold one extra row. The rank comes from the range-distributed ranking."""
    n = df.select(F.count(F.lit(1))).scalar()
    ranked = ranked_running_sum(df.withColumn("__one", F.lit(1)), order, [], "__one")
    q = F.floor(n / F.lit(k))
    rem = n - q * F.lit(k)
    r0 = F.col("rank") - 1
    big = rem * (q + 1)
    fold = F.when(r0 < big, F.floor(r0 / (q + 1))).otherwise(rem + F.floor((r0 - big) / q))
    return ranked.withColumn("fold", fold.cast("int")).drop("__one", "rank", "running")


def shot_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five contiguous cross-validation folds of labelled shots in shot_id order."""
    s = _shots(spark, data_dir).filter(labelled()).select("shot_id")
    return contiguous_folds(s, "shot_id", k).select("shot_id", "fold")


SHOT_FOLDS_SQL = """
WITH s AS (SELECT shot_id, row_number() OVER (ORDER BY shot_id) - 1 AS r, count(*) OVER () AS n
           FROM shots WHERE shot_made_flag IS NOT NULL),
p AS (SELECT shot_id, r, n // 5 AS q, n % 5 AS rem FROM s)
SELECT shot_id, CAST(CASE WHEN r < rem * (q + 1) THEN r // (q + 1) ELSE rem + (r - rem * (q + 1)) // q END AS INTEGER) AS fold
FROM p
"""


def sample_per_type(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 42) -> DataFrame:
    """Exactly min(n, size) hash-chosen shots of each combined shot type, without replacement."""
    s = _shots(spark, data_dir).select("shot_id", "combined_shot_type").withColumns(
        {"__u": uniform(seed, "shot_id"), "__one": F.lit(1)})
    ranked = ranked_running_sum(s, "__u", ["shot_id"], "__one", partition_by=["combined_shot_type"])
    return ranked.filter(F.col("rank") <= n).select("shot_id", "combined_shot_type")


SAMPLE_PER_TYPE_SQL = """
SELECT shot_id, combined_shot_type FROM shots
QUALIFY row_number() OVER (PARTITION BY combined_shot_type
        ORDER BY CAST(('0x' || substr(md5('42:' || CAST(shot_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0, shot_id) <= 100
"""


def poisson_draw(u: F.Column, lam: float) -> F.Column:
    """Inverse-CDF Poisson draw for a uniform ``u`` and a fixed mean (thresholds as literals)."""
    if lam <= 0:
        return F.lit(0)
    kmax = int(lam + 12 * math.sqrt(lam) + 20)
    pmf = math.exp(-lam)
    cdf = pmf
    expr = F.when(u < F.lit(cdf), F.lit(0))
    for k in range(1, kmax + 1):
        pmf *= lam / k
        cdf += pmf
        expr = expr.when(u < F.lit(cdf), F.lit(k))
    return expr.otherwise(F.lit(kmax))


def bootstrap_sample(spark: SparkSession, data_dir: str, fraction: float = 1.0, balance: bool = False,
                     seed: int = 42) -> DataFrame:
    """Poisson in-bag counts per labelled shot, optionally balancing the two outcomes."""
    s = _shots(spark, data_dir).filter(labelled()).select("shot_id", "shot_made_flag")
    u = uniform(seed, "shot_id")
    if not balance:
        return s.select("shot_id", poisson_draw(u, fraction).cast("int").alias("count"))
    sizes = {r["shot_made_flag"]: r["n"] for r in
             s.groupBy("shot_made_flag").agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())
    expr = None
    for cls, n_c in sizes.items():
        lam = fraction * total / (len(sizes) * n_c)
        draw = poisson_draw(u, lam)
        expr = F.when(F.col("shot_made_flag") == cls, draw) if expr is None else expr.when(
            F.col("shot_made_flag") == cls, draw)
    return s.select("shot_id", expr.cast("int").alias("count"))
