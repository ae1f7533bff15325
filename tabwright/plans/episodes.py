"""Agent log jobs: discounted returns, temporal-difference targets and the running reward.

Steps are ``episode_steps`` rows with repeats collapsed, one per (episode_id, step),
ordered by step within an episode. Recurrences are written as window sums with
exponential weights; long sequences are cut into chunks so that no weight
overflows or underflows, and the chunk carries are stitched together.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.operators.ordered import ranked_running_sum
from tabwright.sources.tables import load


def _steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "episode_steps").dropDuplicates(["episode_id", "step"])


def chunk_length(decay: float) -> int:
    """Largest run of positions whose weights ``decay^-k`` stay within double range."""
    if decay <= 0 or decay >= 1:
        return 1 << 30
    return max(1, int(250 / abs(math.log10(decay))))


def discounted_returns_of(steps: DataFrame, gamma: float) -> DataFrame:
    """G[t] = r[t] + gamma G[t+1] per episode, then z-scored with the population std."""
    w_pos = Window.partitionBy("episode_id").orderBy("step")
    s = steps.select("episode_id", "step", "reward").withColumn("pos", F.row_number().over(w_pos) - 1)
    if gamma == 0:
        g = s.withColumn("g", F.col("reward"))
    else:
        c = chunk_length(gamma)
        lg = math.log(gamma) if gamma > 0 else 0.0
        s = s.withColumns({"chunk": F.floor(F.col("pos") / c), "rel": F.col("pos") % c})
        # from the last step backwards, so that each row adds to the sum before it
        w_after = (Window.partitionBy("episode_id", "chunk").orderBy(F.desc("pos"))
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        # H[t]: discounted sum up to the end of t's chunk, weights relative to the chunk start
        h = s.withColumn("h", F.sum(F.col("reward") * F.exp(F.col("rel") * lg)).over(w_after)
                         * F.exp(-F.col("rel") * lg))
        chunks = (h.groupBy("episode_id", "chunk")
                  .agg(F.min_by("h", "pos").alias("h0"), F.count(F.lit(1)).alias("len")))
        # G at each chunk start: sum over later chunks with exact exponential weights;
        # an episode has few chunks, so the frame holds few rows
        w_chunks = (Window.partitionBy("episode_id").orderBy("chunk")
                    .rowsBetween(Window.currentRow, Window.unboundedFollowing))
        later = chunks.withColumn("after", F.collect_list(F.struct("chunk", "h0")).over(w_chunks))
        start_g = later.select(
            "episode_id", "chunk", "len",
            F.aggregate(F.col("after"), F.lit(0.0),
                        lambda acc, x: acc + x["h0"] * F.exp((x["chunk"] - F.col("chunk")) * c * lg)
                        ).alias("g0"))
        nxt = Window.partitionBy("episode_id").orderBy("chunk")
        carries = start_g.withColumn("g_next", F.coalesce(F.lead("g0").over(nxt), F.lit(0.0)))
        g = h.join(carries.select("episode_id", "chunk", "len", "g_next"), ["episode_id", "chunk"]).withColumn(
            "g", F.col("h") + F.exp((F.col("len") - F.col("rel")) * lg) * F.col("g_next"))
    w_ep = Window.partitionBy("episode_id")
    std = F.stddev_pop("g").over(w_ep)
    return g.select("episode_id", "step", "g",
                    F.when(std > 0, (F.col("g") - F.avg("g").over(w_ep)) / std).alias("z"))


def discounted_returns(spark: SparkSession, data_dir: str, gamma: float = 0.95) -> DataFrame:
    """Standardised discounted return of every logged step."""
    return discounted_returns_of(_steps(spark, data_dir), gamma)


DISCOUNTED_RETURNS_SQL = """
WITH s AS (SELECT DISTINCT episode_id, step, reward FROM episode_steps),
p AS (SELECT *, row_number() OVER (PARTITION BY episode_id ORDER BY step) - 1 AS pos FROM s),
g AS (SELECT episode_id, step,
             sum(reward * pow(0.95, pos)) OVER (PARTITION BY episode_id ORDER BY pos
                 ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) / pow(0.95, pos) AS g FROM p)
SELECT episode_id, step, g,
       CASE WHEN stddev_pop(g) OVER (PARTITION BY episode_id) > 0
            THEN (g - avg(g) OVER (PARTITION BY episode_id)) / stddev_pop(g) OVER (PARTITION BY episode_id) END AS z
FROM g
"""


def td_targets(spark: SparkSession, data_dir: str, gamma: float = 0.9, n: int = 1) -> DataFrame:
    """n-step TD target and error; rewards past the episode end drop, and the value past it is 0."""
    s = _steps(spark, data_dir).select("episode_id", "step", "reward", "value")
    w = Window.partitionBy("episode_id").orderBy("step")
    target = F.lit(0.0)
    for i in range(n):
        r = F.col("reward") if i == 0 else F.lead("reward", i).over(w)
        target = target + F.lit(gamma ** i) * F.coalesce(r, F.lit(0.0))
    past_end = F.lead("step", n).over(w).isNull()
    boot = F.when(past_end, F.lit(0.0)).otherwise(F.lead("value", n).over(w))
    target = target + F.lit(gamma ** n) * boot
    out = s.withColumn("target", target)
    return out.select("episode_id", "step", "target", (F.col("target") - F.col("value")).alias("td_error"))


TD_TARGETS_SQL = """
WITH s AS (SELECT DISTINCT ON (episode_id, step) episode_id, step, reward, value FROM episode_steps),
t AS (SELECT episode_id, step, value,
             reward + 0.9 * CASE WHEN lead(step) OVER w IS NULL THEN 0.0 ELSE lead(value) OVER w END AS target
      FROM s WINDOW w AS (PARTITION BY episode_id ORDER BY step))
SELECT episode_id, step, target, target - value AS td_error FROM t
"""


def running_reward(spark: SparkSession, data_dir: str, decay: float = 0.95) -> DataFrame:
    """Episode totals and their exponential running average in episode_id order.

    Episodes are ranked with the range-distributed ranking and cut into blocks of consecutive
    ranks, averaged within each block by a window. A block is so long that the average at its end no
    longer depends on earlier blocks, so each block only takes over the end of the one before it.
    ``decay`` lies between 0 and 1; at 1 the first total stays.
    """
    totals = (_steps(spark, data_dir).groupBy("episode_id")
              .agg(F.count(F.lit(1)).alias("steps"), F.sum("reward").alias("total")))
    if decay >= 1:
        return totals.select("episode_id", "steps", "total", totals.select(F.min_by("total", "episode_id")).scalar().alias("running"))
    ranked = ranked_running_sum(totals.withColumn("__one", F.lit(1)), "episode_id", [], "__one")
    if decay <= 0:
        return ranked.select("episode_id", "steps", "total", F.col("total").alias("running"))
    b = chunk_length(decay)
    lg = math.log(decay)
    a = F.when(F.col("rank") == 1, F.col("total")).otherwise((1 - decay) * F.col("total"))
    staged = ranked.withColumns({"__block": F.floor((F.col("rank") - 1) / b), "__rel": (F.col("rank") - 1) % b, "__a": a})
    w = Window.partitionBy("__block").orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = staged.withColumn("__local", F.sum(F.col("__a") * F.exp(-F.col("__rel") * lg)).over(w) * F.exp(F.col("__rel") * lg))
    ends = staged.groupBy((F.col("__block") + 1).alias("__block")).agg(F.max_by("__local", "rank").alias("__carry"))
    out = staged.join(ends, "__block", "left")
    running = F.col("__local") + F.pow(F.lit(decay), F.col("__rel") + 1) * F.coalesce(F.col("__carry"), F.lit(0.0))
    return out.select("episode_id", F.col("steps").cast("bigint"), "total", running.alias("running"))


RUNNING_REWARD_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT ON (episode_id, step) episode_id, step, reward FROM episode_steps),
t AS (SELECT episode_id, count(*) AS steps, sum(reward) AS total,
             row_number() OVER (ORDER BY episode_id) AS rn FROM s GROUP BY episode_id),
r AS (SELECT episode_id, steps, total, rn, total AS running FROM t WHERE rn = 1
      UNION ALL
      SELECT t.episode_id, t.steps, t.total, t.rn, 0.95 * r.running + 0.05 * t.total
      FROM t JOIN r ON t.rn = r.rn + 1)
SELECT episode_id, steps, total, running FROM r
"""
