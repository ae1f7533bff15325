"""Stored-embedding jobs: the odd member of each label group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.columns import array_dot, array_norm
from tabwright.sources.tables import load


def usable_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a non-empty, non-zero embedding, as doubles."""
    e = load(spark, data_dir, "embeddings").select(
        "vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    return e.filter(F.col("v").isNotNull() & (F.size("v") > 0) & F.exists("v", lambda x: x != 0))


def odd_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, the member whose unit vector is least similar to the group's mean unit vector."""
    e = usable_embeddings(spark, data_dir).filter(F.col("label").isNotNull())
    unit = e.withColumn("u", F.transform("v", lambda x: x / array_norm(F.col("v"))))
    # element-wise mean per label: partial sums per (label, slot), then one array per label
    slots = unit.select("label", F.posexplode("u").alias("i", "x")).groupBy("label", "i").agg(F.avg("x").alias("m"))
    centres = slots.groupBy("label").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "m"))), lambda s: s["m"]).alias("c"),
    )
    sizes = unit.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    j = unit.join(centres, "label")
    cn = array_norm(F.col("c"))
    sim = F.when(cn > 0, array_dot(F.col("u"), F.col("c")) / cn)
    scored = j.select("label", "vec_id", sim.alias("similarity"))
    pick = scored.groupBy("label").agg(
        F.min_by(F.struct("vec_id", "similarity"), F.struct("similarity", "vec_id")).alias("p"))
    return pick.join(sizes, "label").select("label", F.col("p.vec_id").alias("vec_id"),
                                            F.col("p.similarity").alias("similarity"),
                                            F.col("group_size").cast("bigint"))


ODD_ONE_OUT_SQL = """
WITH e AS (SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
           WHERE embedding IS NOT NULL AND len(embedding) > 0 AND label IS NOT NULL
             AND list_bool_or(list_transform(embedding, lambda x: x <> 0))),
u AS (SELECT vec_id, label, list_transform(v, lambda x: x / sqrt(list_sum(list_transform(v, lambda y: y * y)))) AS u FROM e),
s AS (SELECT label, i, avg(x) AS m FROM (SELECT label, unnest(u) AS x, generate_subscripts(u, 1) AS i FROM u) GROUP BY 1, 2),
c AS (SELECT label, list(m ORDER BY i) AS c FROM s GROUP BY 1),
k AS (SELECT u.label, vec_id,
             CASE WHEN sqrt(list_sum(list_transform(c, lambda y: y * y))) > 0
                  THEN list_sum(list_transform(list_zip(u, c), lambda z: z[1] * z[2])) / sqrt(list_sum(list_transform(c, lambda y: y * y))) END AS similarity
      FROM u JOIN c ON u.label = c.label)
SELECT label, arg_min(vec_id, (similarity, vec_id)) AS vec_id, min(similarity) AS similarity, count(*) AS group_size
FROM k GROUP BY label
"""
