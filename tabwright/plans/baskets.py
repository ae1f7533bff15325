"""Shopping-basket jobs: clean item sets, item counts, frequent item sets and
single-consequent association rules.

Support thresholds are strict (a set must be in more than ``min_support`` of the
baskets), and so is the confidence threshold. MLlib's FP-growth mines the sets in
parallel (PFP: conditional transactions are shuffled by item), and the strict
bounds are applied to its output.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.sources.tables import load


def basket_items_of(raw: DataFrame) -> DataFrame:
    """Split, trim and de-duplicate items; drop baskets with no item."""
    pieces = F.transform(F.split(F.col("items"), ","), lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    items = F.array_sort(F.array_distinct(F.filter(pieces, lambda p: p != "")))
    out = raw.dropDuplicates(["basket_id"]).filter(F.col("items").isNotNull()).select("basket_id", items.alias("items"))
    return out.filter(F.size("items") > 0).withColumn("n_items", F.size("items").cast("int"))


def basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean, sorted item set per basket."""
    return basket_items_of(load(spark, data_dir, "baskets"))


BASKET_ITEMS_SQL = """
WITH b AS (SELECT DISTINCT basket_id, items FROM baskets WHERE items IS NOT NULL),
s AS (SELECT basket_id, list_sort(list_distinct(list_filter(
         list_transform(string_split(items, ','), lambda p: regexp_replace(p, '^\\s+|\\s+$', '', 'g')),
         lambda p: p <> ''))) AS items FROM b)
SELECT basket_id, items, CAST(len(items) AS INTEGER) AS n_items FROM s WHERE len(items) > 0
"""


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets containing each item and their share of all baskets."""
    b = basket_items(spark, data_dir)
    n = b.select(F.count(F.lit(1))).scalar()
    return (b.select(F.explode("items").alias("item")).groupBy("item")
            .agg(F.count(F.lit(1)).alias("n_baskets"))
            .select("item", "n_baskets", (F.col("n_baskets") / n).alias("share")))


ITEM_COUNTS_SQL = f"""
WITH b AS ({BASKET_ITEMS_SQL})
SELECT item, count(*) AS n_baskets, count(*) / (SELECT count(*) FROM b) AS share
FROM (SELECT unnest(items) AS item FROM b) GROUP BY item
"""


def _model(baskets: DataFrame, min_support: float, min_confidence: float):
    return FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(
        baskets.select("items"))


def frequent_itemsets_of(baskets: DataFrame, min_support: float = 0.2) -> DataFrame:
    """Item sets contained in more than ``min_support`` of the given item-set rows."""
    n = baskets.count()
    sets = _model(baskets, min_support, 1.0).freqItemsets
    return (sets.filter(F.col("freq") > min_support * n)
            .select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("n"),
                    (F.col("freq") / F.lit(n)).alias("support")))


def association_rules_of(baskets: DataFrame, min_support: float = 0.2, min_confidence: float = 0.5) -> DataFrame:
    """Single-consequent rules of strictly frequent sets with confidence strictly above the bound."""
    rules = _model(baskets, min_support, min_confidence).associationRules
    # a rule's support is the support of its whole set
    return (rules.filter((F.col("support") > min_support) & (F.col("confidence") > min_confidence))
            .select(F.array_sort("antecedent").alias("antecedent"),
                    F.col("consequent")[0].alias("consequent"), "support", "confidence", "lift"))


def frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = 0.2) -> DataFrame:
    """Frequent item sets of the clean baskets."""
    return frequent_itemsets_of(basket_items(spark, data_dir), min_support)


def association_rules(spark: SparkSession, data_dir: str, min_support: float = 0.2,
                      min_confidence: float = 0.5) -> DataFrame:
    """Association rules of the clean baskets."""
    return association_rules_of(basket_items(spark, data_dir), min_support, min_confidence)


def recommended_items(baskets: DataFrame, rules: DataFrame, top: int = 3) -> DataFrame:
    """Up to ``top`` further items per basket from the rules whose antecedent the basket holds.

    A rule meets a basket only at the first item of its antecedent, so no pair is tried twice. An item that
    several rules offer takes the highest confidence, then the largest support.
    """
    held = baskets.select("basket_id", "items", F.explode("items").alias("first"))
    fits = (F.size(F.array_except("antecedent", "items")) == 0) & ~F.array_contains("items", F.col("consequent"))
    offers = (
        held.join(rules.withColumn("first", F.get("antecedent", F.lit(0))), "first").filter(fits)
        .groupBy("basket_id", F.col("consequent").alias("item"))
        .agg(F.max(F.struct("confidence", "support")).alias("best")))
    order = Window.partitionBy("basket_id").orderBy(F.desc("best"), "item")
    return (offers.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("basket_id", "rank", "item", "best.confidence", "best.support"))


def recommendations(spark: SparkSession, data_dir: str, min_support: float = 0.01,
                    min_confidence: float = 0.1) -> DataFrame:
    """Three further goods for each basket from rules mined on all baskets."""
    b = basket_items(spark, data_dir)
    return recommended_items(b, association_rules_of(b, min_support, min_confidence))
