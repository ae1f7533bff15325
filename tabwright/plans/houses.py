"""House price preparation jobs: profiling, shape statistics, correlations, imputation,
ordinal recoding, target and frequency encodings, scaling, skew fixing, normal
probability points, crosstabs and random splits.

Training rows have a known ``sale_price``; scoring rows have it null. Statistics that
are learned are always fitted on training rows and reapplied unchanged to all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.columns import left_closed_bin, normal_quantile, uniform, ws_trim
from tabwright.operators.cleaning import fitted_stats, impute_with
from tabwright.operators.ordered import ranked_running_sum
from tabwright.operators.profiling import pairwise_correlation, shape_moments
from tabwright.operators.quantiles import exact_quantiles
from tabwright.operators.reshape import stack_wide, to_long
from tabwright.sources.tables import SCHEMAS, load

NUMERIC = ["lot_frontage", "lot_area", "overall_qual", "overall_cond", "year_built", "year_remod_add",
           "total_bsmt_sf", "gr_liv_area", "full_bath", "bedroom_abv_gr", "garage_cars", "garage_area",
           "mo_sold", "yr_sold"]
NUMERIC_WITH_PRICE = NUMERIC + ["sale_price"]
SIZE_COLUMNS = ["lot_frontage", "lot_area", "gr_liv_area", "total_bsmt_sf", "garage_area"]
CATEGORY_COLUMNS = ["ms_zoning", "neighborhood", "bldg_type", "sale_condition"]
QUALITY_COLUMNS = ["exter_qual", "bsmt_qual", "kitchen_qual", "pool_qc"]
# Quality scale words and their ordinal codes (absent or unknown is 0).
QUALITY_SCALE = {"Po": 1, "Fa": 2, "TA": 3, "Gd": 4, "Ex": 5}
# Sale-price bands: left-closed bins over 0, 100000, 200000, 300000, inf.
PRICE_BAND_SPLITS = [0.0, 100000.0, 200000.0, 300000.0, float("inf")]


def _houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "houses")


def is_training():
    return F.col("sale_price").isNotNull()


# ---------------------------------------------------------------- column profile

def column_profile_of(df: DataFrame) -> DataFrame:
    """Type, null count, exact distinct count, null share and level kind of every column."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        aggs += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__n_null"),
                 F.count_distinct(F.col(c)).alias(f"{c}__n_distinct")]
    wide = df.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    long = stack_wide(wide, cols, ["n_null", "n_distinct"]).withColumn(
        "data_type", F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(types[c]))])[F.col("column_name")])
    rows = wide.select("__rows").scalar()
    return long.select(
        "column_name", "data_type", F.col("n_null").cast("bigint").alias("n_null"),
        F.col("n_distinct").cast("bigint").alias("n_distinct"),
        F.when(rows > 0, F.col("n_null") / rows).alias("null_share"),
        F.when(F.col("n_distinct") < 10, "sparse").otherwise("dense").alias("kind"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every houses column."""
    return column_profile_of(_houses(spark, data_dir))


def _profile_sql() -> str:
    types = {"bigint": "bigint", "int": "int", "double": "double", "string": "string"}
    parts = []
    for spec in SCHEMAS["houses"].split(","):
        name, typ = spec.split()
        parts.append(
            f"SELECT '{name}' AS column_name, '{types[typ]}' AS data_type, "
            f"count(*) FILTER (WHERE {name} IS NULL) AS n_null, count(DISTINCT {name}) AS n_distinct, "
            f"CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE {name} IS NULL) / count(*) END AS null_share, "
            f"CASE WHEN count(DISTINCT {name}) < 10 THEN 'sparse' ELSE 'dense' END AS kind FROM houses")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()


# ---------------------------------------------------------------- shape statistics

def shape_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population and sample-adjusted skewness and excess kurtosis per numeric column."""
    return shape_moments(_houses(spark, data_dir), NUMERIC_WITH_PRICE)


def _shape_sql() -> str:
    parts = []
    for c in NUMERIC_WITH_PRICE:
        parts.append(f"""SELECT '{c}' AS column_name, n,
  CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS skew_pop,
  CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurt_pop,
  CASE WHEN m2 > 0 AND n > 2 THEN m3 / pow(m2, 1.5) * sqrt(n * (n - 1.0)) / (n - 2) END AS skew_adj,
  CASE WHEN m2 > 0 AND n > 3 THEN ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2.0) * (n - 3)) END AS kurt_adj
FROM (SELECT count(x) AS n, avg(pow(x - mu, 2)) AS m2, avg(pow(x - mu, 3)) AS m3, avg(pow(x - mu, 4)) AS m4
      FROM (SELECT CAST({c} AS DOUBLE) AS x, avg(CAST({c} AS DOUBLE)) OVER () AS mu FROM houses) WHERE x IS NOT NULL)""")
    return "\nUNION ALL\n".join(parts)


SHAPE_STATS_SQL = _shape_sql()


# ---------------------------------------------------------------- correlations

def correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of the numeric columns with pairwise deletion."""
    return pairwise_correlation(_houses(spark, data_dir), NUMERIC_WITH_PRICE)


def _corr_sql() -> str:
    names = sorted(NUMERIC_WITH_PRICE)
    parts = []
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            parts.append(f"""SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_samp(CAST({a} AS DOUBLE)) > 0 AND var_samp(CAST({b} AS DOUBLE)) > 0
       THEN covar_samp({a}, {b}) / sqrt(var_samp(CAST({a} AS DOUBLE)) * var_samp(CAST({b} AS DOUBLE))) END AS r
FROM houses WHERE {a} IS NOT NULL AND {b} IS NOT NULL""")
    return "\nUNION ALL\n".join(parts)


CORRELATIONS_SQL = _corr_sql()


# ---------------------------------------------------------------- imputation

def frontage_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing lot frontage with the neighbourhood median, else the overall median."""
    h = _houses(spark, data_dir).select("house_id", "neighborhood", "lot_frontage")
    known = h.filter(F.col("lot_frontage").isNotNull())
    by_hood = known.groupBy("neighborhood").agg(F.percentile("lot_frontage", 0.5).alias("__hood_median"))
    overall = F.lit(exact_quantiles(known, {"lot_frontage": [0.5]})["lot_frontage"][0]).cast("double")
    out = h.join(by_hood, "neighborhood", "left")
    return out.select(
        "house_id", "neighborhood",
        F.coalesce(F.col("lot_frontage"), F.col("__hood_median"), overall).alias("lot_frontage"),
        F.col("lot_frontage").isNull().alias("filled"))


FRONTAGE_IMPUTE_SQL = """
WITH k AS (SELECT neighborhood, lot_frontage FROM houses WHERE lot_frontage IS NOT NULL),
m AS (SELECT neighborhood, median(lot_frontage) AS hm FROM k GROUP BY neighborhood),
g AS (SELECT median(lot_frontage) AS gm FROM k)
SELECT house_id, h.neighborhood, coalesce(h.lot_frontage, m.hm, g.gm) AS lot_frontage,
       h.lot_frontage IS NULL AS filled
FROM houses h LEFT JOIN m ON h.neighborhood = m.neighborhood, g
"""


STAT_IMPUTE_SPEC = {
    "lot_frontage": "mean", "total_bsmt_sf": "mean", "garage_area": "mean",
    "garage_cars": "median", "ms_zoning": "mode", "kitchen_qual": "mode",
}


def stat_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls with mean, median or most frequent value fitted on training rows."""
    h = _houses(spark, data_dir)
    values = fitted_stats(h.filter(is_training()), STAT_IMPUTE_SPEC)
    out = impute_with(h, values)
    return out.select("house_id", *STAT_IMPUTE_SPEC)


STAT_IMPUTE_SQL = """
WITH t AS (SELECT * FROM houses WHERE sale_price IS NOT NULL),
s AS (SELECT avg(lot_frontage) AS lf, avg(total_bsmt_sf) AS tb, avg(garage_area) AS ga,
             median(garage_cars) AS gc FROM t),
z AS (SELECT ms_zoning AS v FROM t WHERE ms_zoning IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1),
k AS (SELECT kitchen_qual AS v FROM t WHERE kitchen_qual IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1)
SELECT house_id, coalesce(lot_frontage, s.lf) AS lot_frontage, coalesce(total_bsmt_sf, s.tb) AS total_bsmt_sf,
       coalesce(garage_area, s.ga) AS garage_area, coalesce(garage_cars, s.gc) AS garage_cars,
       coalesce(ms_zoning, (SELECT v FROM z)) AS ms_zoning, coalesce(kitchen_qual, (SELECT v FROM k)) AS kitchen_qual
FROM houses, s
"""


# ---------------------------------------------------------------- recoding and encodings

def quality_code(c: str):
    mapping = F.create_map(*[x for k, v in QUALITY_SCALE.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(mapping, ws_trim(c)), F.lit(0)).cast("int")


def quality_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scales Po..Ex to 1..5; null or anything else to 0."""
    h = _houses(spark, data_dir)
    return h.select("house_id", *[quality_code(c).alias(c) for c in QUALITY_COLUMNS])


def _quality_sql() -> str:
    def case(c):
        t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
        whens = " ".join(f"WHEN {t} = '{k}' THEN {v}" for k, v in QUALITY_SCALE.items())
        return f"CAST(CASE {whens} ELSE 0 END AS INTEGER) AS {c}"
    return "SELECT house_id, " + ", ".join(case(c) for c in QUALITY_COLUMNS) + " FROM houses"


QUALITY_RECODE_SQL = _quality_sql()


# Columns with a scale from 1 to 10, and the areas that features are multiplied with.
TEN_POINT_COLUMNS = ["overall_qual", "overall_cond"]
AREA_COLUMNS = ["lot_area", "total_bsmt_sf", "gr_liv_area", "garage_area"]


def ordinal_columns(df: DataFrame) -> list[str]:
    """String columns in whose values at least two words of the quality scale occur."""
    names = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    seen = df.agg(*[sum(F.coalesce(F.max(F.col(c).contains(word).cast("int")), F.lit(0)) for word in QUALITY_SCALE).alias(c)
                    for c in names]).first()
    return [c for c in names if seen[c] >= 2]


def ordinal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the quality columns found by their values, how far each is on the poor or the good
    side of the scale, and the products of all these with the house's areas."""
    h = _houses(spark, data_dir)
    found: dict[str, F.Column] = {}
    for c in ordinal_columns(h):
        code = F.when(F.col(c).isNull(), 0)
        for word, value in QUALITY_SCALE.items():
            code = code.when(F.col(c) == word, value)
        found |= {f"{c}_num": code, f"{c}_poor": (code < 3).cast("int"), f"{c}_good": (code > 3).cast("int")}
    for c in TEN_POINT_COLUMNS:
        above = F.col(c) - 5
        found |= {f"{c}_poor": F.when(above < 0, -above).when(above >= 0, 0), f"{c}_good": F.when(above > 0, above).when(above <= 0, 0)}
    features = F.array(*[F.struct(F.lit(name).alias("name"), x.cast("double").alias("x")) for name, x in found.items()])
    factors = F.array(F.struct(F.lit("").alias("of"), F.lit(1.0).alias("times")),
                      *[F.struct(F.lit(f"{a}_x_").alias("of"), F.col(a).cast("double").alias("times")) for a in AREA_COLUMNS])
    return (h.select("house_id", factors.alias("factors"), F.inline(features))
            .select("house_id", "name", "x", F.inline("factors"))
            .select("house_id", F.concat("of", "name").alias("feature"), (F.col("x") * F.col("times")).alias("value")))


def _ordinal_sql() -> str:
    strings = [spec.split()[0] for spec in SCHEMAS["houses"].split(",") if spec.split()[1] == "string"]
    parts = []
    for c in strings:
        words = " + ".join(f"max(CASE WHEN contains({c}, '{w}') THEN 1 ELSE 0 END)" for w in QUALITY_SCALE)
        code = f"CASE WHEN {c} IS NULL THEN 0 " + " ".join(f"WHEN {c} = '{w}' THEN {v}" for w, v in QUALITY_SCALE.items()) + " END"
        for name, value in (("num", "q"), ("poor", "CASE WHEN q < 3 THEN 1 WHEN q >= 3 THEN 0 END"),
                            ("good", "CASE WHEN q > 3 THEN 1 WHEN q <= 3 THEN 0 END")):
            parts.append(f"SELECT house_id, '{c}_{name}' AS f, {value} AS v FROM (SELECT house_id, {code} AS q FROM houses) "
                         f"WHERE (SELECT {words} FROM houses) >= 2")
    for c in TEN_POINT_COLUMNS:
        parts += [f"SELECT house_id, '{c}_poor', CASE WHEN {c} IS NOT NULL THEN greatest(5 - {c}, 0) END FROM houses",
                  f"SELECT house_id, '{c}_good', CASE WHEN {c} IS NOT NULL THEN greatest({c} - 5, 0) END FROM houses"]
    products = "".join(f"\nUNION ALL SELECT b.house_id, '{a}_x_' || f, CAST(v AS DOUBLE) * {a} FROM b JOIN houses h ON b.house_id = h.house_id"
                       for a in AREA_COLUMNS)
    return ("WITH b AS (" + "\nUNION ALL ".join(parts) + ")\nSELECT house_id, f AS feature, CAST(v AS DOUBLE) AS value FROM b" + products)


ORDINAL_FEATURES_SQL = _ordinal_sql()


def target_median_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhood to the median training price; unseen scoring neighbourhoods take the
    median code of the other scoring rows."""
    h = _houses(spark, data_dir).select("house_id", "neighborhood", "sale_price")
    codes = (h.filter(is_training()).groupBy("neighborhood")
             .agg(F.percentile("sale_price", 0.5).alias("code")))
    coded = h.join(codes, "neighborhood", "left")
    fallback = (coded.filter(~is_training() & F.col("code").isNotNull())
                .select(F.percentile("code", 0.5)).scalar())
    return coded.select("house_id", "neighborhood", F.coalesce(F.col("code"), fallback).alias("code"))


TARGET_MEDIAN_ENCODE_SQL = """
WITH c AS (SELECT neighborhood, median(sale_price) AS code FROM houses WHERE sale_price IS NOT NULL GROUP BY 1),
j AS (SELECT h.house_id, h.neighborhood, h.sale_price, c.code FROM houses h LEFT JOIN c ON h.neighborhood = c.neighborhood),
f AS (SELECT median(code) AS fb FROM j WHERE sale_price IS NULL AND code IS NOT NULL)
SELECT house_id, neighborhood, coalesce(code, f.fb) AS code FROM j, f
"""


def frequency_levels(train_long: DataFrame) -> DataFrame:
    """Level index per (column_name, level): 0 for the most frequent training level, then by
    count descending, ties by level in binary order; with the column's level count.

    The vocabulary table has one row per distinct level, so its window is partitioned
    by column and stays small.
    """
    counts = train_long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy("column_name").orderBy(F.col("__n").desc(), F.col("level"))
    return counts.select(
        "column_name", "level",
        (F.row_number().over(w) - 1).cast("int").alias("level_index"),
        F.count(F.lit(1)).over(Window.partitionBy("column_name")).cast("int").alias("n_levels"))


def category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency index of each category value with one training vocabulary."""
    h = _houses(spark, data_dir)
    long = h.select("house_id", "sale_price", *CATEGORY_COLUMNS).unpivot(
        ["house_id", "sale_price"], CATEGORY_COLUMNS, "column_name", "level")
    vocab = frequency_levels(long.filter(is_training() & F.col("level").isNotNull()))
    sizes = vocab.select("column_name", "n_levels").distinct()
    out = (long.join(vocab.select("column_name", "level", "level_index"), ["column_name", "level"], "left")
           .join(sizes, "column_name", "left"))
    return out.select("house_id", "column_name", "level", "level_index", "n_levels")


def _category_sql() -> str:
    longs = "\nUNION ALL\n".join(
        f"SELECT house_id, sale_price, '{c}' AS column_name, {c} AS level FROM houses" for c in CATEGORY_COLUMNS)
    return f"""
WITH l AS ({longs}),
c AS (SELECT column_name, level, count(*) AS n FROM l WHERE sale_price IS NOT NULL AND level IS NOT NULL GROUP BY 1, 2),
v AS (SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, level) - 1 AS INTEGER) AS level_index,
             CAST(count(*) OVER (PARTITION BY column_name) AS INTEGER) AS n_levels FROM c),
s AS (SELECT DISTINCT column_name, n_levels FROM v)
SELECT l.house_id, l.column_name, l.level, v.level_index, s.n_levels
FROM l LEFT JOIN v ON l.column_name = v.column_name AND l.level = v.level
LEFT JOIN s ON l.column_name = s.column_name
"""


CATEGORY_ENCODING_SQL = _category_sql()


# ---------------------------------------------------------------- scaling

def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score, min-max, robust, decimal and 95th-percentile scaling of size columns,
    fitted on training rows and applied to every row."""
    h = _houses(spark, data_dir)
    long = to_long(h.select("house_id", "sale_price", *SIZE_COLUMNS), ["house_id", "sale_price"], SIZE_COLUMNS)
    stats = (long.filter(is_training()).groupBy("column_name").agg(
        F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("mn"), F.max("x").alias("mx"), F.max(F.abs("x")).alias("maxabs")))
    quantiles = exact_quantiles(h.filter(is_training()), {c: [0.25, 0.5, 0.75, 0.95] for c in SIZE_COLUMNS})
    stats = stats.join(spark.createDataFrame([(c, *q) for c, q in quantiles.items()], "column_name string, q1 double, med double, q3 double, p95 double"), "column_name")
    # one row per scaled column: a bounded table
    j = long.join(F.broadcast(stats), "column_name", "left")
    x = F.col("x")

    def div(num, den):
        return F.when(den != 0, num / den)

    scale = F.when(F.col("maxabs") > 0, F.pow(F.lit(10.0), F.ceil(F.log10(F.col("maxabs")))))
    qden = F.when(F.col("p95") != 0, F.col("p95")).otherwise(F.col("mx"))
    return j.select(
        "house_id", "column_name", "x",
        div(x - F.col("mean"), F.col("std")).alias("z"),
        div(x - F.col("mn"), F.col("mx") - F.col("mn")).alias("minmax"),
        div(x - F.col("med"), F.col("q3") - F.col("q1")).alias("robust"),
        div(x, scale).alias("decimal"),
        div(x, qden).alias("quantile"))


def _scaling_sql() -> str:
    longs = "\nUNION ALL\n".join(
        f"SELECT house_id, sale_price, '{c}' AS column_name, CAST({c} AS DOUBLE) AS x FROM houses WHERE {c} IS NOT NULL"
        for c in SIZE_COLUMNS)
    return f"""
WITH l AS ({longs}),
s AS (SELECT column_name, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS mn, max(x) AS mx,
             quantile_cont(x, 0.25) AS q1, median(x) AS med, quantile_cont(x, 0.75) AS q3,
             quantile_cont(x, 0.95) AS p95, max(abs(x)) AS maxabs
      FROM l WHERE sale_price IS NOT NULL GROUP BY 1)
SELECT house_id, l.column_name, x,
       CASE WHEN std <> 0 THEN (x - mean) / std END AS z,
       CASE WHEN mx - mn <> 0 THEN (x - mn) / (mx - mn) END AS minmax,
       CASE WHEN q3 - q1 <> 0 THEN (x - med) / (q3 - q1) END AS robust,
       CASE WHEN maxabs > 0 THEN x / pow(10, ceil(log10(maxabs))) END AS decimal,
       CASE WHEN p95 <> 0 THEN x / p95 WHEN mx <> 0 THEN x / mx END AS quantile
FROM l LEFT JOIN s ON l.column_name = s.column_name
"""


FEATURE_SCALING_SQL = _scaling_sql()


def log_skewed(spark: SparkSession, data_dir: str, threshold: float = 0.75) -> DataFrame:
    """ln(1 + x) of the columns whose population skewness exceeds the threshold."""
    h = _houses(spark, data_dir)
    skews = {r["column_name"]: r["skew_pop"] for r in shape_moments(h, NUMERIC).collect()}
    chosen = [c for c in NUMERIC if skews.get(c) is not None and skews[c] > threshold]
    if not chosen:
        return h.sparkSession.createDataFrame([], "house_id bigint, column_name string, skew double, value double")
    long = to_long(h, ["house_id"], chosen)
    skew_map = F.create_map(*[x for c in chosen for x in (F.lit(c), F.lit(float(skews[c])))])
    return long.select("house_id", "column_name", skew_map[F.col("column_name")].alias("skew"),
                       F.when(F.col("x") > -1, F.log1p("x")).alias("value"))


def _log_skewed_sql() -> str:
    parts = []
    for c in NUMERIC:
        parts.append(f"""SELECT house_id, '{c}' AS column_name, sk AS skew,
  CASE WHEN CAST({c} AS DOUBLE) > -1 THEN ln(1 + CAST({c} AS DOUBLE)) END AS value
FROM houses, (SELECT CASE WHEN m2 > 0 THEN m3 / pow(m2, 1.5) END AS sk
              FROM (SELECT avg(pow(x - mu, 2)) AS m2, avg(pow(x - mu, 3)) AS m3
                    FROM (SELECT CAST({c} AS DOUBLE) AS x, avg(CAST({c} AS DOUBLE)) OVER () AS mu FROM houses)
                    WHERE x IS NOT NULL))
WHERE {c} IS NOT NULL AND sk > 0.75""")
    return "\nUNION ALL\n".join(parts)


LOG_SKEWED_SQL = _log_skewed_sql()


# ---------------------------------------------------------------- normal probability points

def price_qq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-statistic medians against standard normal quantiles for training prices."""
    t = _houses(spark, data_dir).filter(is_training()).select("house_id", "sale_price")
    n = t.select(F.count(F.lit(1))).scalar()
    ranked = ranked_running_sum(t.withColumn("__one", F.lit(1)), "sale_price", ["house_id"], "__one")
    i = F.col("rank").cast("double")
    nd = n.cast("double")
    m_n = F.pow(F.lit(0.5), F.lit(1.0) / nd)
    m = (F.when(i == nd, m_n).when(i == 1, 1 - m_n)
         .otherwise((i - 0.3175) / (nd + 0.365)))
    return ranked.select(
        "house_id", F.col("rank").cast("bigint").alias("i"), "sale_price",
        F.when(F.col("sale_price") > 0, F.log("sale_price")).alias("log_price"),
        normal_quantile(m).alias("theoretical"))


# ---------------------------------------------------------------- crosstab and split

def price_band_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training houses per neighbourhood and price band, zero cells included."""
    t = _houses(spark, data_dir).filter(is_training()).select(
        "neighborhood", left_closed_bin("sale_price", PRICE_BAND_SPLITS).alias("band"))
    counts = t.filter(F.col("band").isNotNull()).groupBy("neighborhood", "band").agg(
        F.count(F.lit(1)).alias("n"))
    # every neighbourhood gets the four bands (a fixed four-element explode, not a join)
    cells = t.select("neighborhood").distinct().withColumn(
        "band", F.explode(F.array(*[F.lit(b) for b in range(len(PRICE_BAND_SPLITS) - 1)])))
    return cells.join(counts, ["neighborhood", "band"], "left").select(
        "neighborhood", F.col("band").cast("int").alias("band"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


PRICE_BAND_CROSSTAB_SQL = """
WITH t AS (SELECT neighborhood,
                  CASE WHEN sale_price < 0 THEN NULL WHEN sale_price < 100000 THEN 0 WHEN sale_price < 200000 THEN 1
                       WHEN sale_price < 300000 THEN 2 ELSE 3 END AS band
           FROM houses WHERE sale_price IS NOT NULL),
h AS (SELECT DISTINCT neighborhood FROM t),
b AS (SELECT unnest([0, 1, 2, 3]) AS band)
SELECT h.neighborhood, CAST(b.band AS INTEGER) AS band,
       (SELECT count(*) FROM t WHERE t.neighborhood = h.neighborhood AND t.band = b.band) AS n
FROM h, b
"""


def assign_parts(df: DataFrame, key: str, weights: Sequence[float], names: Sequence[str],
                 seed: int = 42) -> DataFrame:
    """Assign each row a part from a key-hashed uniform and normalised weights."""
    total = float(sum(weights))
    u = uniform(seed, key)
    expr = None
    acc = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        expr = F.when(u < acc, name) if expr is None else expr.when(u < acc, name)
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(names[-1])
    return df.withColumn("part", expr)


def random_split(spark: SparkSession, data_dir: str, weights: Sequence[float] = (0.6, 0.2, 0.2),
                 seed: int = 42) -> DataFrame:
    """Reproducible train/validation/test parts from a hash of seed and house id."""
    h = _houses(spark, data_dir).select("house_id")
    return assign_parts(h, "house_id", weights, ["train", "validation", "test"], seed)


RANDOM_SPLIT_SQL = """
WITH u AS (SELECT house_id,
                  CAST(('0x' || substr(md5('42:' || CAST(house_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS u
           FROM houses)
SELECT house_id, CASE WHEN u < 0.6 THEN 'train' WHEN u < 0.8 THEN 'validation' ELSE 'test' END AS part FROM u
"""
