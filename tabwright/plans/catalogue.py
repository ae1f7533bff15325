"""The movie catalogue beside what users and crawled pages say: similar movies, and scores from both sides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.operators.models import reliable
from tabwright.plans.pages import FILM_RECORDS_SQL, film_records
from tabwright.plans.ratings import VALID_RATINGS_SQL, current_ratings, valid_ratings
from tabwright.session import scratch_path
from tabwright.sources.tables import load


def movie_similarities(ratings: DataFrame) -> DataFrame:
    """``a`` < ``b``, ``similarity`` and ``n_common`` of all pairs of movies that a user rated both.

    A user's pairs are made from one array, at most as long as the catalogue, and summed before they are shuffled.
    """
    mean = F.avg("rating").over(Window.partitionBy("user_id"))
    apart = reliable(ratings.select("user_id", "movie_id", (F.col("rating") - mean).alias("apart")))
    norms = apart.groupBy("movie_id").agg(F.sqrt(F.sum(F.col("apart") * F.col("apart"))).alias("norm")).filter("norm > 0")
    rated = apart.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("movie_id", "apart"))).alias("of"))
    pairs = rated.select(F.posexplode("of").alias("i", "one"), "of").select(
        "one", F.explode(F.slice("of", F.col("i") + 2, F.size("of"))).alias("other"))
    summed = pairs.groupBy(F.col("one.movie_id").alias("a"), F.col("other.movie_id").alias("b")).agg(
        F.sum(F.col("one.apart") * F.col("other.apart")).alias("product"), F.count("*").alias("n_common"))
    norm = lambda side: norms.select(F.col("movie_id").alias(side), F.col("norm").alias(f"norm_{side}"))
    return summed.join(norm("a"), "a").join(norm("b"), "b").select(
        "a", "b", (F.col("product") / (F.col("norm_a") * F.col("norm_b"))).alias("similarity"), "n_common")


def movie_neighbours(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The movies most similar to each movie by how the same users rated both, as deviations from their own means."""
    pairs = reliable(movie_similarities(current_ratings(valid_ratings(spark, data_dir))).filter("similarity > 1e-9"))
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("m"), "similarity", "n_common")
    both = both.select(F.col("m.a").alias("movie_id"), F.col("m.b").alias("neighbour_id"), "similarity", "n_common")
    order = Window.partitionBy("movie_id").orderBy(F.round("similarity", 9).desc(), "neighbour_id")  # nearly equal ones are ties
    best = both.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    titles = load(spark, data_dir, "movies").select(F.col("movie_id").alias("neighbour_id"), F.regexp_replace("title", r"^\s+|\s+$", "").alias("title"))
    return best.join(titles, "neighbour_id").select("movie_id", "rank", "neighbour_id", "title", "similarity", "n_common")


MOVIE_NEIGHBOURS_SQL = f"""
WITH c AS (SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating FROM ({VALID_RATINGS_SQL}) GROUP BY 1, 2),
d AS (SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS apart FROM c),
n AS (SELECT movie_id, sqrt(sum(apart * apart)) AS norm FROM d GROUP BY 1),
p AS (SELECT x.movie_id, y.movie_id AS neighbour_id, sum(x.apart * y.apart) AS product, count(*) AS n_common
      FROM d x JOIN d y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id GROUP BY 1, 2),
s AS (SELECT p.movie_id, neighbour_id, product / (n.norm * m.norm) AS similarity, n_common
      FROM p JOIN n ON p.movie_id = n.movie_id JOIN n m ON neighbour_id = m.movie_id WHERE n.norm > 0 AND m.norm > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, neighbour_id) AS rank FROM s WHERE similarity > 1e-9)
SELECT r.movie_id, CAST(rank AS INT) AS rank, neighbour_id, regexp_replace(title, '^\\s+|\\s+$', '', 'g') AS title, similarity, n_common
FROM r JOIN movies ON neighbour_id = movies.movie_id WHERE rank <= 10
"""


# ---------------------------------------------------------------- crawled scores

TITLE = r"(?s)^\s*(.*?)\s*\((\d{4})\)\s*$"


def film_name(title: Column) -> Column:
    """A title for comparison: lower case, single spaces, without its article in front or behind."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(title), r"\s+", " "), "^ | $", "")
    return F.regexp_replace(plain, "^the |, the$", "")


def film_catalogue_scores(spark: SparkSession, data_dir: str, unmatched_path: str | None = None) -> DataFrame:
    """Each catalogue movie with the mean score of its crawled listings and its users' mean rating.

    Listings match by year and name. Those that match no movie are written to ``unmatched_path`` (a new folder beside the checkpoints by default).
    """
    movies = load(spark, data_dir, "movies").select("movie_id", "title")
    named = movies.select("movie_id", film_name(F.regexp_extract("title", TITLE, 1)).alias("name"), F.regexp_extract("title", TITLE, 2).try_cast("int").alias("year"))
    named = named.filter("year IS NOT NULL")
    listings = reliable(film_records(spark, data_dir).withColumn("name", film_name(F.col("title"))))
    listings.join(named, ["name", "year"], "left_anti").drop("name").write.parquet(unmatched_path or scratch_path(spark, "unmatched-listings"))
    crawled = listings.join(named, ["name", "year"]).groupBy("movie_id").agg(
        F.count("*").alias("n_listings"), F.avg(F.col("score").cast("double")).alias("crawled_score"))
    rated = current_ratings(valid_ratings(spark, data_dir)).groupBy("movie_id").agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    return movies.join(crawled, "movie_id", "left").join(rated, "movie_id", "left").fillna(0, ["n_listings", "n_ratings"]).select(
        "movie_id", "title", "n_listings", "crawled_score", "n_ratings", "mean_rating")


def _name_sql(title: str) -> str:
    return f"regexp_replace(regexp_replace(regexp_replace(lower({title}), '\\s+', ' ', 'g'), '^ | $', '', 'g'), '^the |, the$', '', 'g')"


FILM_CATALOGUE_SCORES_SQL = f"""
WITH m AS (SELECT movie_id, title, regexp_extract(title, '{TITLE}', 1) AS name, TRY_CAST(regexp_extract(title, '{TITLE}', 2) AS INT) AS year FROM movies),
l AS (SELECT {_name_sql('title')} AS name, year, score FROM ({FILM_RECORDS_SQL})),
f AS (SELECT movie_id, count(*) AS n_listings, avg(CAST(score AS DOUBLE)) AS crawled_score
      FROM m JOIN l ON {_name_sql('m.name')} = l.name AND m.year = l.year GROUP BY 1),
c AS (SELECT user_id, movie_id, arg_max(rating, (ts, rating)) AS rating FROM ({VALID_RATINGS_SQL}) GROUP BY 1, 2),
r AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM c GROUP BY 1)
SELECT movie_id, title, coalesce(n_listings, 0) AS n_listings, crawled_score, coalesce(n_ratings, 0) AS n_ratings, mean_rating
FROM m LEFT JOIN f USING (movie_id) LEFT JOIN r USING (movie_id)
"""
