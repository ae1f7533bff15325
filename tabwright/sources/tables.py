"""Table loading with explicit schemas.

Every table is one Parquet file (or folder) named ``<table>.parquet`` under a data
folder. Reading with a declared schema avoids a footer scan per file at scale and
fails fast when a producer changes a column type. Column pruning and filters still
reach the Parquet scan because callers select and filter lazily.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "movies": "movie_id bigint, title string, genres string",
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint",
    "stores": (
        "store_id bigint, store_type string, assortment string, competition_distance double, "
        "competition_open_since_month double, competition_open_since_year double, promo2 int, "
        "promo2_since_week double, promo2_since_year double, promo_interval string"
    ),
    "store_sales": (
        "sale_id bigint, store_id bigint, day_of_week int, sale_date date, sales double, "
        "customers bigint, open int, promo int, state_holiday string, school_holiday string, "
        "ingested_at timestamp"
    ),
    "houses": (
        "house_id bigint, sale_price double, ms_zoning string, neighborhood string, "
        "bldg_type string, lot_frontage double, lot_area bigint, overall_qual int, "
        "overall_cond int, year_built int, year_remod_add int, exter_qual string, "
        "bsmt_qual string, total_bsmt_sf double, gr_liv_area bigint, full_bath int, "
        "bedroom_abv_gr int, kitchen_qual string, garage_cars double, garage_area double, "
        "fence string, pool_qc string, mo_sold int, yr_sold int, sale_condition string"
    ),
    "payments": (
        "payment_id bigint, elapsed_sec double, features array<double>, amount double, "
        "is_fraud int"
    ),
    "shots": (
        "shot_id bigint, player_id bigint, action_type string, combined_shot_type string, "
        "game_id bigint, game_date string, season string, period int, minutes_remaining int, "
        "seconds_remaining int, loc_x int, loc_y int, shot_distance int, matchup string, "
        "opponent string, shot_made_flag int"
    ),
    "messages": "msg_id bigint, folder string, file_name string, line_no int, body string",
    "series_points": "series_id bigint, obs_date date, alerts double, recorded_at timestamp",
    "episode_steps": (
        "episode_id bigint, step int, state array<double>, action int, reward double, "
        "value double, done boolean"
    ),
    "baskets": "basket_id bigint, bought_at timestamp, items string",
    "film_pages": "page_id bigint, url string, fetched_at timestamp, html string",
    "image_files": "image_id bigint, path string, modified_at timestamp, content binary",
    "image_models": "model_id bigint, input_size int, weights array<double>, bias array<double>",
    "image_vectors": "image_id bigint, vector array<double>, stored_at timestamp",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
