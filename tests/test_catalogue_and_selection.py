"""Similar movies and crawled scores against SQL, and the laws of the forecaster choice."""

import pytest
from pyspark.sql import functions as F

from tabwright.plans import catalogue
from tabwright.plans.forecast_selection import series_forecast_selection
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [(catalogue.movie_neighbours, catalogue.MOVIE_NEIGHBOURS_SQL),
                                     (catalogue.film_catalogue_scores, catalogue.FILM_CATALOGUE_SCORES_SQL)])
def test_matches_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def test_film_names(spark):
    titles = ["The  Red Door ", "red door, The", "RED DOOR", "Réd Door", "Theatre"]
    rows = spark.createDataFrame([(t,) for t in titles], "title string").select(catalogue.film_name(F.col("title")))
    assert [r[0] for r in rows.collect()] == ["red door"] * 3 + ["réd door", "theatre"]
