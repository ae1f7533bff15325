"""Crawled page jobs against SQL statements, plus the films table append."""

import pytest
from tests.conftest import assert_matches_sql


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_odd_one_out_matches_sql(spark, request, folder):
    from tabwright.plans import embeddings
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(embeddings.odd_one_out(spark, data_dir), embeddings.ODD_ONE_OUT_SQL, data_dir)
