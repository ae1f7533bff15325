"""House preparation jobs against SQL statements and direct calculations."""

import statistics

import pytest

from tabwright.plans import houses
from tests.conftest import assert_matches_sql, duck

CASES = [
    (houses.column_profile, houses.COLUMN_PROFILE_SQL),
    (houses.shape_stats, houses.SHAPE_STATS_SQL),
    (houses.correlations, houses.CORRELATIONS_SQL),
    (houses.frontage_impute, houses.FRONTAGE_IMPUTE_SQL),
    (houses.stat_impute, houses.STAT_IMPUTE_SQL),
    (houses.quality_recode, houses.QUALITY_RECODE_SQL),
    (houses.ordinal_features, houses.ORDINAL_FEATURES_SQL),
    (houses.target_median_encode, houses.TARGET_MEDIAN_ENCODE_SQL),
    (houses.category_encoding, houses.CATEGORY_ENCODING_SQL),
    (houses.feature_scaling, houses.FEATURE_SCALING_SQL),
    (houses.log_skewed, houses.LOG_SKEWED_SQL),
    (houses.price_band_crosstab, houses.PRICE_BAND_CROSSTAB_SQL),
    (houses.random_split, houses.RANDOM_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_price_qq(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {r["house_id"]: r for r in houses.price_qq(spark, data_dir).collect()}
    rows = duck(data_dir).execute(
        "SELECT house_id, sale_price FROM houses WHERE sale_price IS NOT NULL ORDER BY sale_price, house_id").fetchall()
    n = len(rows)
    nd = statistics.NormalDist()
    assert len(got) == n
    for i, (hid, price) in enumerate(rows, start=1):
        mn = 0.5 ** (1 / n)
        m = mn if i == n else (1 - mn if i == 1 else (i - 0.3175) / (n + 0.365))
        r = got[hid]
        assert r["i"] == i
        assert r["theoretical"] == pytest.approx(nd.inv_cdf(m), rel=1e-7, abs=1e-8)


def test_split_bounds(spark, small_dir):
    parts = {r["part"]: r["count"] for r in houses.random_split(spark, small_dir).groupBy("part").count().collect()}
    n = sum(parts.values())
    for name, w in (("train", 0.6), ("validation", 0.2), ("test", 0.2)):
        assert abs(parts.get(name, 0) - n * w) <= 4 * (n * w * (1 - w)) ** 0.5
