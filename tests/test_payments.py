"""Payment jobs against SQL statements and NumPy calculations."""

import numpy as np
import pytest

from tabwright.plans import payments
from tabwright.sources.tables import SCHEMAS
from tests.conftest import assert_matches_sql, duck

CASES = [
    (payments.amount_binning, payments.AMOUNT_BINNING_SQL),
    (payments.amount_histogram, payments.AMOUNT_HISTOGRAM_SQL),
    (payments.amount_density, payments.AMOUNT_DENSITY_SQL),
    (payments.feature_scores, payments.FEATURE_SCORES_SQL),
    (payments.mutual_information, payments.MUTUAL_INFORMATION_SQL),
    (payments.class_separation, payments.CLASS_SEPARATION_SQL),
    (payments.threshold_sweep, payments.THRESHOLD_SWEEP_SQL),
    (payments.score_auc_logloss, payments.SCORE_AUC_LOGLOSS_SQL),
    (payments.stratified_split, payments.STRATIFIED_SPLIT_SQL),
    (payments.undersample, payments.UNDERSAMPLE_SQL),
    (payments.labelled_points, payments.LABELLED_POINTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def _matrix(data_dir):
    rows = duck(data_dir).execute(
        "SELECT DISTINCT payment_id, features, is_fraud FROM payments ORDER BY payment_id").fetchall()
    ids = [r[0] for r in rows]
    x = np.array([r[1] for r in rows], dtype=float)
    y = np.array([r[2] for r in rows])
    return ids, x, y


def test_pca_matches_numpy(spark, small_dir):
    ids, x, _ = _matrix(small_dir)
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(np.cov(xc, rowvar=False))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, j])), j] < 0:
            vecs[:, j] *= -1
    expect = xc @ vecs[:, :5]
    got = {r["payment_id"]: r for r in payments.pca_scores(spark, small_dir).collect()}
    for i, pid in enumerate(ids):
        np.testing.assert_allclose(got[pid]["scores"], expect[i], rtol=1e-6, atol=1e-8)
    np.testing.assert_allclose(got[ids[0]]["explained"], vals[:5] / vals.sum(), rtol=1e-6)


def test_pca_signs_of_any_direction(spark, tmp_path):
    # made-up payments whose feature variances fall in a different order each time
    for seed in range(4):
        rng = np.random.default_rng(seed)
        mix = rng.normal(size=(28, 28))
        x = rng.normal(size=(60, 28)) @ mix
        path = str(tmp_path / f"t{seed}")
        spark.createDataFrame([(i, 0.0, [float(v) for v in r], 1.0, 0) for i, r in enumerate(x)],
                              SCHEMAS["payments"]).write.parquet(f"{path}/payments.parquet")
        xc = x - x.mean(axis=0)
        vecs = np.linalg.eigh(np.cov(xc, rowvar=False))[1][:, ::-1][:, :5]
        vecs = vecs * np.sign(vecs[np.argmax(np.abs(vecs), axis=0), range(5)])
        got = payments.pca_scores(spark, path).orderBy("payment_id").collect()
        np.testing.assert_allclose([r["scores"] for r in got], xc @ vecs, rtol=1e-6, atol=1e-6)


def test_discriminant_matches_numpy(spark, small_dir):
    ids, x, y = _matrix(small_dir)
    m0, m1 = x[y == 0].mean(axis=0), x[y == 1].mean(axis=0)
    s = sum(((x[y == c] - m).T @ (x[y == c] - m)) for c, m in ((0, m0), (1, m1)))
    w = np.linalg.solve(s, m1 - m0)
    w /= np.linalg.norm(w)
    got = {r["payment_id"]: r["score"] for r in payments.discriminant(spark, small_dir).collect()}
    np.testing.assert_allclose([got[i] for i in ids], x @ w, rtol=1e-6, atol=1e-9)


def test_libsvm_round_trip(spark, small_dir, tmp_path):
    pts = payments.labelled_points(spark, small_dir)
    path = str(tmp_path / "points")
    payments.write_libsvm(pts, path)
    back = payments.read_libsvm(spark, path, 29).collect()
    want = sorted((r["label"], tuple(r["indices"]), tuple(r["values"])) for r in pts.collect())
    got = sorted((r["label"], tuple(int(i) for i in r["features"].indices), tuple(r["features"].values))
                 for r in back)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0] and g[1] == w[1]
        np.testing.assert_allclose(g[2], w[2], rtol=1e-12)
    with pytest.raises(Exception):
        payments.write_libsvm(pts, path)


def test_stratified_counts(spark, small_dir):
    out = payments.stratified_split(spark, small_dir)
    counts = {(r["is_fraud"], r["split"]): r["count"] for r in out.groupBy("is_fraud", "split").count().collect()}
    for c in (0, 1):
        n = counts.get((c, "train"), 0) + counts.get((c, "test"), 0)
        assert counts.get((c, "train"), 0) == int(np.floor(0.7 * n))
