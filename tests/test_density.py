"""Density clusters over many parts of space agree with a comparison of all pairs, at a cost that follows the number of points."""

import numpy as np

from tabwright.operators import density


def _clumps(seed: int = 3) -> np.ndarray:
    rng = np.random.default_rng(seed)
    clumps = [rng.normal(size=4) * 4 + rng.normal(size=(60, 4)) * 0.1 for _ in range(12)]
    return np.vstack([*clumps, rng.normal(size=(300, 4)) * 4, np.tile(rng.normal(size=4), (150, 1))])


def _frame(spark, x):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "k long, v array<double>")


def test_parts_and_blocks_find_every_neighbour(spark, monkeypatch):
    monkeypatch.setattr(density, "PART_ROWS", 50)  # so that clumps are cut and the equal points take several blocks
    x = _clumps()
    near = ((x[:, None] - x[None]) ** 2).sum(2) <= 0.3 * 0.3
    core = near.sum(1) >= 10
    label = np.where(core, np.arange(len(x)), len(x))
    while True:
        spread = np.where(core, np.where(near & core, label, len(x)).min(1), len(x))
        if (spread == label).all():
            break
        label = spread
    got = density.dbscan(_frame(spark, x), "k", "v", 0.3, 10, [0, 1, 2, 3]).toPandas().sort_values("k")
    assert got["neighbours"].tolist() == near.sum(1).tolist()
    assert got["cluster"][core].tolist() == label[core].tolist()
    assert ((got["cluster"] == -1) == ~(near & core).any(1)).all()
    noise = density.noise_pass(_frame(spark, x), "k", "v", 0.3, 10, [0, 1, 2, 3]).toPandas()
    assert set(noise["k"]) == set(np.flatnonzero(~(near & core).any(1)))


def test_points_are_compared_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(density, "PART_ROWS", 200)
    points = _frame(spark, np.random.default_rng(1).normal(size=(4000, 6)))
    parts = density.space_parts(points, "k", "v", 0.05, range(6))
    sizes = density._deal(points, "k", "v", 0.05, parts).groupBy("group").count().toPandas()["count"]
    assert sizes.max() < 400 and sizes.sum() < 2 * 4000


def test_distances_at_the_limit_are_exact():
    x = np.array([[1000.0, 0.0], [1000.0, 0.5], [1000.0, np.nextafter(0.5, 1)]])
    (_, near), = density.within(x[:1], x, 0.5)
    assert near.tolist() == [[True, True, False]]
