"""Searches that need many rounds end only when they are settled."""

import numpy as np
import pandas as pd
import pytest
from tabwright.operators.density import connecting_links, dbscan


def test_a_long_chain_is_one_cluster(spark):
    points = spark.createDataFrame([(i, [float(i), 0.0, 0.0]) for i in range(260)], "k long, v array<double>")
    got = dbscan(points, "k", "v", 1.5, 2, [0, 1, 2]).select("cluster").distinct().collect()
    assert [r["cluster"] for r in got] == [0]


def test_dense_regions_keep_fewer_links_than_points():
    pairs = pd.DataFrame([(a, b) for a in range(200) for b in range(a + 1, 200) if a % 2 == b % 2], columns=["a", "b"])
    kept = pd.concat(connecting_links(iter([pairs[:3000], pairs[3000:]])))
    assert len(kept) == 198
    assert {a % 2 for a in kept["a"]} == {0, 1} and (kept["a"] % 2 == kept["b"] % 2).all()


def test_crowded_and_lonely_points(spark):
    rows = [(i, [0.0, 0.0]) for i in range(300)] + [(300, [0.9, 0.0]), (301, [1.8, 0.0]), (302, [50.0, 0.0])]
    got = {r[0]: tuple(r)[1:] for r in dbscan(spark.createDataFrame(rows, "k long, v array<double>"), "k", "v", 1.0, 5, [0, 1]).collect()}
    assert all(got[i] == (0, True, 301) for i in range(300))
    assert got[300] == (0, True, 302) and got[301] == (0, False, 2) and got[302] == (-1, False, 1)
    assert dbscan(spark.createDataFrame([], "k long, v array<double>"), "k", "v", 1.0, 5, [0, 1]).collect() == []
