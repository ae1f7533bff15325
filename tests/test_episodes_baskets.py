"""Episode recurrences and basket mining against SQL and brute-force enumeration."""

import itertools

import pytest
from pyspark.sql import functions as F

from tabwright.plans import baskets, episodes
from tests.conftest import assert_matches_sql, duck

CASES = [
    (episodes.discounted_returns, episodes.DISCOUNTED_RETURNS_SQL),
    (episodes.td_targets, episodes.TD_TARGETS_SQL),
    (episodes.running_reward, episodes.RUNNING_REWARD_SQL),
    (baskets.basket_items, baskets.BASKET_ITEMS_SQL),
    (baskets.item_counts, baskets.ITEM_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


def _steps(spark, rewards):
    rows = [(1, i, [0.0] * 4, 0, r, 0.0, i == len(rewards) - 1) for i, r in enumerate(rewards)]
    return spark.createDataFrame(rows, "episode_id bigint, step int, state array<double>, action int, "
                                       "reward double, value double, done boolean")


def test_discounted_example(spark):
    out = episodes.discounted_returns_of(_steps(spark, [1.0, 1.0, 1.0]), 0.5).orderBy("step").collect()
    assert [r["g"] for r in out] == pytest.approx([1.75, 1.5, 1.0])


def test_discounted_long_episode_chunks(spark):
    # 3000 steps at gamma 0.5 need several weight chunks; compare with the plain backward scan
    rewards = [float((i * 7) % 5) for i in range(3000)]
    out = episodes.discounted_returns_of(_steps(spark, rewards), 0.5).orderBy("step").collect()
    g, want = 0.0, []
    for r in reversed(rewards):
        g = r + 0.5 * g
        want.append(g)
    want.reverse()
    assert [r["g"] for r in out] == pytest.approx(want, rel=1e-9)


def test_running_reward_blocks(spark, tmp_path):
    # decay 0.1 gives blocks of 250 ranks, so 600 episodes cross two block boundaries
    rows = [(e, 0, [0.0] * 4, 0, float(e % 7), 0.0, True) for e in range(600)]
    df = spark.createDataFrame(rows, "episode_id bigint, step int, state array<double>, action int, "
                                     "reward double, value double, done boolean")
    df.write.parquet(str(tmp_path / "episode_steps.parquet"))
    out = episodes.running_reward(spark, str(tmp_path), decay=0.1).orderBy("episode_id").collect()
    run, want = None, []
    for e in range(600):
        t = float(e % 7)
        run = t if run is None else 0.1 * run + 0.9 * t
        want.append(run)
    assert [r["running"] for r in out] == pytest.approx(want, rel=1e-9)


def _brute_sets(rows, min_support):
    """Count every candidate set directly; a set is only a candidate when all of its
    subsets one item smaller are frequent (any frequent set satisfies this)."""
    n = len(rows)
    baskets = [frozenset(r) for r in rows]
    out = {}
    level = {(i,) for r in rows for i in r}
    while level:
        found = {}
        for combo in level:
            c = sum(1 for b in baskets if b.issuperset(combo))
            if c > min_support * n:
                found[combo] = c
        out.update(found)
        keys = sorted(found)
        nxt = set()
        for a, b in itertools.combinations(keys, 2):
            u = tuple(sorted(set(a) | set(b)))
            if len(u) == len(a) + 1 and all(tuple(x for x in u if x != y) in found for y in u):
                nxt.add(u)
        level = nxt
    return out


def test_frequent_itemsets_brute_force(spark, small_dir):
    rows = [r[0] for r in duck(small_dir).execute(f"SELECT items FROM ({baskets.BASKET_ITEMS_SQL})").fetchall()]
    want = _brute_sets(rows, 0.05)
    got = {tuple(r["items"]): r["n"] for r in baskets.frequent_itemsets_of(
        baskets.basket_items(spark, small_dir), 0.05).collect()}
    assert got == want


def test_rules_example(spark):
    df = spark.createDataFrame([(["a", "b"],), (["a", "b"],), (["a", "c"],), (["a"],)], "items array<string>")
    got = [(tuple(r["antecedent"]), r["consequent"]) for r in baskets.association_rules_of(df, 0.25, 0.5).collect()]
    assert got == [(("b",), "a")]


def test_rules_brute_force(spark, small_dir):
    rows = [r[0] for r in duck(small_dir).execute(f"SELECT items FROM ({baskets.BASKET_ITEMS_SQL})").fetchall()]
    sets = _brute_sets(rows, 0.05)
    n = len(rows)
    want = set()
    for s, c in sets.items():
        if len(s) < 2:
            continue
        for x in s:
            ante = tuple(i for i in s if i != x)
            if c / sets[ante] > 0.3:
                want.add((ante, x))
    got = {(tuple(r["antecedent"]), r["consequent"]) for r in baskets.association_rules_of(
        baskets.basket_items(spark, small_dir), 0.05, 0.3).collect()}
    assert got == want and n > 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_recommendations_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = duck(data_dir).execute(f"SELECT basket_id, items FROM ({baskets.BASKET_ITEMS_SQL})").fetchall()
    sets = _brute_sets([r[1] for r in rows], 0.03)
    rules = [(set(s) - {x}, x, c / sets[tuple(i for i in s if i != x)], c / len(rows))
             for s, c in sets.items() if len(s) > 1 for x in s]
    want = set()
    for basket_id, items in rows:
        best = {}
        for ante, x, confidence, support in rules:
            if confidence > 0.1 and ante <= set(items) and x not in items:
                best[x] = max(best.get(x, (0, 0)), (confidence, support))
        order = sorted(best, key=lambda x: (-best[x][0], -best[x][1], x.encode()))
        want |= {(basket_id, i, x, *best[x]) for i, x in enumerate(order[:3], start=1)}
    got = {tuple(r) for r in baskets.recommendations(spark, data_dir, 0.03).collect()}
    assert got == want
