"""Near copies and shared passages against brute force over made-up texts."""

import random
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from tabwright.llm import exact_dedup, ngram_join, passages
from tabwright.llm.components import components


def brute(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} if words else set()
    label = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = low
    return {i: (len(sets[i]), label[i]) for i in sets}


def made_up(seed):
    random.seed(seed)
    word = lambda: f"w{random.randint(0, 3000)}"
    texts = [None, "", "one", "One", "one two", "a b c", "A b C"]
    for _ in range(25):
        base = [word() for _ in range(random.choice([5, 12, 30, 80, 200, 700]))]
        for _ in range(random.choice([1, 2, 3, 20])):
            copy = list(base)
            for _ in range(random.randint(0, max(1, len(base) // 25))):
                copy[random.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    return list(enumerate(texts))


def test_no_link_is_lost_or_invented(spark):
    rows = made_up(3)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    for size, percent in ((3, 90), (5, 80)):
        got = {r[0]: (r[1], r[2]) for r in ngram_join.near_copies(docs, ngram_join.Similarity(size, percent)).collect()}
        assert got == brute(rows, size, percent)


def test_tiles_give_the_same_groups(spark, monkeypatch):
    rows = made_up(9)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    monkeypatch.setattr(ngram_join, "TILE_DOCS", 4)
    monkeypatch.setattr(ngram_join, "SMALL_BLOCK", 3)
    got = {r[0]: (r[1], r[2]) for r in ngram_join.near_copies(docs, ngram_join.Similarity(3, 90)).collect()}
    assert got == brute(rows, 3, 90)


def test_empty_table_has_no_groups(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert ngram_join.near_copies(docs).collect() == []
    assert passages.shared_passages(docs).collect() == []


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001), (7, 7)], "a bigint, b bigint")
    got = {r["node"]: r["component"] for r in components(links).collect()}
    assert got == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}


def test_shared_passages_are_found_with_their_places(spark):
    random.seed(2)
    fresh = lambda n: [f"u{random.randrange(10**9)}" for _ in range(n)]
    passage = fresh(70)
    changed = list(passage)
    changed[20], changed[45] = fresh(2)
    short = fresh(30)
    rows = [(1, fresh(100) + passage + fresh(50)), (2, fresh(9) + passage), (3, changed + fresh(300)), (4, fresh(200) + short), (5, short + fresh(80)), (6, fresh(90))]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows] + [(7, None), (8, "")], "doc_id bigint, text string")
    found = passages.shared_passages(docs).collect()
    assert {r["doc_id"] for r in found} == {1, 2, 3}
    starts = {1: 100, 2: 9, 3: 0}
    assert all(abs(r["start"] - starts[r["doc_id"]]) <= 1 and abs(r["n_words"] - 70) <= 1 for r in found)


def found_in(spark, rows):
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id bigint, text string")
    return {(r["doc_id"], r["start"], r["n_words"], r["other_id"]) for r in passages.shared_passages(docs).collect()}


def test_passages_go_on_behind_a_changed_part(spark):
    random.seed(12)
    fresh = lambda n: [f"u{random.randrange(10**9)}" for _ in range(n)]
    short, long, longer = fresh(30), fresh(200), fresh(90)
    rows = [(i, short + fresh(12) + long + fresh(12) + longer) for i in (1, 2)]
    assert found_in(spark, rows) == {(i, *place, 3 - i) for i in (1, 2) for place in ((42, 200), (254, 90))}


def test_a_long_passage_does_not_hide_a_later_one(spark):
    random.seed(13)
    fresh = lambda n: [f"u{random.randrange(10**9)}" for _ in range(n)]
    first, second = fresh(100), fresh(300)
    rows = [(i, first + fresh(100) + second) for i in (1, 2)]
    assert found_in(spark, rows) == {(i, *place, 3 - i) for i in (1, 2) for place in ((0, 100), (200, 300))}


def test_partners_share_the_whole_passage_and_not_its_halves(spark, monkeypatch):
    monkeypatch.setattr(passages, "FEW", 3)
    random.seed(14)
    fresh = lambda n: [f"u{random.randrange(10**9)}" for _ in range(n)]
    one, two = fresh(30), fresh(30)
    halves = {1: one, 2: two, 98: one, 99: two}
    rows = [(i, fresh(40) + halves.get(i, one + two) + fresh(40)) for i in (1, 2, 50, 60, 98, 99)]
    assert found_in(spark, rows) == {(50, 40, 60, 60), (60, 40, 60, 50)}


def test_passages_with_a_tenth_of_their_words_changed(spark):
    random.seed(15)
    fresh = lambda n: [f"u{random.randrange(10**9)}" for _ in range(n)]
    rows = []
    for i in range(0, 600, 2):
        passage = fresh((60, 66, 80)[i // 2 % 3])
        changed = list(passage)
        for k in random.sample(range(1, len(passage) - 1), len(passage) // 10):
            changed[k] = fresh(1)[0]
        rows += [(i, fresh(70) + passage + fresh(70)), (i + 1, fresh(30) + changed + fresh(70))]
    assert len({r[0] for r in found_in(spark, rows)}) >= 0.97 * len(rows)


def test_passages_with_a_fifth_of_their_words_changed(spark):
    random.seed(16)
    fresh = lambda n: [f"u{random.randrange(10**9)}" for _ in range(n)]
    rows = []
    for i in range(0, 600, 2):
        passage = fresh(70)
        changed = list(passage)
        for k in random.sample(range(3, 67), 12):
            changed[k] = fresh(1)[0]
        rows += [(i, fresh(70) + passage + fresh(70)), (i + 1, fresh(30) + changed + fresh(70))]
    assert len({r[0] for r in found_in(spark, rows)}) >= 0.85 * len(rows)


def test_passages_with_added_and_missing_words(spark):
    random.seed(17)
    fresh = lambda n: [f"u{random.randrange(10**9)}" for _ in range(n)]
    passage = fresh(100)
    rows = [(1, fresh(20) + passage + fresh(70)), (2, passage[:30] + fresh(3) + passage[30:60] + passage[64:] + fresh(9)), (3, fresh(40))]
    assert found_in(spark, rows) == {(1, 20, 100, 2), (2, 0, 99, 1)}


def test_copies_share_all_of_the_first_text(spark):
    random.seed(18)
    fresh = lambda n: [f"u{random.randrange(10**9)}" for _ in range(n)]
    passage = fresh(60)
    text = fresh(10) + passage
    found = found_in(spark, [(1, text), (2, text), (3, text), (4, passage + fresh(9))])
    assert found == {(1, 0, 70, 2), (2, 0, 70, 1), (1, 0, 70, 3), (3, 0, 70, 1), (1, 10, 60, 4), (4, 0, 60, 1)}


def test_a_word_repeated_over_and_over_is_shared_in_few_pieces(spark):
    found = found_in(spark, [(1, ["ha"] * 5000), (2, ["ha"] * 5000 + ["end"]), (3, ["so"] * 49)])
    for text in (1, 2):
        assert {w for i, start, n, _ in found if i == text for w in range(start, start + n)} == set(range(5000))
    assert {i for i, *_ in found} == {1, 2} and len(found) < 2000


def test_the_best_chain_of_matches_is_found(monkeypatch):
    monkeypatch.setattr(passages, "MAX_GAP", 10**6)
    monkeypatch.setattr(passages, "MAX_SKIP", 10**6)
    random.seed(19)
    for _ in range(200):
        found = sorted({(random.randrange(60), random.randrange(60)) for _ in range(random.randint(1, 25))})
        at, other = map(list, zip(*found))
        last = [a + random.choice([0, 0, 3, 9]) for a in at]
        score = []
        for k, (a, o) in enumerate(found):
            before = [score[m] - passages.GAP_COST * (a - last[m] + o - other[m] - last[m] + at[m]) for m in range(k) if last[m] < a and other[m] + last[m] - at[m] < o]
            score.append(last[k] - a + passages.SEED_WORDS + max([0, *before]))
        chains = list(passages.chained(at, other, last))
        best = chains[0]
        total = sum(last[k] - at[k] + passages.SEED_WORDS for k in best)
        total -= passages.GAP_COST * sum(at[n] - last[k] + other[n] - other[k] - last[k] + at[k] for k, n in zip(best, best[1:]))
        assert abs(total - max(score)) < 1e-6
        assert sorted(k for chain in chains for k in chain) == list(range(len(at)))


def test_repeated_rows_stay_once(table):
    # made-up texts: one row three times, and a row with the same id and another text
    rows = [(1, "one two three four five six seven", "en", "a", 1)] * 3 + [(1, "another text of the same id here", "en", "a", 1), (2, None, "en", "a", 0), (2, None, "en", "a", 0)]
    for without in (exact_dedup.without_copies, ngram_join.without_near_copies):
        assert sorted(map(str, without(table(rows).withColumn("mark", F.lit(1))).collect())) == sorted(map(str, table([rows[0], *rows[3:5]]).withColumn("mark", F.lit(1)).collect()))


def test_jobs_at_the_same_time(table):
    # made-up texts
    docs = table([(i, f"word{i % 9} " * 30, "en", "a", 1) for i in range(90)])
    with ThreadPoolExecutor(3) as jobs:
        found = list(jobs.map(lambda _: sorted(map(tuple, ngram_join.near_copies(docs).collect())), range(3)))
    assert found[0] == found[1] == found[2] and len(found[0]) == 90
