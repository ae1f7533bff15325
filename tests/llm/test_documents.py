"""Mixing, quality rules and exact copies, compared with plain Python over small made-up tables."""

import hashlib
import random
import re
from collections import Counter

from tabwright.llm import exact_dedup, line_quality, mixing

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def doc(i, text, source="a"):
    return i, text, "en", source, len(text or "")


def filled(weights, limits, total):
    """Clamp and share again until nothing is above its limit."""
    clamped = set()
    while True:
        left = total - sum(limits[s] for s in clamped)
        free = sum(w for s, w in weights.items() if s not in clamped)
        target = {s: limits[s] if s in clamped else left * w / free for s, w in weights.items()}
        over = {s for s in target if s not in clamped and target[s] > limits[s]}
        if not over:
            return target
        clamped |= over


def test_targets_are_those_of_repeated_sharing(spark):
    random.seed(4)
    sizes = {f"s{i}": random.randint(0, 900) for i in range(40)} | {None: 70}
    weights = {s: random.choice([1.0, 2.0, 5.0]) for s in sizes}
    rows = spark.createDataFrame([(s, n, weights[s]) for s, n in sizes.items()], "source string, source_size bigint, weight double")
    got = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    expected = filled(weights, {s: 2.0 * n for s, n in sizes.items()}, 1.5 * sum(sizes.values()))
    assert got.keys() == expected.keys()
    assert all(abs(got[s] - expected[s]) < 1e-6 for s in got)


def test_mix_comes_near_its_targets_and_agrees_on_reruns(spark, table):
    random.seed(5)
    rows = [doc(i, "w " * random.randint(0, 60), random.choice(["a", "a", "a", "b", None, "c"])) for i in range(900)]
    docs = table([*rows, doc(901, None, "d"), doc(902, "", "d"), doc(None, "x y", "a")])
    first, second = ([tuple(r) for r in mixing.mixed_documents(docs.repartition(n)).collect()] for n in (3, 7))
    assert Counter(first) == Counter(second)
    assert max(Counter(r[0] for r in first).values()) <= 2
    size = Counter()
    for r in docs.collect():
        size[r["source"]] += len(WORDS.findall(r["text"] or ""))
    taken = Counter()
    for r in first:
        taken[r[3]] += len(WORDS.findall(r[1] or ""))
    weights = dict(zip(["a", "b", "c", "d", None], [5.0, 2.0, 1.0, 5.0, 2.0]))
    for source, target in filled(weights, {s: 2.0 * size[s] for s in weights}, 1.5 * sum(size.values())).items():
        assert abs(taken[source] - target) <= 31


def brute_counts(text):
    words = WORDS.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
    lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_text_counts_match_plain_counting(table):
    random.seed(6)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a a a a", "a b c a b c", "é漢 #x\x0bz <b>\x1f q", "x\n\nx\n x\nx"]
    texts += ["".join(random.choice(["a ", "b ", "c\n", "dé\t", "#"]) for _ in range(random.randint(1, 80))) for _ in range(300)]
    got = {r[0]: tuple(r[1:6]) for r in line_quality.judged(table([doc(i, t) for i, t in enumerate(texts)])).collect()}
    assert got == {i: brute_counts(t) for i, t in enumerate(texts)}


def test_documents_of_common_lines_are_depleted_and_copies_are_not(table):
    # made-up site template that fills some pages, beside ordinary texts and copies of one text
    template = "\n".join(f"menu entry number {k} of this long site template page" for k in "abcdefgh")
    own = lambda i: "\n".join(" ".join(f"{chr(97 + i % 26)}{i * 97 + k * j}" for k in range(20)) for j in range(1, 5))
    rows = [doc(i, own(i)) for i in range(30)] + [doc(100 + i, f"{template}\nunique{i}") for i in range(12)]
    rows += [doc(200 + i, own(77)) for i in range(40)]
    kept = {r["doc_id"]: r["kept"] for r in line_quality.judged(table(rows)).collect()}
    assert all(kept[i] for i in kept if i < 100 or i >= 200)
    assert not any(kept[i] for i in range(100, 112))


def test_lines_that_differ_in_white_space_are_one(spark):
    lines = ["Subscribe to letter 12", "\tsubscribe\tto  letter 99\r", " Subscribe\x0bto \t letter 00 "]
    rows = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r[0] for r in rows.select(line_quality.normalised(rows["line"])).collect()} == {"subscribe to letter 00"}


def test_common_lines_are_removed_in_a_large_source(table):
    # made-up texts: in each of two sources 12 of 200 hold the same notice, 10 another one
    own = lambda i: " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26)}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60))
    notice = lambda i: "\n\nSubscribe  to letter 12\nend" if i < 12 else "\nrarer notice" if i < 22 else ""
    rows = [doc(i, own(i) + notice(i // 2), None if i % 2 else "b") for i in range(400)]
    got = {r["doc_id"]: (r["clean_text"], r["removed_chars"], r["kept"]) for r in line_quality.judged(table([*rows, doc(999, None)])).collect()}
    assert got.pop(999) == (None, 0, False)
    removed = len("Subscribe  to letter 12") + len("end")
    assert got == {i: (own(i) + ("\n" if i < 24 else notice(i // 2)), removed if i < 24 else 0, True) for i in range(400)}


def test_exact_copies(table):
    long = "".join(f"Sentence {i}. " for i in range(3000))
    rows = [doc(1, "x"), doc(2, "x"), doc(3, None), doc(4, ""), doc(5, "X"), doc(6, long), doc(7, long), doc(8, long + "."), doc(9, "x "), doc(2, "x"), doc(None, "alone")]
    got = sorted((r["doc_id"] or 0, r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in exact_dedup.copies(table(rows)).collect())
    groups = {}
    for r in rows:
        groups.setdefault(r[1] or "", []).append(r[0])
    expected = {(r[0] or 0, r[1] or ""): (max((x or 0 for x in groups[r[1] or ""])) or None, len(groups[r[1] or ""]), hashlib.sha256((r[1] or "").encode()).hexdigest()) for r in rows}
    assert {(i, k, n, s) for i, k, n, _, s in got} == {(i, k, n, s) for (i, _), (k, n, s) in expected.items()}
    assert sum(kept for *_, kept, _ in got) == len(groups)
    assert {r["doc_id"] for r in exact_dedup.without_copies(table(rows)).collect()} == {2, 4, 5, 7, 8, 9, None}


def test_chunks_join_up_to_the_text(spark, table):
    texts = ["", "a", "x" * 20_000, "Ab. " * 4000, "漢🙂\n" * 3000, "\n" * 5000]
    rows = table([doc(i, t) for i, t in enumerate(texts)])
    for r in rows.select("text", exact_dedup.chunks(rows["text"]).alias("parts")).collect():
        assert "".join(r["parts"]) == r["text"]


def test_empty_tables(table):
    empty = table([])
    for result in (mixing.mixed_documents(empty), line_quality.judged(empty), exact_dedup.copies(empty), exact_dedup.without_copies(empty)):
        assert result.collect() == []
