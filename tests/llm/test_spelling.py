"""Spelling variants, compared with an edit-by-edit search over made-up words."""

import random
import re
from collections import Counter

from tabwright.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def plain_variants(texts):
    lower = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    seen = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    n = {w: k for w, k in seen.items() if len(w) >= 5 and k >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in best.items() if n[f] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w, ""), root(w), n[w], len(near[w]), n.get(form.get(w), 0)) for w in n)


def made_up_texts():
    random.seed(11)
    words = ["".join(random.choice("abÀéz") for _ in range(random.choice([4, 5, 6, 7]))) for _ in range(500)]
    texts = [" ".join(random.choices(words, range(1, 501), k=300)) for _ in range(40)]
    return [*texts, None, "", "12 -- 中文", "Colour colour colour colour colour colour color color color colr, " * 3, "x" * 70_000 + " " + "x" * 69_999] + ["y" * 300] * 3


def rows(df):
    return sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in df.collect())


def test_variants_of_dense_words(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n bigint").repartition(5)
    assert rows(spelling.spelling_variants(docs)) == plain_variants(texts)


def test_cells_and_tiles_change_nothing(spark, monkeypatch):
    texts = made_up_texts()
    counts = spelling.word_counts(spark.createDataFrame([(t,) for t in texts], "text string"))
    whole = sorted(tuple(r) for r in spelling.neighbours(counts).collect())
    monkeypatch.setattr(spelling, "CELL", 40)
    assert sorted(tuple(r) for r in spelling.neighbours(counts, largest=25).collect()) == whole


def test_no_texts(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
    assert spelling.spelling_variants(spark.createDataFrame([("a b",)], "text string")).collect() == []
