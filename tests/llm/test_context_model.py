"""Both language models, compared with plain dictionaries over made-up texts, and on held-out documents."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tabwright.llm import context_model
from tabwright.llm.context_model import END, ORDER, START, document_scores, text_scores


def lower(text):
    return (text or "").encode().lower()


def plain_model(texts):
    """Counts of the bytes after every context of up to ORDER bytes; a shorter one counts a byte only where it is new after the longer one."""
    after = defaultdict(Counter)
    for text in texts:
        data = bytes([START]) * ORDER + lower(text) + bytes([END])
        for i in range(ORDER, len(data)):
            for size in range(ORDER, -1, -1):
                after[data[i - size:i]][data[i]] += 1
                if after[data[i - size:i]][data[i]] > 1:
                    break
    return after


def plain_score(after, text):
    data, score = bytes([START]) * ORDER + lower(text) + bytes([END]), 0.0
    for i in range(ORDER, len(data)):
        excluded = set()
        for size in range(ORDER, -1, -1):
            left = {b: n for b, n in after[data[i - size:i]].items() if b not in excluded} if data[i - size:i] in after else {}
            if not left:
                continue
            if data[i] in left:
                score += math.log10((left[data[i]] - 0.5) / sum(left.values()))
                break
            score += math.log10(len(left) / 2 / sum(left.values()))
            excluded |= set(left)
        else:
            score -= math.log10(START - len(excluded))
    return score


def made_up_texts():
    random.seed(8)
    texts = [" ".join(random.choices(["ab", "Abba", "cab\t", "über", "\n", "中文", "d"], k=random.randint(0, 40))) for _ in range(120)]
    return [*texts, None, "", "ab " * 3000, "new letters only: xyz!", "ab", "ab"]


@pytest.mark.parametrize("block_bytes", [50, 1 << 25])
def test_scores_of_both_models(spark, monkeypatch, block_bytes):
    texts = made_up_texts()
    monkeypatch.setattr(context_model, "BLOCK_BYTES", block_bytes)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, block int").repartition(3)
    learned = [t for i, t in enumerate(texts) if i % 4]
    after = plain_model(learned)
    tokens = lambda t: [*re.findall(rb"[^\x20\x09-\x0D]+", lower(t)), None]
    seen = Counter(w for t in learned for w in tokens(t))
    n = sum(seen.values())
    got = {r["doc_id"]: r for r in text_scores(docs, F.col("doc_id") % 4 != 0).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        row = got[i]
        base = sum(math.log10((seen[w] + 0.1) / (n + 0.1 * (len(seen) + 1))) for w in tokens(text))
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(tokens(text)), sum(seen[w] > 0 for w in tokens(text)), n)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9)
        assert math.isclose(row["score"], plain_score(after, text), rel_tol=1e-9)


def test_nothing_to_learn_from_and_no_texts(spark):
    docs = spark.createDataFrame([(1, "ab"), (None, None)], "doc_id bigint, text string")
    got = sorted(r["score"] for r in text_scores(docs, F.lit(None).cast("boolean")).collect())
    assert got == pytest.approx([-3 * math.log10(255), -math.log10(255)])
    assert text_scores(docs.limit(0), F.lit(True)).collect() == []


def test_held_out_documents_are_likelier_than_by_their_words(spark, small_dir):
    row = document_scores(spark, os.path.join(os.path.dirname(small_dir), "sf0.1")).filter("held_out").agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert row[2] > 0 and row[0] > row[1]
