"""Toxicity on held-out labels, url verdicts, chat snapshots and the whole pipeline."""

import os

import pytest
from pyspark.sql import functions as F

from tabwright.llm import chats, toxicity, url_filter


def test_held_out_toxicity(spark, small_dir):
    data = os.path.join(os.path.dirname(small_dir), "sf0.1")
    labels = spark.read.parquet(os.path.join(data, "labels.parquet"))
    rows = toxicity.toxicity(spark, data).join(labels, "doc_id").filter("held_out").select("toxic", "predicted").collect()
    toxic = [r["predicted"] for r in rows if r["toxic"] == 1]
    clean = [r["predicted"] for r in rows if r["toxic"] == 0]
    assert sum(toxic) >= 0.85 * len(toxic)
    assert sum(clean) <= 0.02 * len(clean)


def test_toxicity_without_labels_and_without_documents(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id bigint, text string")
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert [r["score"] for r in toxicity.scored(docs, none).collect()] == [0.0, 0.0]
    assert toxicity.scored(docs.limit(0), none).collect() == []


def test_urls(spark):
    # made-up addresses
    rows = [(1, "http://A.Example.net/en/1?x"), (2, "https://b.net/en/1"), (3, "no address"), (4, None), (5, "x://shop.example.com/de/"),
            (6, "http://www.best-casino-win.test/index.html"), (7, "http://town-library.test/en/5"), (8, "http://org/fr/?q"), (9, "http://notnet/"), (10, "http://h?a://b/")]
    model = url_filter.learn(url_filter.example_urls(spark))
    got = {r["page_id"]: tuple(r)[1:] for r in url_filter.judged_urls(spark.createDataFrame(rows, "page_id bigint, url string"), model).collect()}
    assert got[1] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[2] == ("b.net", "/en/1", "net/", "block")
    assert got[3][:3] == got[4][:3] == ("", "", None)
    assert got[5][2:] == ("example.com/de/", "block")
    assert got[6][2:] == (None, "block") and got[7][2:] == (None, "allow")
    assert got[8] == ("org", "/fr/", "org/fr/", "allow")
    assert got[9][2] is None and got[10][:2] == ("h", "")


def test_urls_with_hosts_and_paths_that_are_no_examples(spark):
    # made-up addresses
    bad_paths = "/online-casino/free-bets /top-casinos/welcome-bonus /poker-tournament/chips /discount-pills/order-now /viagra-cheap /xxx/clips /sex-cams/free /fast-payday-loan /keygen/full-crack /replica-rolex-watches".split()
    good_paths = "/town-news/road-works /library/new-books /primary-school/lunch /museum/guided-tours /concerts/spring /bread-recipes/rye /football/match-report /hospital/visiting-hours /lecture/planets /theatre/season".split()
    bad_hosts = "mega-casino.test casino-royal.test top-pills.test sport-betting.test xxx-clips.test free-keygen.test spam-links.test payday-cash.test".split()
    good_hosts = "some-town.test village-library.test old-museum.test river-news.test garden-club.test city-school.test chamber-music.test hill-farm.test".split()
    rows = [(h + p, "block" if p in bad_paths else "allow") for h in good_hosts for p in bad_paths + good_paths]
    rows += [(h + p, "block") for h in bad_hosts for p in ("/", "/en/31", "/index.html")]
    pages = spark.createDataFrame([(i, f"https://{place}") for i, (place, _) in enumerate(rows)], "page_id bigint, url string")
    got = {r["page_id"]: r["verdict"] for r in url_filter.judged_urls(pages, url_filter.learn(url_filter.example_urls(spark))).collect()}
    assert got[0] == "block"
    for kind in ("block", "allow"):
        right = [got[i] == kind for i, (_, says) in enumerate(rows) if says == kind]
        assert sum(right) >= 0.9 * len(right)


def test_only_maximal_conversations_are_rendered(spark):
    # made-up chats: 2 and 3 are snapshots of 4, 5 equals 4, 6 differs in its second turn
    full = [("user", "hi"), ("assistant", "hello"), ("user", "bye")]
    logs = {2: full[:1], 3: full[:2], 4: full, 5: full, 6: [full[0], ("assistant", "what")], 7: [("user", None)]}
    rows = [(c, t, *said) for c, turns in logs.items() for t, said in enumerate(turns)]
    docs = spark.createDataFrame(rows + rows[:3], "conv_id bigint, turn bigint, role string, text string")
    got = {r["conv_id"]: r["rendered"] for r in chats.rendered(docs).collect()}
    assert got.keys() == {4, 6, 7}
    assert got[4] == "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\nbye"


def test_turns_without_a_conversation_remove_none(spark):
    # made-up chats: the turns without an id would continue conversation 1
    rows = [(1, 0, "user", "hi"), (None, 0, "user", "hi"), (None, 1, "assistant", "hello")]
    docs = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    assert [tuple(r) for r in chats.rendered(docs).collect()] == [(1, 1, "<|user|>\nhi")]


def test_pipeline_runs_through(spark, tiny_dir):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(os.path.join(tiny_dir, "documents.parquet"))
    result = corpus_pipeline.run(spark, tiny_dir)
    assert result.filter(F.size("ids") != F.col("n_tokens")).count() == 0
    assert 0 < result.select("doc_id").distinct().count() < docs.count()
