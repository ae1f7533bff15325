"""Toxicity scores: boosted trees over a few dense features of each text, calibrated.

The lexicon of toxic terms is learnt from labelled documents. A term is a lower-cased word or
the start of one, so that inflected forms of a stem that was seen often are found too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.common import documents, few_or_shuffled, staged

#: At most about this many labelled rows are used to learn (chosen by a hash of the id).
MAX_LABELLED = 12_000
#: At most this many terms make up a lexicon, those with the clearest evidence first.
MAX_TERMS = 4_000
#: A term needs to be in so many toxic texts, toxic in so large a share of the texts that hold it, and
#: clearly likelier in toxic ones (log odds ratio over its deviation).
MIN_TOXIC_TEXTS = 3
MIN_TOXIC_SHARE = 0.6
MIN_EVIDENCE = 3.0
STEMS = (4, 5, 6, 7, 8)
#: A toxic term counts as aimed at someone when a second-person word is at most this many words away.
NEAR = 6

SECOND_PERSON = frozenset(
    "you your yours yourself ya u du dich dir dein deine deiner ihr euch euer tu te toi ton ta tes vous votre vos "
    "tú ti tuyo tuya usted ustedes vosotros vuestro".split())
#: Signs and digits that stand in for letters in disguised words.
LOOKALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i"})

FEATURES = (
    "term_density", "stem_density", "log_hits", "log_stem_hits", "aimed_density", "disguised_density",
    "weight_density", "log_weight", "heaviest", "capitals", "shouted_words", "punctuation", "exclamations", "mixed_words", "log_words",
)

TOKEN = re.compile(r"[^\s]+")
LETTERS = re.compile(r"[^\W\d_]+")
EDGES = ".,;:!?\"'()[]{}<>|#*$%&-…«»¿¡"


def terms(word: str) -> list[str]:
    """The word and its starts, marked with a hyphen, as lexicon entries."""
    return [word, *(f"{word[:n]}-" for n in STEMS if len(word) > n)]


def plain(token: str) -> tuple[str, bool]:
    """The word in a token without signs at its edges, and whether it was disguised by signs or digits inside."""
    core = token.strip(EDGES).lower()
    if core.isalpha():
        return core, False
    if not any(c.isalpha() for c in core):
        return "", False
    return "".join(LETTERS.findall(core.translate(LOOKALIKES))), True


def dense_features(text: str | None, lexicon: dict[str, float], known: dict[str, tuple]) -> list[float]:
    """The values of FEATURES for one whole text; all 0 without words. ``known`` remembers judged tokens."""
    tokens = TOKEN.findall(text or "")
    if not tokens:
        return [0.0] * len(FEATURES)
    hits = stems = disguised = mixed = 0
    weight = heaviest = 0.0
    at: list[int] = []
    persons: list[int] = []
    for i, token in enumerate(tokens):
        found = known.get(token)
        if found is None:
            word, odd = plain(token)
            entries = terms(word)
            found = (entries[0] in lexicon, any(x in lexicon for x in entries[1:]), odd, word in SECOND_PERSON,
                     max(lexicon.get(x, 0.0) for x in entries))
            if len(known) > 500_000:
                known.clear()
            known[token] = found
        if any(found):
            full, stem, odd, person, heavy = found
            weight += heavy
            heaviest = max(heaviest, heavy)
            hits += full
            stems += stem
            mixed += odd
            disguised += odd and (full or stem)
            if full or stem:
                at.append(i)
            if person:
                persons.append(i)
    aimed, j = 0, 0
    for i in at:
        while j < len(persons) and persons[j] < i - NEAR:
            j += 1
        aimed += j < len(persons) and persons[j] <= i + NEAR
    n, chars = len(tokens), len(text)
    upper = sum(map(str.isupper, tokens))
    letters = max(1, chars - n)
    capitals = len(re.findall(r"[A-ZÀ-ÖØ-Þ]", text))
    signs = len(re.findall(r"[!-/:-@\[-`{-~]", text))
    return [hits / n, stems / n, math.log1p(hits), math.log1p(stems), aimed / n, disguised / n,
            weight / n, math.log1p(weight), heaviest, capitals / letters, upper / n, signs / chars, (text.count("!") + text.count("?")) / n, mixed / n, math.log1p(n)]


def with_features(docs: DataFrame, lexicon: dict[str, float], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``features`` of every row. The lexicon holds at most MAX_TERMS entries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple] = {}
        for batch in batches:
            found = [dense_features(x.as_py(), lexicon, known) for x in batch.column("text")]
            columns = [batch.column(c) for c in keep] + [pa.array(found, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "features"])

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, "text").mapInArrow(run, f"{fields}, features array<double>")


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Terms that mark toxic texts in ``labelled`` (text, toxic), with their log odds ratios."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                held = {t for token in set(TOKEN.findall(text or "")) for t in terms(plain(token)[0]) if len(t) > 2}
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(sorted(held)), pa.array([toxic] * len(held), pa.int32())], ["term", "toxic"])

    total = labelled.agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).first()
    bad, good = total["bad"] or 0, total["n"] - (total["bad"] or 0)
    if not bad or not good:
        return {}
    a, b = F.col("bad") + 0.5, F.col("held") - F.col("bad") + 0.5
    odds = F.log(a / (bad + 1 - a)) - F.log(b / (good + 1 - b))
    counts = (
        labelled.select("text", F.col("toxic").cast("int")).mapInArrow(run, "term string, toxic int")
        .groupBy("term").agg(F.sum("toxic").alias("bad"), F.count("*").alias("held"))
        .filter((F.col("bad") >= MIN_TOXIC_TEXTS) & (F.col("bad") >= MIN_TOXIC_SHARE * F.col("held")))
        .withColumn("odds", odds)
        .withColumn("evidence", F.col("odds") / F.sqrt(1 / a + 1 / b))
        .filter(F.col("evidence") >= MIN_EVIDENCE)
    )
    best = counts.orderBy(F.desc("evidence"), "term").limit(MAX_TERMS).collect()
    return {r["term"]: r["odds"] for r in best}


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents by a checksum of their id; their labels are never learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def scored(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """``doc_id`` and the calibrated ``score`` of every row of ``docs``.

    Learning uses about ``max_labelled`` labelled rows at most. Half of them make the lexicon for the
    features of the other half, so the trees learn how far a lexicon can be trusted on texts that it
    was not made from; the final lexicon comes from all. A quarter is kept from the trees to calibrate
    their output. Without labels of both kinds every score is the share of toxic labels, 0 without any.
    """
    known = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    share = min(1.0, max_labelled / max(1, known.count()))
    draw = F.pmod(F.xxhash64(F.lit(5), F.col("doc_id")), F.lit(1_000_000))
    known = known.filter(draw < int(share * 1_000_000))
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")  # at most about max_labelled rows of two numbers
    rows = staged(rows.withColumn("part", F.pmod(F.xxhash64(F.lit(7), F.col("doc_id")), F.lit(8))).repartition(12), "toxicity-labelled")
    counts = rows.agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).first()
    bad, n = counts["bad"] or 0, counts["n"]
    if not 0 < bad < n:
        return docs.select("doc_id", F.lit(bad / max(1, n)).alias("score"))
    halves = [F.col("part") % 2 == 0, F.col("part") % 2 == 1]
    crossed = [with_features(rows.filter(half), learn_lexicon(rows.filter(~half)), ("toxic", "part")) for half in halves]
    table = staged(crossed[0].union(crossed[1]).coalesce(2), "toxicity-features")
    table = table.select(array_to_vector("features").alias("vector"), F.col("toxic").cast("double").alias("label"), "part").cache()
    to_fit = table.filter(F.col("part") < 6)
    fit_labels = [r["label"] for r in to_fit.select("label").distinct().collect()]
    trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=20, maxDepth=3, stepSize=0.2, seed=3).fit(
        to_fit if len(fit_labels) == 2 else table)
    chance = lambda df: df.withColumn("chance", vector_to_array("probability")[1])
    curve = IsotonicRegression(featuresCol="chance", labelCol="label", predictionCol="calibrated").fit(
        chance(trees.transform(table.filter(F.col("part") >= 6) if n >= 1000 else table)).select("chance", "label"))
    table.unpersist()
    found = with_features(docs, learn_lexicon(rows)).select("doc_id", array_to_vector("features").alias("vector"))
    known_curve = curve.transform(chance(trees.transform(found)))
    return known_curve.select("doc_id", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)).alias("score"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and predict its label.

    Null and empty texts get the score of a text without any sign. Rows that repeat an id are scored
    each by its own text. Ids, languages and sources play no part in a score.
    """
    scores = scored(documents(spark, data_dir), spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not predicted toxic. Rows without a doc_id stay; one toxic row condemns all of its id."""
    gone = scored(docs, labels).filter("score >= 0.5 and doc_id is not null").select("doc_id").distinct()
    return docs.join(few_or_shuffled(staged(gone, "toxic-ids")), "doc_id", "left_anti").select(*docs.columns)
