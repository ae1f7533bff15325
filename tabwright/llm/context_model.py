"""Scores of texts under two language models: prediction by partial matching over bytes, and single words.

The byte model predicts each byte from the ORDER bytes before it. A byte that never followed them in
the texts learned from is predicted from fewer, after paying for the escape; bytes that did follow
the longer context are then excluded. The probability of a byte so depends on ORDER + 1 bytes only,
and is worked out once for each such sequence by joining the counts of every length with those of the next shorter one.

Texts are dealt into blocks. A block asks the counts and probabilities of just the sequences and words that
occur in it, so both models may grow with the corpus without any task holding them whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.llm.common import documents, staged

ORDER = 5
#: Bytes that UTF-8 never uses stand for the text's start and end. All values up to END can be predicted.
START, END = 0xFF, 0xFE
#: Added to the count of every word, seen or not.
SMOOTHING = 0.1

#: A block ends with the text that takes it beyond so many bytes.
BLOCK_BYTES = 32 << 20
#: Positions worked on at once.
STEP = 1 << 20

TEXT, SEQUENCE, WORD = 0, 1, 2


def sequences(text: bytes) -> Iterator[np.ndarray]:
    """For every byte of the text and its end, the ORDER bytes before it and itself as one number."""
    data = np.frombuffer(bytes([START]) * ORDER + text + bytes([END]), np.uint8)
    for i in range(0, len(data) - ORDER, STEP):
        part = data[i:i + STEP + ORDER].astype(np.int64)
        keys = part[ORDER:].copy()
        for j in range(1, ORDER + 1):
            keys |= part[ORDER - j:len(part) - j] << 8 * j
        yield keys


def word_keys(text: bytes) -> np.ndarray:
    """62-bit hashes of the words of the text and of its end."""
    words = [*text.split(), b" "]
    return (np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) >> np.uint64(2)).astype(np.int64)


class Tally:
    """Distinct keys and how many of each came from texts to learn from."""

    def __init__(self) -> None:
        self.keys, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)
        self.new: list[np.ndarray] = []
        self.waiting = 0

    def add(self, keys: np.ndarray, learned: bool) -> None:
        self.new.append(keys << 1 | int(learned))
        self.waiting += len(keys)
        if self.waiting > 2 * STEP:
            self.result()

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        marked, counts = np.unique(np.concatenate([*self.new, np.empty(0, np.int64)]), return_counts=True)
        keys = np.concatenate([self.keys, marked >> 1])
        counts = np.concatenate([self.counts, counts * (marked & 1)])
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.diff(keys[order], prepend=-1))
        self.keys = keys[order][first]
        self.counts = np.add.reduceat(counts[order], first) if len(first) else counts
        self.new, self.waiting = [], 0
        return self.keys, self.counts


BLOCKS = "block bigint, kind int, doc_id bigint, learned boolean, text binary, keys array<bigint>, counts array<bigint>"


def in_blocks(docs: DataFrame, learned: Column) -> DataFrame:
    """The lower-cased texts in blocks, each followed by the sequences and words that occur in it and their counts."""
    types = pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("doc_id", pa.int64()), ("learned", pa.bool_()),
                       ("text", pa.binary()), ("keys", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])
    rows_of = lambda rows: pa.RecordBatch.from_pylist(rows, types)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, tallies = TaskContext.get().partitionId() << 32, 0, {SEQUENCE: Tally(), WORD: Tally()}

        def asked() -> Iterator[pa.RecordBatch]:
            for kind, tally in tallies.items():
                keys, counts = tally.result()
                for i in range(0, len(keys), 65536):
                    part = slice(i, i + 65536)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block]), pa.array([kind], pa.int32()), *[pa.nulls(1, types.field(c).type) for c in ("doc_id", "learned", "text")],
                         *[pa.ListArray.from_arrays(pa.array([0, len(v[part])], pa.int32()), pa.array(v[part])) for v in (keys, counts)]], schema=types)

        for batch in batches:
            rows = []
            for doc_id, learns, text in zip(*[c.to_pylist() for c in batch.columns]):
                text = (text or "").encode().lower()
                rows.append({"block": block, "kind": TEXT, "doc_id": doc_id, "learned": learns, "text": text})
                for keys in sequences(text):
                    tallies[SEQUENCE].add(keys, learns)
                tallies[WORD].add(word_keys(text), learns)
                size += len(text)
                if size > BLOCK_BYTES:
                    yield rows_of(rows)
                    yield from asked()
                    block, size, tallies, rows = block + 1, 0, {SEQUENCE: Tally(), WORD: Tally()}, []
            yield rows_of(rows)
        yield from asked()

    return docs.select("doc_id", F.coalesce(learned, F.lit(False)), "text").mapInArrow(deal, BLOCKS)


def byte_scores(counts: DataFrame) -> DataFrame:
    """``key`` and ``value``, the log10 probability of the last byte of each sequence after the others.

    ``total`` and ``kinds`` are the counts and distinct bytes seen after a context. Each distinct byte
    gives half a count to the escape. ``escaped`` is the probability of an unseen byte after the escape.
    A shorter context counts how many longer ones a byte was new in, and excludes the bytes seen after the
    longer one that was escaped from; this leaves ``left`` counts of ``new`` distinct bytes.
    """
    cut = lambda size: F.col("key").bitwiseAND((1 << 8 * size) - 1).alias("key")
    shorter = None
    for size in range(1, ORDER + 2):
        seen = counts if size > ORDER else (
            counts.groupBy(cut(size + 1)).agg(F.max(F.col("n") > 0).alias("held")).groupBy(cut(size)).agg(F.count_if("held").alias("n")))
        context = Window.partitionBy(F.shiftright("key", 8))
        total, kinds = F.sum("n").over(context), F.count_if(F.col("n") > 0).over(context)
        if shorter is None:
            level = seen.select("key", "n", total.alias("total"), kinds.alias("kinds")).withColumn("escaped", 1 / F.greatest(START - F.col("kinds"), F.lit(1)))
        else:
            known = shorter.select(F.col("key").alias("end"), *[F.col(c).alias(f"shorter_{c}") for c in ("n", "total", "kinds", "escaped")])
            excluded = F.sum(F.when(F.col("n") > 0, F.col("shorter_n")).otherwise(0)).over(context)
            both = seen.withColumn("end", cut(size - 1)).join(known, "end").select(
                "*", total.alias("total"), kinds.alias("kinds"), (F.col("shorter_total") - excluded).alias("left"))
            escape = F.when(F.col("left") > 0, (F.col("shorter_kinds") - F.col("kinds")) / (2 * F.col("left"))).otherwise(1)
            escaped = F.when(F.col("shorter_n") > 0, (F.col("shorter_n") - 0.5) / F.col("left")).otherwise(escape * F.col("shorter_escaped"))
            level = both.select("key", "n", "total", "kinds", F.when(F.col("n") == 0, escaped).alias("escaped"))
        shorter = level
    p = F.when(F.col("n") > 0, (F.col("n") - 0.5) / F.col("total")).otherwise(
        F.when(F.col("total") > 0, F.col("kinds") / (2 * F.col("total"))).otherwise(1) * F.col("escaped"))
    return shorter.select("key", F.log10(p).alias("value"))


SCORES = "doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, base_score double, score double"


def text_scores(docs: DataFrame, learned: Column) -> DataFrame:
    """Score every text by both models, learned from the rows where ``learned`` holds.

    ``score`` is the log10 probability of the text's bytes and its end by the byte model, ``base_score`` that of its
    words and its end by their smoothed frequency; A-Z are lower-cased for both. ``train_tokens`` are the words and ends learned
    from. A null text is empty and has an end only; repeated rows count again. With nothing to learn from, all bytes are equally likely.
    Words are told apart by 62-bit hashes.
    """
    blocks = staged(in_blocks(docs, learned), "text-blocks", "zstd")

    def asked(kind: int) -> DataFrame:
        """Every key once, with its count and the blocks that ask for it."""
        rows = blocks.filter(F.col("kind") == kind).select("block", F.inline(F.arrays_zip("keys", "counts"))).toDF("block", "key", "n")
        # a task holds each key about once, so summing before the shuffle would only widen the rows
        return staged(rows.repartition("key").groupBy("key").agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks")), "model-counts", "zstd")

    found_sequences, found_words = asked(SEQUENCE), asked(WORD).filter("n > 0")
    n_train, distinct = found_words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    values = {SEQUENCE: found_sequences.join(byte_scores(found_sequences.select("key", "n")), "key"),
              WORD: found_words.withColumn("value", F.col("n").cast("double"))}
    answers = [table.select(F.explode("blocks").alias("block"), F.lit(kind).alias("kind"), "key", "value") for kind, table in values.items()]
    smoothed = np.log10(n_train + SMOOTHING * (distinct + 1))

    def score(texts: pa.Table, model: pa.Table) -> pa.Table:
        kind, key, value = (model.column(c).to_numpy() for c in ("kind", "key", "value"))
        known = {}
        for k in (SEQUENCE, WORD):
            order = np.argsort(key[kind == k])
            known[k] = np.append(key[kind == k][order], 1 << 62), np.append(value[kind == k][order], 0.0)

        def found(k: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Values of the distinct keys, 0 for unknown ones, and how often each occurs. Looking them up in order is fast."""
            keys, times = np.unique(keys, return_counts=True)
            place = np.searchsorted(known[k][0], keys)
            return np.where(known[k][0][place] == keys, known[k][1][place], 0.0), times

        rows = []
        for text in texts.column("text"):
            text = text.as_py()
            n, times = found(WORD, word_keys(text))
            rows.append((int(times.sum()), int(times[n > 0].sum()), float((np.log10(n + SMOOTHING) - smoothed) @ times),
                         float(sum(np.dot(*found(SEQUENCE, keys)) for keys in sequences(text)))))
        columns = [pa.array(c) for c in zip(*rows)]
        return pa.table([texts.column("doc_id"), texts.column("learned"), *columns], ["doc_id", "learned", "n_tokens", "n_known", "base_score", "score"])

    texts = blocks.filter(F.col("kind") == TEXT).select("block", "doc_id", "learned", "text")
    scored = texts.groupBy("block").cogroup(answers[0].union(answers[1]).groupBy("block")).applyInArrow(score, SCORES)
    return scored.withColumn("train_tokens", F.lit(n_train).cast("bigint"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by models that learn from nine tenths of them, chosen by a hash of their ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return text_scores(documents(spark, data_dir), ~held_out).select(
        "doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
