"""Column expressions and helpers shared by the corpus operators.

A word is a run of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Array of the words of ``text``; null has none. Splitting at one fixed character is several
    times faster than matching the words by pattern."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(spaced, " ", -1), "")


def n_words(text: Column) -> Column:
    """Number of words of ``text``; null has none."""
    return F.size(words(text)).cast("bigint")


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


#: Tables that the running job staged; jobs in other threads have lists of their own.
_staged: ContextVar[list | None] = ContextVar("staged tables", default=None)


@contextmanager
def one_result(spark: SparkSession) -> Iterator[None]:
    """Remove the tables staged inside the block when it ends well, except the last one, which holds its result."""
    own: list = []
    outer = _staged.set(own)
    try:
        yield
    finally:
        _staged.reset(outer)
    for files, place in own[:-1]:
        files.delete(place, True)
    if _staged.get() is not None:
        _staged.get().extend(own[-1:])


def staged(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as a table in the session's shared checkpoint folder and read it back.

    This cuts the lineage, survives lost executors, lets several plans share one scan of
    the input, and gives the optimiser the real size of the table. The table is removed when the
    session's process ends, or earlier by ``one_result``.
    """
    spark: SparkSession = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid4().hex}"
    df.write.parquet(path, compression=compression)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    files.deleteOnExit(place)
    if _staged.get() is not None:
        _staged.get().append((files, place))
    return spark.read.schema(df.schema).parquet(path)


#: A staged table of ids is broadcast up to so many rows (some tens of MB); a larger one is joined by a shuffle.
MAX_BROADCAST_ROWS = 1_000_000


def few_or_shuffled(ids: DataFrame) -> DataFrame:
    """Mark a staged table of a few numbers per row for broadcast when its measured size allows it."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_ROWS else ids


def once_each(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated rows: of rows with one doc_id and text one stays. Only repeated rows are shuffled; rows without a doc_id stay."""
    again = docs.filter("doc_id is not null").groupBy("doc_id", F.xxhash64("text").alias("mark")).agg(F.count("*").alias("n")).filter("n > 1")
    again = staged(again.drop("n"), "repeated-rows")
    if again.isEmpty():
        return docs
    same = (docs["doc_id"] == again["doc_id"]) & (F.xxhash64(docs["text"]) == again["mark"])
    return docs.join(again, same, "left_anti").union(docs.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
