"""Quality rules: counts of each text, and lines that too many documents of a host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.common import WORD, bound, documents, few_or_shuffled, staged, words

#: A line is boilerplate when more than MAX_DOCS distinct texts of its host hold it, however large the host is.
MAX_DOCS = 10
#: A document is depleted when less than this share of the characters in its lines is left without them.
MIN_LEFT = 0.2

SYMBOLS = r"[#*$%&|<>]"


def repeated_window_words(tokens: Column, window: int = 3) -> Column:
    """Number of words that lie in a window of ``window`` words which the array holds twice or more."""
    ids = F.when(F.size(tokens) >= window, F.transform(tokens, lambda w: F.xxhash64(w)))
    hashes = bound(ids, lambda h: F.transform(
        F.slice(h, 1, F.size(h) - (window - 1)), lambda a, i: F.xxhash64(a, *[F.get(h, i + j) for j in range(1, window)])))

    def starts(ordered: Column) -> Column:
        same = lambda a, i: F.coalesce(a["h"] == F.get(ordered, i)["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, lambda a, i: same(a, i - 1) | same(a, i + 1)), lambda a: a["i"]))

    def covered(at: Column) -> Column:
        step = F.transform(at, lambda p, i: F.least(F.coalesce(F.get(at, i + 1) - p, F.lit(window)), F.lit(window)))
        return F.aggregate(step, F.lit(0), lambda a, b: a + b)

    def count(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = F.size(F.array_distinct(found)) < F.size(found)
        return F.when(repeated, bound(bound(ordered, starts), covered)).otherwise(0)

    return F.coalesce(bound(hashes, count), F.lit(0)).cast("bigint")


def normalised(line: Column) -> Column:
    """Lower case, every digit 0, runs of white space squeezed: lines that differ only there are one line."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"[0-9]", "0"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def lines(text: Column) -> Column:
    """The lines of ``text`` that have a word."""
    return F.filter(F.split(text, "\n", -1), lambda x: x.rlike(WORD))


def text_counts(docs: DataFrame) -> DataFrame:
    """Per row its counts, beside host, text and the text's hash."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.col("source").alias("host"), F.col("text").alias("original"), text.alias("text"))
    rows = rows.withColumn("tokens", words(F.col("text"))).withColumn("lines", lines(F.col("text")))
    return rows.select(
        "doc_id", "host", F.col("original").alias("text"),
        F.size("tokens").cast("bigint").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("bigint").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_window_words(F.col("tokens")).alias("n_repeat_words"),
        F.xxhash64("text").alias("text_hash"),
    )


def common_lines(docs: DataFrame, max_docs: int = MAX_DOCS) -> DataFrame:
    """Per host (``of``) and text (``in_text``, its hash) the hashes of the boilerplate lines in it.

    Copies of one text count once, so a much-copied document does not make its own lines common.
    Pairs of line and text are made distinct before they are counted, so a line that
    is everywhere is spread over all tasks and then summed in part.
    """
    hashes = F.array_distinct(F.transform(lines(F.col("text")), lambda x: F.xxhash64(normalised(x))))
    held = docs.filter("text is not null").select(F.col("source").alias("of"), F.xxhash64("text").alias("in_text"), F.explode(hashes).alias("line"))
    held = staged(held.distinct(), "text-lines")
    seen = held.groupBy("of", "line").agg(F.count("*").alias("texts")).filter(F.col("texts") > max_docs)
    seen = few_or_shuffled(staged(seen.select(F.col("of").alias("host"), F.col("line").alias("common")), "common-lines"))
    return (
        held.join(seen, F.col("of").eqNullSafe(F.col("host")) & (F.col("line") == F.col("common")), "left_semi")
        .groupBy("of", "in_text").agg(F.collect_list("line").alias("common"))
    )


def judged(docs: DataFrame, min_left: float = MIN_LEFT) -> DataFrame:
    """Counts of every document, the verdict of the rules, and its text without boilerplate lines (``clean_text``)."""
    here = F.col("host").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("in_text"))
    own = F.filter(F.split("text", "\n", -1), lambda x: ~F.array_contains("common", F.xxhash64(normalised(x))))
    chars = lambda text: F.aggregate(lines(F.col(text)), F.lit(0).cast("bigint"), lambda a, x: a + F.length(x))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    some = F.col("common").isNotNull()
    return (
        text_counts(docs).join(common_lines(docs), here, "left")
        .withColumn("clean_text", F.when(some, F.array_join(own, "\n")).otherwise(F.col("text")))
        .withColumn("line_chars", F.when(some, chars("text")).otherwise(0))
        .withColumn("removed_chars", F.when(some, F.col("line_chars") - chars("clean_text")).otherwise(0))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("removed_chars") <= F.lit(1 - min_left) * F.col("line_chars")))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "removed_chars",
                "base_failed", "kept", "clean_text")
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by its own counts and by the lines it shares with others of its source, and remove those lines.

    Null and empty texts have no words and fail. Null sources are one host. Repeated rows are
    judged alike. An empty table gives an empty result.
    """
    return judged(documents(spark, data_dir))
