"""Quality rules: word statistics of each text, and lines a host repeats.

Two kinds of rules judge a document. The base rules look at its text alone: too
few words, or too many words inside repeated five-word windows. The second
kind compares documents: lines are normalised and hashed, and for each host
(source) the distinct documents that hold a line are counted. Lines in more
documents than the limit are page furniture, such as menus and footers; they are
removed, and a document that loses most of its words that way is rejected.

Copies of one text count as one document, so a popular article does not turn its
own lines into furniture. The limit is a share of the host's documents with a
floor, so it means the same for a small host and for a large one, and it bounds
the lines kept for a host: no more than a document's mean number of lines
divided by the share.

Everything runs as DataFrame expressions. The texts are never shuffled unless the
table of removed lines outgrows a broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import BLANKS, documents, let, lines, n_words, normal_line, words
from marquee.sources.tables import keep

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5


@dataclass(frozen=True)
class Limits:
    """Thresholds of the rules.

    ``min_words``: fewest words of a document, before and after lines are
    removed. ``max_repeated``: most words in repeated windows, in percent.
    ``host_share`` and ``host_documents``: a line goes when it is in more than
    this share of the host's distinct documents and in more than this number
    of them. ``min_left``: smallest share of words that must be left.
    """

    min_words: int = 10
    max_repeated: int = 20
    host_share: float = 0.05
    host_documents: int = 20
    min_left: float = 0.5


def repeated_window_words(found: Column) -> Column:
    """Words inside windows of five words that occur twice or more."""

    def hashes(ws: Column) -> Column:
        starts = F.slice(ws, 1, F.size(ws) - (WINDOW - 1))
        return F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(ws, F.try_add(i, F.lit(k))) for k in range(1, WINDOW)]))

    def covered(hs: Column) -> Column:
        ranked = F.sort_array(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            again = F.filter(
                s,
                lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)),
            )
            return F.sort_array(F.transform(again, lambda x: x["i"]))

        def width(p: Column) -> Column:
            steps = F.transform(p, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - i, F.lit(WINDOW))))
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        return let(let(ranked, starts), width)

    def measure(hs: Column) -> Column:
        return F.when(F.size(F.array_distinct(hs)) == F.size(hs), F.lit(0)).otherwise(covered(hs))

    windows = let(found, lambda ws: let(hashes(ws), measure))
    return F.when(F.size(found) <= WINDOW, F.lit(0)).otherwise(windows).cast("long")


def _measured(docs: DataFrame, text: str, host: str) -> DataFrame:
    """The row in one struct ``doc``, so that its column names cannot clash with
    those added here, with its text, host and word measures."""
    body = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(
        F.struct("*").alias("doc"), body.alias("text"), F.col(host).alias("host"), words(F.col(text)).alias("words")
    )
    full = F.filter(lines(F.col("text")), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    return split.select(
        "doc",
        "text",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
    )


def _line_hashes(text: Column) -> Column:
    """Hashes of a text's normalised lines, in order; null for blank lines."""
    return F.transform(lines(text), lambda x: let(normal_line(x), lambda n: F.when(n != "", F.xxhash64(n))))


def host_lines(docs: DataFrame, text: str = "text", host: str = "source", limits: Limits = Limits()) -> DataFrame:
    """Lines to remove: one row per host with the array of their hashes."""
    copies = docs.select(
        F.col(host).alias("host"), F.xxhash64(text).alias("copy"), F.array_distinct(_line_hashes(F.col(text))).alias("lines")
    )
    # The null line stands for the document itself, which gives the host's total in the same pass.
    seen = copies.select(
        "host", "copy", F.explode(F.array_append(F.array_compact("lines"), F.lit(None).cast("long"))).alias("line")
    ).distinct()
    counts = keep(
        seen.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("line").isNull() | (F.col("n") > limits.host_documents)),
        "line_counts",
    )
    totals = counts.where("line IS NULL").select(F.col("host").alias("of"), F.col("n").alias("total"))
    frequent = counts.where("line IS NOT NULL").join(totals, F.col("host").eqNullSafe(F.col("of")))
    return keep(
        frequent.where(F.col("n") > limits.host_share * F.col("total")).groupBy("host").agg(F.collect_list("line").alias("removed")),
        "host_lines",
    )


def judge(docs: DataFrame, text: str = "text", host: str = "source", limits: Limits = Limits()) -> DataFrame:
    """Measures and verdict of every document.

    Columns: ``doc`` (the whole input row), ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``clean_text`` (without the host's repeated lines), ``n_clean_words`` and
    ``kept``. A null text counts as empty and fails; documents with a null host
    form one host of their own; repeated rows are all judged alike.
    """
    removed = host_lines(docs, text, host, limits).withColumnRenamed("host", "of")
    rows = _measured(docs, text, host).join(removed, F.col("host").eqNullSafe(F.col("of")), "left")

    def cleaned(gone: Column) -> Column:
        left = F.filter(lines(F.col("text")), lambda x: ~F.coalesce(F.array_contains(gone, F.xxhash64(normal_line(x))), F.lit(False)))
        return F.array_join(left, "\n")

    found = F.array_intersect(_line_hashes(F.col("text")), F.col("removed"))
    hit = F.when(F.col("removed").isNull(), F.lit(None)).otherwise(found)
    rows = rows.withColumn("hit", hit).withColumn(
        "clean_text", F.when(F.size("hit") > 0, let(F.col("hit"), cleaned)).otherwise(F.col("text"))
    )
    rows = rows.withColumn(
        "n_clean_words", F.when(F.size("hit") > 0, n_words(F.col("clean_text"))).otherwise(F.col("n_words"))
    )
    failed = (F.col("n_words") < limits.min_words) | (100 * F.col("n_repeat_words") > limits.max_repeated * F.col("n_words"))
    depleted = (F.col("n_clean_words") < limits.min_words) | (F.col("n_clean_words") < limits.min_left * F.col("n_words"))
    return rows.select(
        "doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "clean_text", "n_clean_words", (~failed & ~depleted).alias("kept"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document in ``documents``."""
    return judge(documents(spark, tables_dir).select("doc_id", "text", "source")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "n_clean_words", "kept"
    )
