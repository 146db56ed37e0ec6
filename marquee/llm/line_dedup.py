"""Line dedup: one copy of every line of a corpus, the earliest.

A line goes when an earlier one (by document id, then by place in the document)
has the same words, or, for lines of eight words and more, differs by one word
added, dropped or replaced. Case and spacing do not count.

Near lines are found through their deletion neighbourhoods. A line emits the hash
of itself and of every variant with one word deleted; lines within the bound share
a variant, and each meets the earliest line of every variant it has, never all of
them, so a template line filled in a million ways costs a million rows and not
their pairs. The edit distance of the two lines is then verified on their words.

Most lines have no near partner, so variants are made only where one is
possible: a single edit leaves the first or the last half of the shorter line as
it was, and lines that share neither half with another line are set aside first.
Until the last step, which joins the places of the lines kept to the
documents, only hashes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.joins import sized
from marquee.llm.words import BLANKS, documents, let, lines, normal_line
from marquee.sources.tables import keep

NEAR_WORDS = 8
PRIME = (1 << 61) - 1


def _places(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per line with words: its place and its text as written."""
    spread = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("copy"), F.posexplode(lines(F.col(text))).alias("line_no", "raw"))
    return spread.where(F.btrim("raw", F.lit(BLANKS)) != "").select(F.struct("id", "copy", "line_no").alias("place"), "raw")


def _line_key(line: Column) -> Column:
    return F.struct(F.xxhash64(line).alias("h"), F.hash(line).alias("g"))


def _halves(line: Column) -> Column:
    """Keys of the halves that a partner within one edit may share: first and
    last half, for a shorter line of as many words and of one fewer."""
    n = F.regexp_count(line, F.lit(" ")) + 1

    def half(shorter: Column, side: int) -> Column:
        return F.xxhash64(shorter, F.lit(side), F.call_function("substring_index", line, F.lit(" "), side * F.floor(shorter / 2).cast("int")))

    return let(n, lambda n: F.when(n >= NEAR_WORDS, F.array(*[half(n - less, side) for less in (0, 1) for side in (1, -1)])))


def _variants(ws: Column) -> Column:
    """Hashed keys of the line and its one-word deletions.

    A line's signature is the sum of the hashes of its neighbouring word pairs, so
    that deleting a word changes three terms only. Two kinds of key meet: a
    deletion with the same word number deleted (a replaced word), and a
    deletion with a whole line (an added or dropped word).
    """

    def pair(a: Column, b: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.coalesce(a, F.lit("")), F.coalesce(b, F.lit(" "))), 3)

    def keyed(pairs: Column) -> Column:
        total = F.aggregate(pairs, F.lit(0).cast("long"), lambda s, h: F.pmod(s + h, F.lit(PRIME)))

        def emit(total: Column) -> Column:
            def cut(i: Column) -> Column:
                joined = pair(F.get(ws, i - 1), F.get(ws, i + 1))
                return F.pmod(total - F.get(pairs, i) - F.get(pairs, i + 1) + joined, F.lit(PRIME))

            places = F.sequence(F.lit(0), F.size(ws) - 1)
            cuts = F.transform(places, lambda i: F.struct(i.alias("i"), cut(i).alias("s")))

            def key(whole: bool, *parts: Column) -> Column:
                return F.struct(F.xxhash64(*parts).alias("key"), F.lit(whole).alias("whole"))

            return let(
                cuts,
                lambda cs: F.concat(
                    F.array(key(True, F.lit(-1), total, F.size(ws))),
                    F.transform(cs, lambda c: key(False, F.lit(-1), c["s"], F.size(ws) - 1)),
                    F.transform(cs, lambda c: key(False, c["i"], c["s"], F.size(ws))),
                ),
            )

        return let(total, emit)

    return let(F.transform(F.sequence(F.lit(0), F.size(ws)), lambda i: pair(F.get(ws, i - 1), F.get(ws, i))), keyed)


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether two arrays of words differ by at most one word."""

    def judge(short: Column, long: Column) -> Column:
        same = F.transform(short, lambda w, i: w.eqNullSafe(F.get(long, i)))
        skip = F.when(F.size(short) == F.size(long), 1).otherwise(0)
        return let(
            F.array_position(same, F.lit(False)),
            lambda at: (at == 0)
            | (F.slice(short, at.cast("int") + skip, F.size(short)) == F.slice(long, at.cast("int") + 1, F.size(long))),
        )

    close = F.abs(F.size(a) - F.size(b)) <= 1
    return F.when(close, F.when(F.size(a) <= F.size(b), judge(a, b)).otherwise(judge(b, a))).otherwise(F.lit(False))


def _near_lines(docs: DataFrame, distinct: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Lines (their ``line`` keys) that have an earlier line within one edit."""
    halves = distinct.where("halves IS NOT NULL").select("line", "place", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line.h").alias("a"), F.max("line.h").alias("b")).where("a != b").select("half")
    possible = halves.join(sized(shared, "shared_halves"), "half").select("line", "place").distinct()
    wanted = sized(possible, "possible_lines")
    # Rows alike in id and text share their places, so a line may be met twice.
    texts = keep(
        _places(docs, doc_id, text)
        .join(wanted, "place")
        .select("line", "place", F.split(normal_line(F.col("raw")), " ").alias("words"))
        .dropDuplicates(["line"]),
        "line_texts",
    )
    variants = texts.select("line", "place", F.inline(_variants(F.col("words"))))
    earliest = F.struct("place", "line")
    groups = (
        variants.groupBy("key")
        .agg(
            F.min(F.when(F.col("whole"), earliest)).alias("uncut"),
            F.min(F.when(~F.col("whole"), earliest)).alias("cut"),
            F.min("line.h").alias("a"),
            F.max("line.h").alias("b"),
        )
        .where("a != b")
        .select("key", "uncut", "cut")
    )
    # With a whole line in the group, deletions are within one edit of that line only.
    partner = F.when(F.col("whole") | F.col("uncut").isNull(), F.col("cut")).otherwise(F.col("uncut"))
    met = (
        variants.join(sized(groups, "variant_groups"), "key")
        .select("line", "place", partner.alias("partner"))
        .where(F.col("partner.place") < F.col("place"))
        .select("line", F.col("partner.line").alias("other"))
        .distinct()
    )
    mine = texts.select("line", "words")
    theirs = texts.select(F.col("line").alias("other"), F.col("words").alias("other_words"))
    return met.join(mine, "line").join(theirs, "other").where(within_one_edit(F.col("words"), F.col("other_words"))).select("line").distinct()


def dedup_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with the lines it was first to bring.

    Columns: ``doc`` (the whole input row), ``clean_text``, ``n_lines`` (lines with
    words) and ``n_removed``. Blank lines stay. A null id comes before all others;
    rows alike in id and text are one document and keep the same lines; a null text
    stays null.
    """
    distinct = keep(
        _places(docs, doc_id, text)
        .select("place", normal_line(F.col("raw")).alias("normal"))
        .select(_line_key(F.col("normal")).alias("line"), "place", _halves(F.col("normal")).alias("halves"))
        .groupBy("line")
        .agg(F.min("place").alias("place"), F.any_value("halves").alias("halves")),
        "distinct_lines",
    )
    near = sized(_near_lines(docs, distinct, doc_id, text), "near_lines")
    first = (
        distinct.join(near, "line", "left_anti")
        .select("place.*")
        .groupBy("id", "copy")
        .agg(F.collect_list("line_no").alias("first"))
    )
    rows = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("row_id"), F.col(text).alias("text"), F.xxhash64(text).alias("row_copy"))
    joined = rows.join(first, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_copy") == F.col("copy")), "left")

    def rebuilt(all_lines: Column) -> Column:
        blank = F.filter(F.sequence(F.lit(0), F.size(all_lines) - 1), lambda i: F.btrim(F.get(all_lines, i), F.lit(BLANKS)) == "")

        def chosen(blank: Column) -> Column:
            left = F.sort_array(F.concat(blank, F.coalesce("first", F.array().cast("array<int>"))))
            full = F.size(all_lines) - F.size(blank)
            return F.struct(
                F.array_join(F.transform(left, lambda i: F.get(all_lines, i)), "\n").alias("text"),
                full.alias("n"),
                (F.size(all_lines) - F.size(left)).alias("gone"),
            )

        return let(blank, chosen)

    return joined.select("doc", "text", let(lines(F.col("text")), rebuilt).alias("new")).select(
        "doc",
        F.when(F.col("text").isNotNull(), F.col("new.text")).alias("clean_text"),
        F.col("new.n").cast("long").alias("n_lines"),
        F.col("new.gone").cast("long").alias("n_removed"),
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` with repeated lines removed across the corpus."""
    return dedup_lines(documents(spark, tables_dir).select("doc_id", "text")).select("doc.doc_id", "clean_text", "n_lines", "n_removed")
