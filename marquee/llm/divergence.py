"""How far the sources of each language differ in their use of words.

A term is a run of ASCII letters and characters beyond ASCII, with A-Z in lower case.
Every language keeps the terms found in enough of its documents. A source's share of
a term is compared with the share in every other source of the language, which shows
sources with a vocabulary of their own, and with the share in the whole language,
which shows the terms that set a source apart.

Terms are counted inside tasks on whole stretches of bytes. They are packed by length:
up to eight bytes make one 64-bit number, up to sixteen make two, and these are sorted
by radix, sixteen bits at a time, and counted in runs. Longer terms are sorted as bytes,
in buckets of like length. Only counts per source and term are shuffled. All shares are
whole numbers, so results do not depend on the order of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.slabs import slabs, text_bytes
from marquee.llm.words import documents
from marquee.sources.tables import keep

SCALE = 1_000_000_000
#: Cells of a table of sources by terms that one task compares at a time.
BLOCK_CELLS = 1_000_000

_IN_TERM = np.zeros(256, bool)
_IN_TERM[0x80:] = _IN_TERM[ord("A") : ord("Z") + 1] = _IN_TERM[ord("a") : ord("z") + 1] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += ord("a") - ord("A")


def find_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the terms of texts start, how long they are, and the text each is in."""
    inside = _IN_TERM[data]
    before = np.concatenate(([False], inside[:-1]))
    before[offsets[offsets < len(data)]] = False
    after = np.concatenate((inside[1:], [False]))
    after[offsets[offsets > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    lengths = np.flatnonzero(inside & ~after) + 1 - starts
    return starts, lengths, np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))


def pack(lowered: np.ndarray, starts: np.ndarray, lengths: np.ndarray, words: int) -> list[np.ndarray]:
    """Terms of up to ``8 * words`` bytes as that many 64-bit numbers, first bytes highest,
    with zeros after the end. ``lowered`` must go on for as many bytes after the last term."""
    anywhere = np.ndarray(len(lowered) - 7, ">u8", lowered, 0, (1,))
    packed = []
    for i in range(words):
        empty = (8 * np.clip(8 * (i + 1) - lengths, 0, 8)).astype(np.uint64)
        word = anywhere[starts + 8 * i].astype(np.uint64)
        packed.append(np.where(empty == 64, np.uint64(0), word >> (empty % np.uint64(64)) << (empty % np.uint64(64))))
    return packed


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of numbers made of several 64-bit words, highest first."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if digit.any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def count_terms(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """Terms of each group of texts, in parts: the group, the term, how often it occurs
    and in how many texts. Texts of a group must follow one another."""
    starts, lengths, docs = find_terms(data, offsets)
    widths = np.where(lengths <= 8, 8, 1 << np.ceil(np.log2(np.maximum(lengths, 9))).astype(np.int64))
    lowered = np.concatenate((_LOWER[data], np.zeros(int(widths.max(initial=8)) + 8, np.uint8)))
    for width in np.unique(widths).tolist():
        some = np.flatnonzero(widths == width)
        at, size, doc = starts[some], lengths[some], docs[some]
        if width <= 16:
            words = pack(lowered, at, size, width // 8)
            order = radix_order(words)
            words = [w[order] for w in words]
            other = np.logical_or.reduce([w[1:] != w[:-1] for w in words])
            spelled = np.stack(words, 1).astype(">u8").view(np.uint8)
        else:
            spelled = lowered[at[:, None] + np.arange(width)]
            spelled[np.arange(width) >= size[:, None]] = 0
            order = np.argsort(spelled.view(f"S{width}").ravel(), kind="stable")
            spelled = spelled[order]
            other = (spelled[1:] != spelled[:-1]).any(1)
        doc = doc[order]
        other |= groups[doc[1:]] != groups[doc[:-1]]
        rows = np.flatnonzero(np.concatenate(([True], other)))
        new_text = np.concatenate(([True], other | (doc[1:] != doc[:-1])))
        spelled = spelled[rows]
        ends = np.concatenate(([0], np.cumsum(size[order][rows]))).astype(np.int32)
        terms = pa.StringArray.from_buffers(len(rows), pa.py_buffer(ends), pa.py_buffer(spelled[spelled != 0]))
        yield groups[doc[rows]], terms, np.diff(np.append(rows, len(doc))), np.add.reduceat(new_text, rows, dtype=np.int64)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["lang", "source", "term", "n", "docs"]
    for slab in slabs(batches):
        numbers: dict[tuple[str, str], int] = {}
        keys = zip(slab.column("lang").to_pylist(), slab.column("source").to_pylist())
        groups = np.array([numbers.setdefault(key, len(numbers)) for key in keys])
        order = np.argsort(groups, kind="stable")
        langs, sources = (pa.array(c, pa.string()) for c in zip(*numbers))
        none = pa.array(np.zeros(len(numbers), np.int64))
        # The empty term stands for the group itself, which may have no terms.
        yield pa.RecordBatch.from_arrays([langs, sources, pa.array([""] * len(numbers)), none, none], names)
        for group, terms, n, docs in count_terms(*text_bytes(slab.column("text").take(pa.array(order))), groups[order]):
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(group)), sources.take(pa.array(group)), terms, pa.array(n), pa.array(docs)], names)


def kept_terms(docs: DataFrame, min_docs: int, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """How often each source has the terms its language keeps: ``lang``, ``source``,
    ``term``, ``n`` and ``lang_n``, the count in the whole language. A row with an empty
    term stands for each source."""
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    # Counts come already summed from the tasks. Dealt by language and term, they meet once
    # for the sums by source and for those by language.
    counts = named.mapInArrow(_count_batches, "lang string, source string, term string, n long, docs long").repartition("lang", "term")
    by_source = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    totals = by_source.select("lang", "source", "term", "n", F.sum("n").over(term).alias("lang_n"), F.sum("docs").over(term).alias("lang_docs"))
    return totals.where((F.col("lang_docs") >= min_docs) | (F.col("term") == "")).drop("lang_docs")


def share(count: Column, total: str) -> Column:
    """A count as a share of ``total`` in billionths, 1 at least; each of the ``n_terms``
    terms counts as met twice more, so that none has no share."""
    of = F.nullif(F.col(total) + 2 * F.col("n_terms"), F.lit(0))
    return F.call_function("div", (count + 2).cast("decimal(20,0)") * F.lit(SCALE), of.cast("decimal(20,0)")) + 1


def distance(p: Column, q: Column) -> Column:
    """How far two shares lie apart."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compare_sources(block: pa.Table) -> pa.Table:
    """Sums of distances between all sources of a language over a block of terms."""
    base = block.filter(block["term"].is_null())
    names = base["source"].combine_chunks()
    numbers = {name: i for i, name in enumerate(names.to_pylist())}
    rows = block.filter(block["term"].is_valid())
    terms = rows["term"].combine_chunks().dictionary_encode()
    table = np.repeat(base["p"].fill_null(0).to_numpy()[:, None], len(terms.dictionary), axis=1)
    table[[numbers[s] for s in rows["source"].to_pylist()], terms.indices.to_numpy()] = rows["p"].to_numpy()
    sums = [((table - own) ** 2 // (table + own)).sum(1) for own in table]
    n = len(numbers)
    of, to = np.repeat(np.arange(n), n), np.tile(np.arange(n), n)
    lang = pa.array([base["lang"][0].as_py()] * (n * n), pa.string())
    return pa.table([lang, names.take(pa.array(of)), names.take(pa.array(to)), pa.array(np.concatenate(sums).astype(np.int64))], ["lang", "source", "item", "value"])


def divergence(docs: DataFrame, min_docs: int = 10, top: int = 10, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Distances between sources, and the terms that set each source apart.

    Columns: ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, by
    falling value from 1. Part ``pair`` has a row for every other source of the language;
    its value is the sum over all terms found in ``min_docs`` documents of the language.
    Part ``term`` has up to ``top`` terms that the source uses more than its language.

    Null texts, languages and sources count as empty; a source without terms is compared
    like any other; repeated rows are documents of their own; an empty table gives no
    rows. Other columns of ``docs`` are ignored.
    """
    kept = keep(kept_terms(docs, min_docs, text, lang, source), "term_counts")
    by_source = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    terms = kept.where("term <> ''").groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n")).groupBy("lang").agg(F.count("*").alias("n_terms"))
    by_lang = by_source.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.count("*").alias("n_sources")).join(terms, "lang", "left").fillna(0, ["n_terms"])
    sources = keep(by_source.join(by_lang, "lang"), "source_totals")

    # As many terms in a block as there are sources, at least, so that sums are no more than counts.
    in_block = F.greatest(F.lit(BLOCK_CELLS) / F.col("n_sources"), F.col("n_sources"))
    sources = sources.withColumn("blocks", (1 + F.col("n_terms") / in_block).cast("int"))
    shares = kept.where("term <> ''").join(sources, ["lang", "source"]).withColumn("p", share(F.col("n"), "total"))
    base = sources.select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", F.lit(None).cast("string").alias("term"), share(F.lit(0), "total").alias("p")
    )
    rows = base.union(shares.select("lang", F.pmod(F.hash("term"), "blocks").alias("block"), "source", "term", "p"))
    sums = rows.groupBy("lang", "block").applyInArrow(_compare_sources, "lang string, source string, item string, value long")
    pairs = sums.where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    more = shares.withColumn("q", share(F.col("lang_n"), "lang_total")).where("n > 0 AND p > q")
    telling = more.select("lang", "source", F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    ranked = pairs.select("*", F.lit("pair").alias("part"), rank).select(columns)
    return ranked.union(telling.select("*", F.lit("term").alias("part"), rank).where(F.col("rank") <= top).select(columns))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of ``documents``, and their telling terms."""
    return divergence(documents(spark, tables_dir))
