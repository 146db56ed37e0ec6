"""Mixing sources to target weights by Pareto order sampling.

Every source has a weight; together they fill a total number of words. No source
gives more than ``max_copies`` times its own words: what is beyond that is shared
among the others by weight, until no source is above its limit.

A source whose target is, say, 1.3 times its words first gives every document
once: those copies are certain. The last 0.3 are a sample of fixed size without
replacement. Each document has an inclusion probability, and documents are ranked by
random odds divided by inclusion odds, smallest first (Pareto order sampling); the
sample is the start of that order, as long as it fits into the words left. One
last document, the one whose size comes closest, fills the gap that remains.

The start of the order is found without sorting a source: word counts are summed
in as many buckets of the order as the root of the number of documents, and only the
bucket in which the target falls is looked at row by row. The result is a small
plan with one row per source, from which every document knows its own number
of copies. Random odds come from a hash of the seed, the id and the text, so
reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.joins import sized
from marquee.llm.words import documents, n_words
from marquee.sources.tables import keep


def _rows(docs: DataFrame, doc_id: str, source: str, text: str, preference: Column | None) -> list[Column]:
    """What the plan knows a document by: source, id, hash of the text, preference."""
    preferred = F.lit(1.0) if preference is None else F.greatest(F.coalesce(preference.cast("double"), F.lit(0.0)), F.lit(1e-6))
    return [F.col(source).alias("source"), F.col(doc_id).alias("id"), F.xxhash64(text).alias("copy"), preferred.alias("preference")]


def running_text(text: Column, most: int = 20) -> Column:
    """Words per line, from 1 to ``most``: a preference for running text over menus,
    lists and tables. A null text has 1."""
    lines = 1 + F.length(text) - F.length(F.replace(text, F.lit("\n")))
    return F.greatest(F.lit(1.0), F.least(F.lit(float(most)), F.coalesce(n_words(text) / lines, F.lit(1.0))))


def targets(sizes: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Words each source should give. ``sizes`` has one row per source with its
    ``weight`` and ``source_size``; ``share`` is the total as a part of all words.

    In the order of limit to weight, sources fill up one after the other, and what
    those above leave is dealt out by weight among the rest.
    """
    limit = (max_copies * F.col("source_size")).cast("double")
    every = Window.partitionBy()
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    total = share * F.sum("source_size").over(every)
    above = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (total - above) / rest
    levels = sizes.withColumn("level", level).withColumn("limit", limit)
    open_level = F.max(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))).over(every)
    return levels.withColumn(
        "target", F.least(F.col("limit"), F.coalesce(open_level * F.col("weight"), F.col("limit")))
    ).drop("level", "limit")


def _place(seed: int) -> Column:
    """A document's place in its source's order, from 0 to 1: r / (1 + r) for
    r, its random odds over its inclusion odds."""
    random = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "copy"), 11) + 0.5) / float(1 << 53)
    chance = F.least(F.col("part") * F.col("preference") / F.col("mean_preference"), F.lit(0.999999))
    ratio = (random / (1 - random)) / (chance / (1 - chance))
    return F.when(F.col("part") > 0, ratio / (1 + ratio))


def _of_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    return rows.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")


def plan_mix(rows: DataFrame, weights: DataFrame, share: float, max_copies: int, seed: int) -> DataFrame:
    """One row per source: its ``target``, the ``whole`` copies every document gives,
    and where its sample ends (``cut``, the last document by rank, and ``filler``).

    ``rows`` has source, id, copy, preference and size; ``weights`` source and weight.
    """
    sums = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"), F.sum(F.col("size") * F.col("preference")).alias("preferred")
    )
    weighted = keep(_of_source(sums, weights), "source_sizes")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    shares = keep(
        targets(weighted, share, max_copies)
        .withColumn("whole", F.floor(rate))
        .withColumn("part", rate - F.floor(rate))
        .withColumn("left_over", F.col("target") - F.floor(rate) * F.col("source_size"))
        .withColumn("mean_preference", F.when(F.col("source_size") > 0, F.col("preferred") / F.col("source_size")).otherwise(F.lit(1.0)))
        .drop("preferred"),
        "source_targets",
    )
    shares = sized(shares, "source_shares")
    buckets = F.ceil(F.sqrt("n"))
    ranked = _of_source(rows, shares).withColumn("place", _place(seed)).where("place IS NOT NULL")
    ranked = ranked.withColumn("bucket", F.floor(F.col("place") * buckets)).select(
        "source", "left_over", "bucket", "size", F.struct("place", "id", "copy").alias("rank")
    )
    upto = Window.partitionBy("source").orderBy("bucket")
    ends = (
        ranked.groupBy("source", "left_over", "bucket")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.sum("words").over(upto) - F.col("words"))
        .where((F.col("before") <= F.col("left_over")) & (F.col("before") + F.col("words") > F.col("left_over")))
        .groupBy("source")
        .agg(F.min(F.struct("bucket", "before")).alias("end"))
    )
    ends = sized(ends.select("source", F.col("end.bucket").alias("end_bucket"), F.col("end.before").alias("before")), "sample_ends")
    within = Window.partitionBy("source").orderBy("rank")
    last = (
        _of_source(ranked, ends)
        .where(F.col("bucket") == F.col("end_bucket"))
        .withColumn("total", F.col("before") + F.sum("size").over(within))
    )
    fits = F.col("total") <= F.col("left_over")
    cuts = last.groupBy("source", "left_over", "end_bucket").agg(
        F.max(F.when(fits, F.col("rank"))).alias("cut"), F.coalesce(F.max(F.when(fits, F.col("total"))), F.min("before")).alias("given")
    )
    cuts = sized(cuts.select("source", "end_bucket", "cut", (F.col("left_over") - F.col("given")).alias("gap")), "sample_cuts")
    off = F.abs(F.col("size") - F.col("gap"))
    beyond = _of_source(ranked, cuts).where(~_sampled() & (off < F.col("gap")))
    fillers = sized(beyond.groupBy("source").agg(F.min(F.struct(off.alias("off"), "rank")).alias("best")), "sample_fillers")
    fillers = fillers.select(F.col("source").alias("filled"), F.col("best.rank").alias("filler"))
    planned = shares.join(cuts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
    return sized(planned.join(fillers, F.col("source").eqNullSafe(F.col("filled")), "left").drop("filled"), "mix_plan")


def _sampled() -> Column:
    """Whether a ranked document lies before its source's cut. Without a cut in
    the last bucket the sample ends with the bucket before; without a last
    bucket the whole source fits."""
    before = F.col("bucket") < F.col("end_bucket")
    return F.when(F.col("end_bucket").isNull(), F.lit(True)).otherwise(
        before | ((F.col("bucket") == F.col("end_bucket")) & F.coalesce(F.col("rank") <= F.col("cut"), F.lit(False)))
    )


def _copies(rows: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Adds to each row the number of copies the mix takes of it."""
    ranked = (
        _of_source(rows, plan)
        .withColumn("place", _place(seed))
        .withColumn("bucket", F.floor(F.col("place") * F.ceil(F.sqrt("n"))))
        .withColumn("rank", F.struct("place", "id", "copy"))
    )
    extra = F.col("place").isNotNull() & (_sampled() | F.coalesce(F.col("rank") == F.col("filler"), F.lit(False)))
    return ranked.withColumn("copies", F.col("whole") + extra.cast("long"))


def sized_rows(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", preference: Column | None = None) -> DataFrame:
    """The documents as the plan sees them, with their number of words."""
    return keep(docs.select(*_rows(docs, doc_id, source, text, preference), n_words(F.col(text)).alias("size")), "document_sizes")


def mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    preference: Column | None = None,
) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it.

    ``weights`` has one row per source (``source``, ``weight`` above 0); sources
    without a weight are left out. ``preference`` may be a number for each
    row: within a source, documents are then sampled in proportion to it. A null source
    is a source of its own. Documents without words have size 0 and come along
    with their source's whole copies. Rows alike in id and text are taken alike.
    """
    plan = plan_mix(sized_rows(docs, doc_id, source, text, preference), weights, share, max_copies, seed)
    rows = docs.select(F.struct("*").alias("doc"), *_rows(docs, doc_id, source, text, preference))
    taken = _copies(rows, plan, seed).where("copies > 0")
    return taken.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def cycled_weights(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), source: str = "source") -> DataFrame:
    """Weights dealt in turn to the sources in code point order, null last."""
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), (number % len(weights)).cast("int"))
    return keep(docs.select(F.col(source).alias("source")).distinct().select("source", weight.alias("weight")), "weights")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all ``documents`` takes from each of them, when running
    text is preferred."""
    docs = documents(spark, tables_dir)
    rows = sized_rows(docs, preference=running_text(F.col("text")))
    plan = plan_mix(rows, cycled_weights(docs), share=1.5, max_copies=2, seed=0)
    return _copies(rows, plan, seed=0).select(
        F.col("id").alias("doc_id"), "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
