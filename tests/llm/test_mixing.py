"""Targets against step-by-step resharing; samples against what they promise."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from marquee.llm.mixing import cycled_weights, mix, running_text, source_mix, targets


def reshared(sizes, weights, total, limit):
    """Deal out by weight, cap, and deal the excess out again."""
    full, open_ = {}, set(sizes)
    while True:
        left = total - sum(full.values())
        weight = sum(weights[s] for s in open_)
        over = {s for s in open_ if left * weights[s] / weight > limit * sizes[s]}
        if not over:
            return full | {s: left * weights[s] / weight for s in open_}
        full |= {s: limit * sizes[s] for s in over}
        open_ -= over


def test_targets(spark):
    rng = random.Random(2)
    for n in (1, 4, 23):
        sizes = {f"s{i:02d}": rng.choice((0, 5, 100, 1000, 50_000)) + i for i in range(n)}
        weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes))}
        rows = [(s, weights[s], sizes[s]) for s in sizes]
        found = {r.source: r.target for r in targets(spark.createDataFrame(rows, "source string, weight int, source_size long"), 1.5, 2).collect()}
        expected = reshared(sizes, weights, 1.5 * sum(sizes.values()), 2)
        assert all(abs(found[s] - expected[s]) < 1e-6 * (1 + expected[s]) for s in sizes)


def test_source_mix(spark, mid_dir):
    rows = source_mix(spark, mid_dir).collect()
    again = source_mix(spark, mid_dir).collect()
    assert sorted(rows) == sorted(again)
    assert len(rows) == spark.read.parquet(f"{mid_dir}/documents.parquet").count()
    taken, target = defaultdict(int), {}
    for r in rows:
        assert r.size == 0 or r.taken in (0, r.size, 2 * r.size)
        taken[r.source] += r.taken
        target[r.source] = r.target
    # Fifty documents to a source: the last one taken leaves a small gap.
    assert all(abs(taken[s] - target[s]) <= 0.03 * target[s] for s in target)


def test_preference_and_odd_rows(spark):
    rows = [(i, "w " * 10, "a", float(i % 2) * 9 + 1, "x") for i in range(2000)]
    rows += [(None, "some more words", None, None, None), (1, None, "b", None, None), (2, "", None, 1.0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, liking double, size string")
    out = mix(docs, cycled_weights(docs), share=0.3, preference=F.col("liking"))
    assert out.columns == docs.columns
    taken = [r.liking for r in out.where(F.col("source") == "a").collect()]
    assert abs(len(taken) - 600) <= 1
    assert taken.count(10.0) > 5 * taken.count(1.0)
    assert mix(docs.limit(0), cycled_weights(docs.limit(0))).count() == 0


def test_running_text_is_preferred(spark):
    texts = {"prose": "word " * 20, "list": "word\n" * 20}
    docs = spark.createDataFrame([(i, texts[kind], "s", kind) for kind in texts for i in range(1000)], "doc_id long, text string, source string, kind string")
    preference = running_text(F.col("text"))
    taken = [r.kind for r in mix(docs, cycled_weights(docs), share=0.4, preference=preference).collect()]
    assert abs(len(taken) - 800) <= 1
    assert taken.count("prose") > 5 * taken.count("list") > 0
    odd = spark.createDataFrame([(None,), ("",), ("\n\n",), ("a b\nc d",), ("w " * 99,)], "text string")
    assert [r.p for r in odd.select(preference.alias("p")).collect()] == [1.0, 1.0, 1.0, 2.0, 20.0]


def test_source_mix_prefers_running_text(spark, mid_dir):
    """Of sources that give a part of their documents, those taken have longer lines."""
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", running_text(F.col("text")).alias("preference"))
    sampled = source_mix(spark, mid_dir).where("size > 0 AND target < 2 * source_size").join(docs, "doc_id")
    extra = F.col("taken") / F.col("size") > F.floor(F.col("target") / F.col("source_size"))
    means = {r.extra: r.mean for r in sampled.groupBy(extra.alias("extra")).agg(F.avg("preference").alias("mean")).collect()}
    assert means[True] > means[False]
