"""The corpus pipeline from end to end."""

from __future__ import annotations

import corpus_pipeline
from marquee.llm import simhash
from marquee.sources.tables import keep


def test_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = keep(stage(spark, docs, small_dir), "stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] >= counts[3] > 0
    encoded = corpus_pipeline.piece_encoding(spark, docs, small_dir).collect()
    assert len(encoded) == counts[4] and all(r.lossless for r in encoded)
    assert corpus_pipeline.run(spark, small_dir).count() == len(encoded)


def test_near_dedup_broadcasts_no_search_keys(spark, small_dir, monkeypatch):
    plans, grouped = [], simhash.connected_components

    def planned(links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return grouped(links)

    monkeypatch.setattr(simhash, "connected_components", planned)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert 0 < corpus_pipeline.near_dedup(spark, docs, small_dir).count() <= docs.count()
    assert len(plans) == 1 and "SortMergeJoin" in plans[0] and "Broadcast" not in plans[0]
