"""Merged tables cost what a batch costs, and every merging or appending stream resumes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marquee.plans import inputs, streams
from marquee.sources.merged import MergedTable


def highest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def test_small_batches_do_not_rewrite_the_table(spark, tmp_folder):
    table = MergedTable(spark, tmp_folder, "k BIGINT, v BIGINT", highest, most_parts=6)
    assert table.read().count() == 0
    many = spark.range(100_000).select(F.col("id").alias("k"), F.lit(0).cast("long").alias("v"))
    table.add(many, 0)
    table.add(many, 1)
    assert table.whole.versions() == [2]
    for batch in range(2, 9):
        table.add(spark.createDataFrame([(batch, batch), (1, -1), (200_000, 1)], "k BIGINT, v BIGINT"), batch)
        # Six parts are merged, and not before.
        assert table.whole.versions() == ([2] if batch < 7 else [2, 8])
    table.add(many.withColumn("v", F.lit(99).cast("long")), 8)
    assert table.read().count() == 100_001
    assert {tuple(r) for r in table.read().where("v > 0").collect()} == {(b, b) for b in range(2, 9)} | {(200_000, 1)}


def test_stop_before_the_parts_are_merged(spark, tmp_folder, monkeypatch):
    rows = [spark.createDataFrame([(1, v), (v, v)], "k BIGINT, v BIGINT") for v in (5, 7, 6)]
    table = MergedTable(spark, tmp_folder, "k BIGINT, v BIGINT", highest)
    table.add(rows[0], 0)
    with monkeypatch.context() as stopped:
        stopped.setattr(table, "_compact", lambda: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.add(rows[1], 1)
    for batch in (1, 2):
        table.add(rows[batch], batch)
    assert {tuple(r) for r in table.read().collect()} == {(1, 7), (5, 5), (6, 6), (7, 7)}


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (streams.late_listings_stream, "listing_records"),
        (streams.listing_arrivals_hourly, "listing_records"),
        (streams.current_listings_stream, "listing_records"),
        (streams.schedule_stream, "listing_records"),
        (streams.forecast_stream_latest, "forecast_records"),
        (streams.page_stream_records, "listing_pages"),
    ],
)
def test_streams_resume(spark, small_dir, tmp_folder, query, table):
    """Half of the files land, the stream runs twice, then the others land."""
    landing, out = f"{tmp_folder}/landing", f"{tmp_folder}/out"
    os.makedirs(landing)
    for name in {"forecast_records", "holiday_responses"} - {table}:
        os.symlink(f"{small_dir}/{name}.parquet", f"{landing}/{name}.parquet")
    rows = inputs.landed(spark, small_dir).read(table, declared=False)
    key = F.pmod(F.xxhash64("fetched_at", *[c for c in ("id", "city", "page") if c in rows.columns]), F.lit(4))
    for number in range(4):
        if number == 2:
            first = query(spark, landing, out).count()
            assert query(spark, landing, out).count() == first
        rows.where(key == number).write.parquet(f"{landing}/{table}_{number}.parquet")
    resumed, once = query(spark, landing, out), query(spark, small_dir)
    assert sorted(map(repr, resumed.collect())) == sorted(map(repr, once.collect()))
    assert once.count() >= first
