"""Jobs and streams survive reruns, replays and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marquee.functions import utc_date
from marquee.operators.listings import clean_listings
from marquee.plans import backfill, inputs, jobs, merge, schedule, streams
from marquee.sources import schemas
from marquee.streaming import listings as lstreams
from marquee.streaming.sinks import append_to_table, run_until_done, upsert_batches
from marquee.streaming.sources import landed_stream


def _multiset(df):
    return sorted(map(repr, df.collect()))


def test_job_rerun_replaces_table(spark, small_dir, tmp_folder):
    out = os.path.join(tmp_folder, "listings")
    first = jobs.listings_job(spark, small_dir, out).count()
    second = jobs.listings_job(spark, small_dir, out).count()
    assert first == second == inputs.listings(spark, small_dir).count()


def test_merge_result_independent_of_batching_and_replay(spark, small_dir, tmp_folder):
    one = merge.current_listings_merge(spark, small_dir, os.path.join(tmp_folder, "a"), batches=1)
    many = merge.current_listings_merge(spark, small_dir, os.path.join(tmp_folder, "b"), batches=5)
    assert _multiset(one) == _multiset(many)
    table = merge.current_table(spark, os.path.join(tmp_folder, "b"))
    before = _multiset(table.read())
    table.add(inputs.listings(spark, small_dir).where(F.col("market") == 6))
    assert _multiset(table.read()) == before


def test_backfill_resumes_and_rewrites_interrupted_dates(spark, small_dir, tmp_folder):
    root = os.path.join(tmp_folder, "backfill")
    expected = _multiset(schedule.schedule(spark, small_dir))
    full = backfill.schedule_backfill(spark, small_dir, root, dates_per_job=40)
    assert _multiset(full) == expected
    # An interrupted run: a date's partition holds stray rows but the date
    # was never recorded as committed.
    dates = backfill.snapshot_dates(inputs.landed(spark, small_dir).listing_records)
    log = f"{root}/_committed"
    kept = [d for d in dates if d != dates[-1]]
    spark.createDataFrame([(d,) for d in kept], "snapshot_date DATE").coalesce(1).write.mode(
        "overwrite").parquet(log)
    stray = spark.read.parquet(f"{root}/schedule").where(F.col("snapshot_date") == dates[0]).limit(3)
    stray.drop("snapshot_date").write.mode("append").parquet(f"{root}/schedule/snapshot_date={dates[-1]}")
    resumed = backfill.schedule_backfill(spark, small_dir, root)
    assert _multiset(resumed) == expected
    again = backfill.schedule_backfill(spark, small_dir, root)
    assert _multiset(again) == expected


def _land_in_batches(spark, small_dir, folder):
    """Lay the landed records out as one file per landing day, as a landing
    folder would receive them."""
    raw = inputs.landed(spark, small_dir).listing_records
    days = sorted(r.d for r in raw.select(utc_date("landed_at").alias("d")).distinct().collect())
    for i, d in enumerate(days):
        part = raw.where(utc_date("landed_at") == d).coalesce(1)
        tmp = os.path.join(folder, f"_day{i:03d}")
        part.write.parquet(tmp)
        for name in os.listdir(tmp):
            if name.endswith(".parquet"):
                os.rename(os.path.join(tmp, name), os.path.join(folder, f"listing_records_{i:03d}.parquet"))
    return [f for f in sorted(os.listdir(folder)) if f.endswith(".parquet")]


def test_clean_stream_restarts_without_loss_or_duplicates(spark, small_dir, tmp_folder):
    landing = os.path.join(tmp_folder, "landing")
    os.makedirs(landing)
    staged = os.path.join(tmp_folder, "staged")
    os.makedirs(staged)
    files = _land_in_batches(spark, small_dir, staged)
    half = len(files) // 2
    out, ckpt = os.path.join(tmp_folder, "out"), os.path.join(tmp_folder, "ckpt")

    def run():
        stream = landed_stream(spark, f"{landing}/listing_records*.parquet", schemas.LISTING_RECORDS, 2)
        run_until_done(append_to_table(lstreams.clean_stream(stream), out, ckpt))

    for f in files[:half]:
        os.rename(os.path.join(staged, f), os.path.join(landing, f))
    run()
    run()
    for f in files[half:]:
        os.rename(os.path.join(staged, f), os.path.join(landing, f))
    run()
    expected = _multiset(clean_listings(inputs.landed(spark, small_dir).listing_records))
    assert _multiset(spark.read.parquet(out)) == expected


def test_current_stream_replay_and_out_of_order(spark, small_dir, tmp_folder):
    landing = os.path.join(tmp_folder, "landing")
    os.makedirs(landing)
    _land_in_batches(spark, small_dir, landing)
    table = merge.current_table(spark, os.path.join(tmp_folder, "current"))
    stream = lstreams.clean_stream(
        landed_stream(spark, f"{landing}/listing_records*.parquet", schemas.LISTING_RECORDS, 3))
    run_until_done(upsert_batches(stream, table.add, os.path.join(tmp_folder, "ckpt")))
    expected = _multiset(merge.current_listings_merge(spark, small_dir, os.path.join(tmp_folder, "m")))
    assert _multiset(table.read()) == expected
    last = table.parts.versions()[-1]
    table.add(inputs.listings(spark, small_dir).limit(0), last - 1)
    assert table.parts.versions()[-1] == last
    assert _multiset(table.read()) == expected


def test_dedupe_stream_across_restarts(spark, small_dir, tmp_folder):
    out = streams.listings_stream_dedupe(spark, small_dir, tmp_folder)
    again = streams.listings_stream_dedupe(spark, small_dir, tmp_folder)
    raw = inputs.landed(spark, small_dir).listing_records
    assert out.count() == again.count() == raw.distinct().count()


def test_dedupe_drops_repeats_arriving_after_a_restart(spark, small_dir, tmp_folder):
    landing = os.path.join(tmp_folder, "landing")
    os.makedirs(landing)
    staged = os.path.join(tmp_folder, "staged")
    os.makedirs(staged)
    files = _land_in_batches(spark, small_dir, staged)
    out, ckpt = os.path.join(tmp_folder, "out"), os.path.join(tmp_folder, "ckpt")

    def run():
        stream = landed_stream(spark, f"{landing}/listing_records*.parquet", schemas.LISTING_RECORDS, 2)
        run_until_done(append_to_table(lstreams.dedupe_stream(stream), out, ckpt))

    first = files[: len(files) // 2]
    for f in first:
        os.rename(os.path.join(staged, f), os.path.join(landing, f))
    run()
    # The same early files land again under new names, as a retried upload
    # would, followed by the rest.
    raw = inputs.landed(spark, small_dir).listing_records
    again = spark.read.schema(schemas.LISTING_RECORDS).parquet(*[os.path.join(landing, f) for f in first])
    again.coalesce(1).write.parquet(os.path.join(tmp_folder, "retry"))
    for name in os.listdir(os.path.join(tmp_folder, "retry")):
        if name.endswith(".parquet"):
            os.rename(os.path.join(tmp_folder, "retry", name), os.path.join(landing, "listing_records_retry.parquet"))
    for f in files[len(files) // 2:]:
        os.rename(os.path.join(staged, f), os.path.join(landing, f))
    run()
    assert _multiset(spark.read.parquet(out)) == _multiset(raw.distinct())


def test_watermarked_hours_are_exact_once_closed(spark, small_dir, tmp_folder):
    import datetime as dt

    out = streams.fetched_hourly_watermarked(spark, small_dir, tmp_folder).collect()
    raw = inputs.landed(spark, small_dir).listing_records
    exact = {
        (r.w, r.market): r.n
        for r in raw.groupBy(F.window("fetched_at", "1 hour").start.alias("w"), "market")
        .agg(F.count(F.lit(1)).alias("n")).collect()
    }
    latest = raw.agg(F.max("fetched_at")).first()[0]
    watermark = latest - dt.timedelta(days=2)
    emitted = {(r.window_start, r.market): r.records for r in out}
    assert emitted and all(exact[k] == v for k, v in emitted.items())
    closed = {k for k in exact if k[0] + dt.timedelta(hours=1) <= watermark}
    assert closed <= set(emitted)
