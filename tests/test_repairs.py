"""Folder tables in streams, failing reruns, stored columns and exact row comparison."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.functions.dates import strict_local_date
from marquee.operators.quality import row_fingerprint
from marquee.operators.series import connected_labels
from marquee.plans import listings, schedule, streams
from marquee.sources import replace_table


def test_streams_read_folder_tables(spark, small_dir, tmp_folder):
    for name in ("listing_records", "forecast_records", "listing_pages"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_folder}/{name}.parquet")
    assert streams.listings_stream_clean(spark, tmp_folder).count() == listings.listings_clean(spark, small_dir).count()
    for query in (streams.listings_stream_dedupe, streams.current_listings_stream, streams.forecast_stream_latest, streams.page_stream_records):
        assert query(spark, tmp_folder).count() == query(spark, small_dir).count() > 0


def test_failed_rerun_keeps_the_table(spark, tmp_folder):
    path = f"{tmp_folder}/table"
    replace_table(spark.range(10), path)
    with pytest.raises(Exception):
        replace_table(spark.range(5).select(F.raise_error(F.lit("stop")).cast("long").alias("id")), path)
    assert spark.read.parquet(path).count() == 10
    replace_table(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3


def test_unknown_columns_pass(spark, small_dir, tmp_folder):
    rows = spark.read.parquet(f"{small_dir}/listing_records.parquet").withColumn("added_later", F.lit(1))
    rows.write.parquet(f"{tmp_folder}/listing_records.parquet")
    assert "added_later" in listings.prune_columns(spark, tmp_folder).columns


def test_close_times_and_dates(spark):
    times = [(dt.datetime(2026, 3, 1, 5, 0, 0, 100),), (dt.datetime(2026, 3, 1, 5, 0, 0, 900),)]
    rows = spark.createDataFrame(times, "t timestamp")
    assert rows.select(row_fingerprint(rows).alias("f")).distinct().count() == 2
    assert spark.range(1).select(strict_local_date(F.lit("2026-03-09\n")).alias("d")).first().d is None


def test_long_series(spark):
    edges = [(f"{i:03d}", f"{i + k:03d}") for i in range(300) for k in (0, 1)]
    labels = connected_labels(spark.createDataFrame(edges, "id string, run string")).collect()
    assert len(labels) == 300 and {r.label for r in labels} == {"000"}


def test_market_schedule(spark, small_dir):
    """The schedule, filtered afterwards."""
    ahead = F.date_diff("start_date", "snapshot_date").between(1, 8)
    records = spark.read.parquet(f"{small_dir}/listing_records.parquet").where("country = 'US'").select("id").distinct()
    expected = schedule.schedule(spark, small_dir).where(ahead & (F.col("market") == 6)).join(records, "id", "left_semi")
    found = schedule.market_schedule(spark, small_dir)
    assert found.columns == schedule.schedule(spark, small_dir).columns
    assert found.count() == expected.count() > 0
