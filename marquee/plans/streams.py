"""Streaming queries run over a folder of landed tables.

Each function streams one landed table of ``tables_dir``, processes everything available in
bounded micro-batches, stops, and returns the table it maintained. Output
tables and checkpoints go under ``out_dir`` (default: a fresh folder under
the session's shared checkpoint folder); running again with the same
``out_dir`` resumes from the checkpoint and adds nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee.operators.holidays import holiday_table
from marquee.operators.pages import page_records
from marquee.plans import inputs
from marquee.plans.backfill import SCHEDULE_SCHEMA
from marquee.plans.jobs import CLEAN_LISTINGS_SCHEMA
from marquee.plans.merge import current_table
from marquee.sources import replace_table, scratch_dir
from marquee.sources.merged import MergedTable
from marquee.sources.schemas import FORECAST_RECORDS, LISTING_PAGES, LISTING_RECORDS
from marquee.streaming import forecasts as fstreams
from marquee.streaming import listings as lstreams
from marquee.streaming import schedule as sstreams
from marquee.streaming.live import LiveSchedule, both_feeds
from marquee.streaming.overdue import OverduePages
from marquee.streaming.sinks import append_to_table, run_until_done, upsert_batches
from marquee.streaming.sources import landed_stream


# Files per micro-batch.
MAX_FILES = 1000


def _landed(spark: SparkSession, tables_dir: str, table: str, schema: StructType | str, max_files: int = MAX_FILES) -> DataFrame:
    return landed_stream(spark, f"{tables_dir.rstrip('/')}/{table}*.parquet", schema, max_files)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _landed(spark, tables_dir, "listing_records", LISTING_RECORDS)


def _root(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or scratch_dir(spark, name)


def _append(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    run_until_done(append_to_table(stream, f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table")


def listings_stream_clean(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean landing records and append them to the clean listings table."""
    root = _root(spark, out_dir, "listings_stream")
    stream = lstreams.clean_stream(_records(spark, tables_dir))
    run_until_done(append_to_table(stream, f"{root}/table", f"{root}/checkpoint"))
    return spark.read.schema(CLEAN_LISTINGS_SCHEMA).parquet(f"{root}/table")


def listings_stream_dedupe(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landing records with exact repeats dropped before storage."""
    root = _root(spark, out_dir, "listings_dedupe")
    stored = inputs.landed(spark, tables_dir).read("listing_records", declared=False).schema
    stream = lstreams.dedupe_stream(_landed(spark, tables_dir, "listing_records", stored))
    table = _append(spark, stream, root)
    return table.select("id", "request_id", "page", "fetched_at", "landed_at", "name")


def listing_arrivals_hourly(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records landed per market in each hour."""
    root = _root(spark, out_dir, "arrivals_hourly")
    table = MergedTable(spark, f"{root}/table", "window_start TIMESTAMP, market INT, records BIGINT", lstreams.latest_counts)
    stream = lstreams.arrivals_hourly(_records(spark, tables_dir))
    run_until_done(upsert_batches(stream, table.add, f"{root}/checkpoint", output_mode="update"))
    return table.read()


def fetched_hourly_watermarked(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records per market and fetch hour, each hour emitted once closed by a
    two-day watermark; later landings are dropped."""
    root = _root(spark, out_dir, "fetched_hourly")
    stream = lstreams.fetched_hourly_watermarked(_records(spark, tables_dir))
    return _append(spark, stream, root)


def late_listings_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records landing more than a day after their fetch, appended to an
    alert table as they arrive."""
    root = _root(spark, out_dir, "late_listings")
    return _append(spark, lstreams.late_stream(_records(spark, tables_dir)), root)


def current_listings_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned landing records merged by id into the current-listings table."""
    root = _root(spark, out_dir, "current_stream")
    table = current_table(spark, f"{root}/table")
    stream = lstreams.clean_stream(_records(spark, tables_dir))
    run_until_done(upsert_batches(stream, table.add, f"{root}/checkpoint"))
    return table.read()


def forecast_stream_latest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Latest forecast per city, date and day or night."""
    root = _root(spark, out_dir, "forecast_latest")
    table = MergedTable(spark, f"{root}/table", fstreams.LATEST_SCHEMA, fstreams.latest_periods)
    stream = fstreams.forecast_stream(_landed(spark, tables_dir, "forecast_records", FORECAST_RECORDS))
    run_until_done(upsert_batches(stream, table.add, f"{root}/checkpoint"))
    return table.read()


def page_stream_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Event records unpacked from search pages as the pages land."""
    root = _root(spark, out_dir, "page_stream")
    pages = _landed(spark, tables_dir, "listing_pages", LISTING_PAGES)
    return _append(spark, page_records(pages), root)


def schedule_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Landing records enriched against forecast and holiday tables built
    beforehand from the whole landed input."""
    root = _root(spark, out_dir, "schedule_stream")
    replace_table(inputs.forecasts(spark, tables_dir), f"{root}/forecasts")
    replace_table(holiday_table(inputs.landed(spark, tables_dir).holiday_responses), f"{root}/holidays")
    stream = sstreams.schedule_stream(
        _records(spark, tables_dir),
        spark.read.parquet(f"{root}/forecasts"),
        spark.read.parquet(f"{root}/holidays"),
    )
    return _append(spark, stream, root)


def live_schedule_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None, max_files: int = MAX_FILES) -> DataFrame:
    """One schedule row per event, renewed by newer records and by newer forecasts.

    The holiday table is built beforehand from the landed lookups."""
    root = _root(spark, out_dir, "live_schedule")
    replace_table(inputs.holidays(spark, tables_dir), f"{root}/holidays")
    live = LiveSchedule(spark, root, spark.read.parquet(f"{root}/holidays"), CLEAN_LISTINGS_SCHEMA, SCHEDULE_SCHEMA)
    stream = both_feeds(
        _landed(spark, tables_dir, "listing_records", LISTING_RECORDS, max_files),
        _landed(spark, tables_dir, "forecast_records", FORECAST_RECORDS, max_files),
    )
    run_until_done(upsert_batches(stream, live.merge, f"{root}/checkpoint"))
    return live.read()


def overdue_pages_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    wait: dt.timedelta = dt.timedelta(minutes=10),
    max_files: int = MAX_FILES,
) -> DataFrame:
    """Search pages that did not arrive within ``wait`` of being announced."""
    root = _root(spark, out_dir, "overdue_pages")
    overdue = OverduePages(spark, root, wait)
    pages = _landed(spark, tables_dir, "listing_pages", LISTING_PAGES, max_files)
    run_until_done(upsert_batches(pages, overdue.merge, f"{root}/checkpoint"))
    return overdue.read()
