"""Backfill of the schedule table, one partition per snapshot date.

Dates are processed in groups; each group is one Spark job that replaces the
partitions of its dates (dynamic partition overwrite), and the group's dates
are recorded as committed only after that job has committed. On restart,
committed dates are skipped and any date of an interrupted group is
rewritten whole: the overwrite publishes a partition only at job commit, so
no partial partition survives and no row is written twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import fetched_on, utc_date
from marquee.operators.holidays import holiday_table
from marquee.operators.schedule import SCHEDULE_COLUMNS, SCHEDULE_ORDER, schedule_rows
from marquee.plans import inputs
from marquee.plans.inputs import landed
from marquee.sources import path_exists, scratch_dir

SCHEDULE_SCHEMA = (
    "start_date DATE, city STRING, snapshot_date DATE, id STRING, name STRING, "
    "url STRING, description STRING, info STRING, please_note STRING, "
    "venue_name STRING, zip_code STRING, start_time STRING, event_type STRING, "
    "genre STRING, sub_genre STRING, min_ticket_price DOUBLE, "
    "max_ticket_price DOUBLE, market INT, daytime_temperature BIGINT, "
    "daytime_forecast STRING, night_temperature BIGINT, night_forecast STRING, "
    "holidays ARRAY<STRING>"
)


def snapshot_dates(records: DataFrame) -> list[dt.date]:
    """Distinct snapshot dates: one per calendar day of history, so the
    list stays small however many records each day holds."""
    days = records.select(utc_date("fetched_at").alias("d")).distinct().collect()
    return sorted(r.d for r in days if r.d is not None)


def committed_dates(spark: SparkSession, log_path: str) -> set[dt.date]:
    """Dates recorded in the commit log (a folder of small Parquet files)."""
    if not path_exists(spark, log_path):
        return set()
    rows = spark.read.schema("snapshot_date DATE").parquet(log_path).collect()
    return {r.snapshot_date for r in rows}


def record_committed(spark: SparkSession, log_path: str, dates: list[dt.date]) -> None:
    log = spark.createDataFrame([(d,) for d in dates], "snapshot_date DATE")
    log.coalesce(1).write.mode("append").parquet(log_path)


def write_snapshot_dates(rows: DataFrame, table: str) -> None:
    """Replace the partitions of the snapshot dates found in schedule rows, each in schedule
    order; other partitions stay as they are.

    Rows are rebalanced by date: those of a date meet in the tasks writing its folder,
    and adaptive execution splits a date too large for one task (and merges small ones)
    without a sampling pass over the join.
    """
    order = [F.col(c).asc_nulls_first() for c in ("snapshot_date", *SCHEDULE_ORDER)]
    (
        rows.hint("rebalance", "snapshot_date")
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(table)
    )


def schedule_backfill(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    dates_per_job: int = 31,
) -> DataFrame:
    """Build the schedule for every snapshot date, partitioned by date,
    resuming after a stop. Returns the whole table."""
    root = out_dir or scratch_dir(spark, "schedule_backfill")
    table = f"{root}/schedule"
    log = f"{root}/_committed"
    records = landed(spark, tables_dir).listing_records
    done = committed_dates(spark, log)
    pending = [d for d in snapshot_dates(records) if d not in done]
    listings = inputs.listings(spark, tables_dir)
    forecasts = inputs.forecasts(spark, tables_dir)
    holidays = holiday_table(landed(spark, tables_dir).holiday_responses)
    for i in range(0, len(pending), dates_per_job):
        group = pending[i : i + dates_per_job]
        in_group = fetched_on("fetched_at", group[0], group[-1]) & utc_date("fetched_at").isin(group)
        rows = schedule_rows(listings.where(in_group), forecasts.where(in_group), holidays)
        write_snapshot_dates(rows, table)
        record_committed(spark, log, group)
    return read_schedule_table(spark, table)


def read_schedule_table(spark: SparkSession, table: str) -> DataFrame:
    """The date-partitioned schedule table with its columns in order."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], SCHEDULE_SCHEMA)
    return spark.read.schema(SCHEDULE_SCHEMA).parquet(table).select(*SCHEDULE_COLUMNS)
