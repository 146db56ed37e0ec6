"""Past schedules completed as their records land late.

The schedule table has one partition per snapshot date. A run belongs to one UTC date of
``landed_at``: it rebuilds the partitions for which records landed on that date, from all
records landed by its end, and leaves the others alone. The run log says what each run
did. It is written after the partitions, so a run that was stopped is done again as a
whole, and a run in the log is never repeated.

Runs that are due together build each partition once, in the first job that needs it and as
the last of them leaves it; every stored row carries the date on which its record landed,
which tells how many rows the partition had after each run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import fetched_on, utc_date
from marquee.operators.schedule import SCHEDULE_COLUMNS, attach_holidays, attach_weather, us_calendar, with_snapshot_date
from marquee.plans import inputs
from marquee.plans.backfill import SCHEDULE_SCHEMA, write_snapshot_dates
from marquee.sources import path_exists, scratch_dir

RUN_LOG = "run_date DATE, snapshot_date DATE, landed BIGINT, schedule_rows BIGINT"


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RUN_LOG).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], RUN_LOG)


def repair_dates(spark: SparkSession, tables_dir: str, table: str, dates: list[dt.date], last_run: dt.date) -> dict[tuple[dt.date, dt.date], int]:
    """Build the partitions of ``dates`` from the records landed by the end of ``last_run``.
    Returns the number of their rows by snapshot date and landing date."""
    snapshot = fetched_on("fetched_at", dates[0], dates[-1]) & utc_date("fetched_at").isin(dates)
    seen = inputs.listings(spark, tables_dir).where(snapshot & (utc_date("landed_at") <= F.lit(last_run)))
    weather = attach_weather(with_snapshot_date(seen), inputs.forecasts(spark, tables_dir).where(snapshot))
    rows = attach_holidays(weather, us_calendar(inputs.holidays(spark, tables_dir)))
    write_snapshot_dates(rows.select(*SCHEDULE_COLUMNS, utc_date("landed_at").alias("landed_on")), table)
    stored = spark.read.schema(f"{SCHEDULE_SCHEMA}, landed_on DATE").parquet(table).where(F.col("snapshot_date").isin(dates))
    return {(r.snapshot_date, r.landed_on): r["count"] for r in stored.groupBy("snapshot_date", "landed_on").count().collect()}


def schedule_late_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None, runs_per_job: int = 31) -> DataFrame:
    """Do all runs that are due, in date order, and return the run log.

    ``out_dir`` holds the table (``schedule``) and the log (``_runs``)."""
    root = out_dir or scratch_dir(spark, "schedule_repair")
    table, log = f"{root}/schedule", f"{root}/_runs"
    records = inputs.landed(spark, tables_dir).listing_records
    # One row for each pair of calendar days.
    pairs = records.groupBy(utc_date("landed_at").alias("run"), utc_date("fetched_at").alias("snapshot")).count().collect()
    done = {r.run_date for r in read_run_log(spark, log).select("run_date").distinct().collect()}
    due = sorted({r.run for r in pairs} - done)
    stored: dict[dt.date, dict[dt.date, int]] = {}
    for i in range(0, len(due), runs_per_job):
        runs = due[i : i + runs_per_job]
        arrivals = [(r.run, r.snapshot, r["count"]) for r in pairs if r.run in runs]
        # What an earlier job built holds the records of these runs already.
        if dates := sorted({snapshot for _, snapshot, _ in arrivals} - stored.keys()):
            stored |= {date: {} for date in dates}
            for (date, landed), rows in repair_dates(spark, tables_dir, table, dates, due[-1]).items():
                stored[date][landed] = rows
        entries = [
            (run, snapshot, n, sum(rows for landed, rows in stored[snapshot].items() if landed <= run))
            for run, snapshot, n in sorted(arrivals)
        ]
        spark.createDataFrame(entries, RUN_LOG).coalesce(1).write.mode("append").parquet(log)
    return read_run_log(spark, log)
