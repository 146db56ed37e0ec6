"""Jobs: read landed feeds, transform, and replace a stored table.

Every job takes its output folder as an argument (by default a fresh folder
under the session's shared checkpoint folder) and returns the table it wrote,
read back. Writes replace the table whole, so rerunning a job with the same
input leaves the same table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import fetched_on, first_element, utc_date
from marquee.operators.asof import schedule_as_of
from marquee.operators.forecasts import clean_forecasts
from marquee.operators.grid import city_forecasts, usable_forecasts
from marquee.operators.holidays import holiday_names, holiday_table, latest_answers, lookup_date
from marquee.operators.listings import clean_listings
from marquee.operators.pages import missing_pages, page_event_records
from marquee.operators.schedule import SCHEDULE_ORDER, schedule_rows
from marquee.operators.versions import listing_versions as versions
from marquee.plans.inputs import FORECASTS_FOR_CLEANING, landed
from marquee.sources import read_json, read_table, replace_folder, replace_table, scratch_dir, write_json_snapshot
from marquee.sources.schemas import EVENT_FIELDS, PERIOD_FIELDS, RAW_LOOKUPS
from marquee.sources.tables import SNAPSHOT_TIMESTAMPS

CLEAN_LISTINGS_SCHEMA = (
    "description STRING, id STRING, info STRING, name STRING, please_note STRING, "
    "url STRING, venue_name STRING, city STRING, zip_code STRING, start_date DATE, "
    "start_time STRING, event_type STRING, genre STRING, sub_genre STRING, "
    "min_ticket_price DOUBLE, max_ticket_price DOUBLE, request_id STRING, market INT, "
    "country STRING, page INT, fetched_at TIMESTAMP, landed_at TIMESTAMP"
)

# A raw record snapshot landed from search pages: the page it came from and
# the full nested event.
RECORD_SNAPSHOT_SCHEMA = (
    "fetch_id BIGINT, request_id STRING, market INT, page INT, country STRING, "
    f"fetched_at TIMESTAMP, position INT, id STRING, {EVENT_FIELDS}"
)

CITY_FORECAST_SNAPSHOT_SCHEMA = (
    "city STRING, grid_id STRING, grid_x INT, grid_y INT, fetched_at TIMESTAMP, "
    f"forecasts ARRAY<STRUCT<{PERIOD_FIELDS}>>"
)



@dataclass(frozen=True)
class Snapshot:
    """Restrict a run to one snapshot date: the raw rows fetched on
    ``as_of`` (UTC) and holiday lookups for the ``days`` dates after it."""

    as_of: dt.date
    days: int = 7

    def fetched(self, df: DataFrame) -> DataFrame:
        return df.where(fetched_on("fetched_at", self.as_of))

    def calendar(self, responses: DataFrame) -> DataFrame:
        first = self.as_of + dt.timedelta(days=1)
        last = self.as_of + dt.timedelta(days=self.days)
        return responses.where(lookup_date().between(F.lit(first), F.lit(last)))


def _out(spark: SparkSession, path: str | None, name: str) -> str:
    return path or scratch_dir(spark, name)


def listings_job(
    spark: SparkSession, tables_dir: str, out: str | None = None, snapshot: Snapshot | None = None
) -> DataFrame:
    """Raw event records (declared schema) to the clean listings table."""
    raw = landed(spark, tables_dir).listing_records
    if snapshot is not None:
        raw = snapshot.fetched(raw)
    path = _out(spark, out, "listings")
    replace_table(clean_listings(raw), path)
    return read_table(spark, path, CLEAN_LISTINGS_SCHEMA)


def forecasts_job(
    spark: SparkSession, tables_dir: str, out: str | None = None, snapshot: Snapshot | None = None
) -> DataFrame:
    """Raw city forecasts (declared schema, startTime as text) to the clean
    forecast table."""
    raw = landed(spark, tables_dir).read("forecast_records", schema=FORECASTS_FOR_CLEANING)
    if snapshot is not None:
        raw = snapshot.fetched(raw)
    path = _out(spark, out, "forecasts")
    replace_table(clean_forecasts(raw), path)
    return spark.read.parquet(path)


def calendar_job(
    spark: SparkSession, tables_dir: str, out: str | None = None, snapshot: Snapshot | None = None
) -> DataFrame:
    """Landed holiday lookups to the clean holiday table: one row per
    country and date looked up."""
    responses = landed(spark, tables_dir).holiday_responses
    if snapshot is not None:
        responses = snapshot.calendar(responses)
    path = _out(spark, out, "holidays")
    replace_table(holiday_table(responses), path)
    return spark.read.parquet(path)


def write_schedule(rows: DataFrame, path: str) -> None:
    """Store schedule rows sorted, so reading the files in name order gives
    schedule order. The sort is a range shuffle: each task writes one
    contiguous slice of the order."""
    ordered = rows.orderBy(*[F.col(c).asc_nulls_first() for c in SCHEDULE_ORDER])
    replace_table(ordered, path)


def schedule_job(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    tables: dict[str, str] | None = None,
    snapshot: Snapshot | None = None,
) -> DataFrame:
    """Clean listings, forecasts and holidays to the sorted schedule table.

    The three clean tables are the ones written by the listings, forecasts
    and calendar jobs; ``tables`` maps 'listings', 'forecasts' and
    'holidays' to them. Without it the three jobs run first.
    """
    if tables is None:
        tables = {
            "listings": _out(spark, None, "listings"),
            "forecasts": _out(spark, None, "forecasts"),
            "holidays": _out(spark, None, "holidays"),
        }
        listings_job(spark, tables_dir, tables["listings"], snapshot)
        forecasts_job(spark, tables_dir, tables["forecasts"], snapshot)
        calendar_job(spark, tables_dir, tables["holidays"], snapshot)
    rows = schedule_rows(
        read_table(spark, tables["listings"], CLEAN_LISTINGS_SCHEMA),
        spark.read.parquet(tables["forecasts"]),
        spark.read.parquet(tables["holidays"]),
    )
    path = _out(spark, out, "schedule")
    write_schedule(rows, path)
    return spark.read.parquet(path)


def latest_snapshot_date(spark: SparkSession, tables_dir: str) -> dt.date:
    """UTC date of the latest fetch in the raw event records."""
    records = landed(spark, tables_dir).listing_records
    return records.agg(F.max(utc_date("fetched_at"))).first()[0]


def daily_refresh(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Rebuild clean listings, forecasts and holidays from one day's
    snapshot, then the schedule, in that order.

    ``as_of`` is the run date; without it the latest snapshot date in the
    raw records is used, never the clock. A failing job raises before any
    later table is touched.
    """
    if as_of is None:
        as_of = latest_snapshot_date(spark, tables_dir)
    root = _out(spark, out_dir, "daily")
    snap = Snapshot(as_of)
    tables = {
        "listings": f"{root}/listings",
        "forecasts": f"{root}/forecasts",
        "holidays": f"{root}/holidays",
    }
    listings_job(spark, tables_dir, tables["listings"], snap)
    forecasts_job(spark, tables_dir, tables["forecasts"], snap)
    calendar_job(spark, tables_dir, tables["holidays"], snap)
    return schedule_job(spark, tables_dir, f"{root}/schedule", tables, snap)


def listings_landing_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unpack landed search pages into a JSON Lines raw record snapshot and
    write the list of pages still to fetch beside it.

    Pages without events add nothing and raise no error. Returns the
    snapshot read back, as page records. The snapshot is named like the
    landed table, so the clean jobs can read ``out_dir`` in turn.
    """
    root = _out(spark, out_dir, "listings_landing")
    pages = landed(spark, tables_dir).listing_pages
    write_json_snapshot(page_event_records(pages), f"{root}/listing_records.json")
    replace_table(missing_pages(pages), f"{root}/missing_pages")
    snap = read_json(spark, f"{root}/listing_records.json", RECORD_SNAPSHOT_SCHEMA, timestamp_format=SNAPSHOT_TIMESTAMPS)
    return snap.select(
        "fetch_id", "request_id", "market", "page", "position", "id", "name", "test",
        F.col("dates.start.localDate").alias("local_date"),
        F.col("dates.start.localTime").alias("local_time"),
        first_element("_embedded.venues")["city"]["name"].alias("city"),
    )


def forecasts_landing_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Landed grid responses to raw city forecasts, as a JSON Lines
    snapshot; one row per city and response holding a period list. Written
    as ``forecast_records.json`` of a folder, it feeds the clean jobs there."""
    t = landed(spark, tables_dir)
    path = _out(spark, out, "forecasts_landing")
    write_json_snapshot(city_forecasts(t.forecast_responses, t.city_grid), path)
    return read_json(spark, path, CITY_FORECAST_SNAPSHOT_SCHEMA, timestamp_format=SNAPSHOT_TIMESTAMPS)


def landed_schedule_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole route from landed search pages, forecast responses and holiday lookups
    to the stored schedule.

    ``out_dir`` gets the raw JSON snapshots (``raw``), the clean tables made from them
    (``listings``, ``forecasts``, ``holidays``) and ``schedule``. Each listing has the
    weather of the newest forecast fetched at or before its page. The folder is
    replaced as one, once all of it is complete, so a failed run changes none of its tables.
    """
    t = landed(spark, tables_dir)

    def build(root: str) -> None:
        raw = f"{root}/raw"
        write_json_snapshot(page_event_records(t.listing_pages), f"{raw}/listing_records.json")
        write_json_snapshot(usable_forecasts(t.forecast_responses, t.city_grid), f"{raw}/forecast_records.json")
        write_json_snapshot(holiday_names(t.holiday_responses, None), f"{raw}/holiday_lookups.json")
        lookups = read_json(spark, f"{raw}/holiday_lookups.json", RAW_LOOKUPS, timestamp_format=SNAPSHOT_TIMESTAMPS)
        replace_table(latest_answers(lookups), f"{root}/holidays")
        rows = schedule_as_of(
            listings_job(spark, raw, f"{root}/listings"),
            forecasts_job(spark, raw, f"{root}/forecasts"),
            spark.read.parquet(f"{root}/holidays"),
        )
        write_schedule(rows, f"{root}/schedule")

    path = _out(spark, out_dir, "landed_schedule")
    replace_folder(spark, path, build)
    return spark.read.parquet(f"{path}/schedule")


def listing_versions(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store every version of each listing with the time it was valid. Look listings up as
    they stood at a moment with :func:`marquee.operators.versions.valid_at`."""
    path = _out(spark, out, "listing_versions")
    replace_table(versions(clean_listings(landed(spark, tables_dir).listing_records)), path)
    return spark.read.parquet(path)
