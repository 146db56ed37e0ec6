"""The flagship schedule and its lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import schedule as ops
from marquee.operators.listings import clean_listings
from marquee.operators.scope import within_scope
from marquee.plans import inputs


def schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every real listing with its day and night forecast and holidays,
    matched within each daily snapshot, in date order."""
    return ops.schedule(
        inputs.listings(spark, tables_dir),
        inputs.forecasts(spark, tables_dir),
        inputs.holidays(spark, tables_dir),
    )


def market_schedule(
    spark: SparkSession, tables_dir: str, country: str = "US", market: int = 6, days: int = 8
) -> DataFrame:
    """The schedule of one market over the days after each snapshot.

    Listings are narrowed to the market and the days before any join, so its cost
    follows the market and not the feed."""
    records = within_scope(inputs.landed(spark, tables_dir).listing_records, (country,), (market,))
    listings = ops.with_snapshot_date(clean_listings(records))
    ahead = F.date_diff("start_date", "snapshot_date").between(1, days)
    return ops.schedule(
        listings.where(ahead).drop("snapshot_date"), inputs.forecasts(spark, tables_dir), inputs.holidays(spark, tables_dir)
    )


def day_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.day_weather(inputs.listings(spark, tables_dir), inputs.forecasts(spark, tables_dir))


def night_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.night_weather(inputs.listings(spark, tables_dir), inputs.forecasts(spark, tables_dir))


def holiday_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.holiday_lookup(inputs.listings(spark, tables_dir), inputs.holidays(spark, tables_dir))


def schedule_first_rows(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` schedule rows in date order (sort keys only).

    Every listing has a row in the schedule, so only the first ``n`` listings
    take part in the lookups."""
    rows = ops.schedule_rows(
        ops.in_schedule_order(inputs.listings(spark, tables_dir)).limit(n),
        inputs.forecasts(spark, tables_dir),
        inputs.holidays(spark, tables_dir),
    )
    return ops.first_rows(rows, n)


def precipitation_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled events whose forecast calls for rain, snow, showers or
    thunderstorms."""
    rows = ops.schedule_rows(
        inputs.listings(spark, tables_dir),
        inputs.forecasts(spark, tables_dir),
        inputs.holidays(spark, tables_dir),
    )
    return ops.precipitation_events(rows)
