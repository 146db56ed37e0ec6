"""Counts, rankings, histories and summaries across snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import approx, series, stats
from marquee.operators.alternatives import dry_alternatives as alternatives
from marquee.operators.changes import change_notices
from marquee.operators.profile import table_preview as preview
from marquee.operators.profile import table_summary as summary
from marquee.operators.reissues import reissued_events as reissues
from marquee.operators.schedule import attach_holidays, attach_weather, us_calendar, with_snapshot_date
from marquee.plans import inputs
from marquee.plans.inputs import landed


def events_per_city_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.events_per_city_day(inputs.listings(spark, tables_dir))


def genre_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.genre_daily_counts(inputs.listings(spark, tables_dir))


def venue_rankings(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    return stats.venue_rankings(inputs.listings(spark, tables_dir), top)


def venue_double_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Venue slots listing several distinct events at the same time."""
    return stats.venue_double_bookings(inputs.listings(spark, tables_dir))


def listing_lifespan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.listing_lifespan(inputs.listings(spark, tables_dir))


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.price_history(inputs.listings(spark, tables_dir))


def reissued_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events that vanished and came back under a new id."""
    return reissues(inputs.listings(spark, tables_dir))


def event_change_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cancelled, rescheduled and moved events, with what was known before."""
    return change_notices(landed(spark, tables_dir).listing_records)


def forecast_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.forecast_revisions(inputs.forecasts(spark, tables_dir))


def forecast_lead_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.forecast_lead_drift(inputs.forecasts(spark, tables_dir))


def market_week_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = inputs.current_listings(
        spark, tables_dir, "market", "start_date", "min_ticket_price", "max_ticket_price"
    )
    return stats.market_week_prices(current)


def holiday_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.holiday_event_counts(
        inputs.holidays(spark, tables_dir), inputs.current_listings(spark, tables_dir, "start_date")
    )


def current_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The schedule rows of each event's newest record only."""
    current = inputs.current_listings(spark, tables_dir, "start_date", "start_time", "city")
    forecast = attach_weather(with_snapshot_date(current), inputs.forecasts(spark, tables_dir))
    return attach_holidays(forecast, us_calendar(inputs.holidays(spark, tables_dir))).select(
        "id", "snapshot_date", "start_date", "start_time", "city",
        "daytime_temperature", "daytime_forecast", "night_temperature",
        "night_forecast", "holidays",
    )


def dry_alternatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each event with rain or snow in its forecast, the nearest dry one of its kind."""
    current = inputs.current_listings(spark, tables_dir, "start_date", "city", "event_type")
    forecast = attach_weather(with_snapshot_date(current), inputs.forecasts(spark, tables_dir))
    return alternatives(forecast, landed(spark, tables_dir).city_grid)


def distinct_events_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.distinct_events_approx(landed(spark, tables_dir).listing_records)


def ticket_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.ticket_price_quantiles(inputs.current_listings(spark, tables_dir, "event_type", "min_ticket_price"))


def top_venues_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.top_venues_approx(inputs.listings(spark, tables_dir))


def event_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.event_series(inputs.listings(spark, tables_dir))


def table_summary(spark: SparkSession, tables_dir: str, table: str = "listing_records") -> DataFrame:
    """Row count and column names, positions and types of a landed table."""
    return summary(landed(spark, tables_dir).read(table, declared=False))


def table_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw event records by id, fetch time, request, page."""
    return preview(
        landed(spark, tables_dir).listing_records,
        order_by=("id", "fetched_at", "request_id", "page"),
        columns=("id", "fetched_at", "request_id", "page", "name"),
        n=n,
    )
