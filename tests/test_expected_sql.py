"""Every query with expected-result SQL returns the same rows as DuckDB running
that SQL over the same landed tables."""

from __future__ import annotations

import pytest

from marquee.plans import (
    backfill,
    forecasts,
    history,
    jobs,
    listings,
    merge,
    quality,
    repair,
    responses,
    schedule,
    streams,
)
from marquee.plans.sql import load, names
from tests.oracle import assert_same_rows

QUERIES = {
    "listings_clean": listings.listings_clean,
    "exclude_test_rows": listings.exclude_test_rows,
    "prune_columns": listings.prune_columns,
    "first_venue": listings.first_venue,
    "local_start": listings.local_start,
    "rename_fields": listings.rename_fields,
    "first_classification": listings.first_classification,
    "first_price_range": listings.first_price_range,
    "default_description": listings.default_description,
    "within_scope": listings.within_scope,
    "within_horizon": listings.within_horizon,
    "forecasts_clean": forecasts.forecasts_clean,
    "unnest_periods": forecasts.unnest_periods,
    "period_fields": forecasts.period_fields,
    "period_local_date": forecasts.period_local_date,
    "day_weather": schedule.day_weather,
    "night_weather": schedule.night_weather,
    "holiday_lookup": schedule.holiday_lookup,
    "schedule": schedule.schedule,
    "schedule_first_rows": schedule.schedule_first_rows,
    "precipitation_events": schedule.precipitation_events,
    "current_schedule": history.current_schedule,
    "page_records": responses.page_records,
    "missing_pages": responses.missing_pages,
    "page_count_conflicts": responses.page_count_conflicts,
    "stack_batches": responses.stack_batches,
    "forecast_periods": responses.forecast_periods,
    "locate_cities": responses.locate_cities,
    "unlisted_grid_cells": responses.unlisted_grid_cells,
    "holiday_names": responses.holiday_names,
    "holiday_calendar": responses.holiday_calendar,
    "holiday_gaps": responses.holiday_gaps,
    "listing_field_quality": quality.listing_field_quality,
    "duplicate_listings": quality.duplicate_listings,
    "late_arrivals": quality.late_arrivals,
    "listings_quarantine": quality.listings_quarantine,
    "forecasts_quarantine": quality.forecasts_quarantine,
    "night_period_conflicts": quality.night_period_conflicts,
    "cities_without_forecast": quality.cities_without_forecast,
    "forecast_coverage": quality.forecast_coverage,
    "city_name_variants": quality.city_name_variants,
    "city_grid_match": quality.city_grid_match,
    "events_per_city_day": history.events_per_city_day,
    "genre_daily_counts": history.genre_daily_counts,
    "venue_rankings": history.venue_rankings,
    "listing_lifespan": history.listing_lifespan,
    "venue_double_bookings": history.venue_double_bookings,
    "price_history": history.price_history,
    "event_change_notices": history.event_change_notices,
    "forecast_gap_fill": forecasts.forecast_gap_fill,
    "dry_alternatives": history.dry_alternatives,
    "feed_field_inventory": responses.feed_field_inventory,
    "schedule_late_repair": repair.schedule_late_repair,
    "forecast_revisions": history.forecast_revisions,
    "forecast_lead_drift": history.forecast_lead_drift,
    "market_week_prices": history.market_week_prices,
    "holiday_event_counts": history.holiday_event_counts,
    "distinct_events_approx": history.distinct_events_approx,
    "top_venues_approx": history.top_venues_approx,
    "table_preview": history.table_preview,
    "current_listings_merge": merge.current_listings_merge,
    "listings_job": jobs.listings_job,
    "forecasts_job": jobs.forecasts_job,
    "calendar_job": jobs.calendar_job,
    "schedule_job": jobs.schedule_job,
    "listings_landing_job": jobs.listings_landing_job,
    "forecasts_landing_job": jobs.forecasts_landing_job,
    "daily_refresh": jobs.daily_refresh,
    "schedule_backfill": backfill.schedule_backfill,
    "listings_stream_clean": streams.listings_stream_clean,
    "listings_stream_dedupe": streams.listings_stream_dedupe,
    "listing_arrivals_hourly": streams.listing_arrivals_hourly,
    "late_listings_stream": streams.late_listings_stream,
    "current_listings_stream": streams.current_listings_stream,
    "forecast_stream_latest": streams.forecast_stream_latest,
    "page_stream_records": streams.page_stream_records,
    "live_schedule_stream": streams.live_schedule_stream,
    "overdue_pages_stream": streams.overdue_pages_stream,
    "listing_versions": jobs.listing_versions,
    "schedule_stream": streams.schedule_stream,
}

# Queries whose result order is part of their definition.
ORDERED = {"schedule_first_rows"}

WITH_SQL = [n for n in names() if n in QUERIES]


def test_every_expected_sql_has_a_query():
    assert set(names()) <= set(QUERIES), set(names()) - set(QUERIES)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_expected_sql(spark, mid_dir, name):
    assert_same_rows(QUERIES[name](spark, mid_dir), load(name), mid_dir, ordered=name in ORDERED)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_expected_sql_on_odd_rows(spark, odd_dir, name):
    assert_same_rows(QUERIES[name](spark, odd_dir), load(name), odd_dir, ordered=name in ORDERED)
