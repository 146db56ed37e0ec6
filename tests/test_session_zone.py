"""Snapshot dates and windows are UTC whatever the session time zone."""

from __future__ import annotations

import pytest

from marquee.plans import history, listings, quality, responses, schedule
from tests.oracle import normalise

ZONE_SENSITIVE = [
    listings.within_horizon,
    schedule.day_weather,
    schedule.holiday_lookup,
    quality.listing_field_quality,
    quality.cities_without_forecast,
    history.listing_lifespan,
    history.price_history,
    history.forecast_lead_drift,
    history.market_week_prices,
    responses.holiday_calendar,
]


def _rows(spark, query, folder, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        return sorted(map(repr, normalise(query(spark, folder).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("query", ZONE_SENSITIVE, ids=lambda q: q.__name__)
def test_same_rows_in_every_session_zone(spark, small_dir, query):
    utc = _rows(spark, query, small_dir, "UTC")
    assert utc
    for zone in ("America/Denver", "Pacific/Kiritimati"):
        assert _rows(spark, query, small_dir, zone) == utc, zone
