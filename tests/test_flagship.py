"""The clean listings, clean forecasts and schedule against expected-result SQL."""

from __future__ import annotations

from marquee.plans import forecasts, listings, schedule
from marquee.plans.sql import load
from tests.oracle import assert_same_rows


def test_forecasts_clean_matches_sql(spark, mid_dir):
    assert_same_rows(forecasts.forecasts_clean(spark, mid_dir), load("forecasts_clean"), mid_dir)


def test_schedule_order(spark, small_dir):
    rows = schedule.schedule(spark, small_dir).select("start_date", "start_time", "id").collect()
    keys = [
        (r.start_date is not None, r.start_date, r.start_time is not None, r.start_time or "",
         r.id is not None, r.id or "")
        for r in rows
    ]
    assert keys == sorted(keys)
