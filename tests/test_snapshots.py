"""Landing jobs, clean jobs and the schedule, one after the other over JSON snapshots."""

from __future__ import annotations

from marquee.plans import history, jobs
from marquee.plans.inputs import landed
from marquee.sources import write_json_snapshot


def test_schedule_from_landed_snapshots(spark, mid_dir, tmp_folder):
    land = f"{tmp_folder}/landed"
    events = jobs.listings_landing_job(spark, mid_dir, land)
    jobs.forecasts_landing_job(spark, mid_dir, f"{land}/forecast_records.json")
    write_json_snapshot(landed(spark, mid_dir).holiday_responses, f"{land}/holiday_responses.json")

    rows = jobs.schedule_job(spark, land, f"{tmp_folder}/schedule")
    real = events.where("test = false")
    assert {r.id for r in rows.select("id").collect()} == {r.id for r in real.select("id").collect()}
    assert rows.where("holidays IS NOT NULL").count() > 0
    fetched = {r[0] for r in landed(spark, mid_dir).listing_pages.select("fetched_at").collect()}
    assert {r[0] for r in landed(spark, land).listing_records.select("fetched_at").distinct().collect()} <= fetched


def test_current_listings_read_only_what_a_query_needs(spark, small_dir):
    plan = history.market_week_prices(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "min_ticket_price" in plan
    assert not any(unused in plan for unused in ("description", "info#", "url#"))
