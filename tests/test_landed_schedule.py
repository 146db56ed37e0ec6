"""The schedule built from landed responses, against a plain version."""

from __future__ import annotations

import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.plans import jobs
from marquee.plans.inputs import landed
from marquee.operators.listings import clean_listings


def _body(text):
    try:
        found = json.loads(text)
    except ValueError:
        return {}
    return found if isinstance(found, dict) else {}


def plain(spark, folder, dates):
    """City, day, start and weather of each listing. ``dates`` reads dates as the library does."""
    t = landed(spark, folder)
    cells = {r.city: (r.grid_id, r.grid_x, r.grid_y) for r in t.city_grid.collect()}
    responses = {}
    for r in t.forecast_responses.collect():
        if (_body(r.body).get("properties") or {}).get("periods"):
            moment = responses.setdefault((r.grid_id, r.grid_x, r.grid_y), {})
            moment[r.fetched_at] = max(moment.get(r.fetched_at, ""), r.body)
    for page in t.listing_pages.collect():
        for event in (_body(page.body).get("_embedded") or {}).get("events") or []:
            if event.get("test") is not False:
                continue
            start = dates.get(((event.get("dates") or {}).get("start") or {}).get("localDate"))
            venues = (event.get("_embedded") or {}).get("venues") or [{}]
            city = (venues[0].get("city") or {}).get("name")
            earlier = {at: body for at, body in responses.get(cells.get(city), {}).items() if at <= page.fetched_at}
            periods = json.loads(earlier[max(earlier)])["properties"]["periods"] if earlier else []
            on_date = [p for p in periods if start and (p.get("startTime") or "").replace(" ", "T").split("T")[0] == start.isoformat()]
            sides = [[(p.get("temperature"), p.get("shortForecast")) for p in on_date if p.get("isDaytime") is day] or [(None, None)] for day in (True, False)]
            for day in sides[0]:
                for night in sides[1]:
                    yield (page.fetched_at.date(), event["id"], start, city, *day, *night)


COLUMNS = ["snapshot_date", "id", "start_date", "city", "daytime_temperature", "daytime_forecast", "night_temperature", "night_forecast"]


def _dates(spark, folder):
    raw = landed(spark, folder)
    pages = jobs.page_event_records(raw.listing_pages)
    clean = clean_listings(pages.withColumn("test", F.lit(False)).withColumn("written", F.col("dates.start.localDate")))
    return {r.written: r.start_date for r in clean.select("written", "start_date").distinct().collect()}


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_weather_of_the_time(spark, request, tmp_folder, tables):
    folder = request.getfixturevalue(tables)
    found = jobs.landed_schedule_job(spark, folder, f"{tmp_folder}/landed")
    expected = Counter(plain(spark, folder, _dates(spark, folder)))
    assert Counter(map(tuple, found.select(COLUMNS).collect())) == expected
    assert any(r[4] is not None for r in expected)
    assert {"raw", "listings", "forecasts", "holidays", "schedule"} <= set(os.listdir(f"{tmp_folder}/landed"))


def test_failed_run_changes_no_table(spark, small_dir, tmp_folder, monkeypatch):
    path = f"{tmp_folder}/landed"
    before = jobs.landed_schedule_job(spark, small_dir, path).count()
    files = sorted(os.listdir(f"{path}/listings"))

    def stop(*_):
        raise RuntimeError("stop")

    monkeypatch.setattr(jobs, "write_schedule", stop)
    with pytest.raises(RuntimeError):
        jobs.landed_schedule_job(spark, small_dir, path)
    assert sorted(os.listdir(f"{path}/listings")) == files
    assert spark.read.parquet(f"{path}/schedule").count() == before > 0
