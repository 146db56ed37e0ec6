"""Operators on small hand-written records (see tests/records.py)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.operators.forecasts import clean_forecasts
from marquee.operators.holidays import holiday_calendar, holiday_names, holiday_table
from marquee.operators.listings import clean_listings, prune_columns
from marquee.operators.pages import missing_pages, page_records
from marquee.operators.schedule import schedule
from marquee.operators.scope import within_horizon
from marquee.sources import read_json, schemas
from tests import records as R

D = dt.date


@pytest.fixture()
def feeds(spark, tmp_folder):
    ev = R.write_jsonl(tmp_folder, "events", R.with_fetch(R.EVENTS))
    wx = R.write_jsonl(tmp_folder, "weather", R.with_fetch(R.WEATHER))
    listings = clean_listings(read_json(spark, ev, schemas.LISTING_RECORDS))
    forecasts = clean_forecasts(read_json(spark, wx, schemas.FORECAST_RECORDS))
    holidays = spark.createDataFrame(
        [("US", D.fromisoformat(d), names) for d, names in R.HOLIDAYS],
        "country STRING, date DATE, holidays ARRAY<STRING>",
    )
    return listings, forecasts, holidays


def test_test_flag_null_and_true_are_dropped(feeds):
    listings, _, _ = feeds
    assert sorted(r.id for r in listings.collect()) == ["e1", "e4", "e5", "e6", "e7", "e8"]


def test_first_elements_only(feeds):
    listings, _, _ = feeds
    e1 = listings.where("id = 'e1'").first()
    assert (e1.venue_name, e1.city, e1.zip_code) == ("Hall A", "Denver", "80202")
    assert (e1.event_type, e1.genre, e1.sub_genre) == ("Music", "Rock", "Indie")
    assert (e1.min_ticket_price, e1.max_ticket_price) == (25.0, 80.5)
    assert e1.please_note == "No bags"


def test_empty_lists_give_null_and_descriptions(feeds):
    listings, _, _ = feeds
    e5 = listings.where("id = 'e5'").first()
    assert e5.venue_name is None and e5.event_type is None and e5.min_ticket_price is None
    assert e5.description == ""
    e4 = listings.where("id = 'e4'").first()
    assert e4.zip_code == "08030"
    assert e4.description == "No description provided."
    assert listings.where("id = 'e8'").first().start_date is None


def test_empty_and_null_forecast_lists_vanish(feeds):
    _, forecasts, _ = feeds
    assert forecasts.count() == 5
    assert {r.city for r in forecasts.collect()} == {"Denver", "Boulder"}


EXPECTED_SCHEDULE = [
    ("e8", None, None, "Denver", None, None, None),
    ("e4", D(2022, 11, 7), None, "Boulder", None, 28, []),
    ("e4", D(2022, 11, 7), None, "Boulder", None, 33, []),
    ("e5", D(2022, 11, 11), None, None, None, None, ["Veterans Day", "Local Day"]),
    ("e6", D(2022, 11, 11), "09:00:00", "denver", None, None, ["Veterans Day", "Local Day"]),
    ("e1", D(2022, 11, 11), "19:30:00", "Denver", 45, 20, ["Veterans Day", "Local Day"]),
    ("e7", D(2022, 11, 14), "12:00:00", "Denver", 38, None, None),
]


def _schedule_rows(df):
    return [
        (r.id, r.start_date, r.start_time, r.city, r.daytime_temperature, r.night_temperature, r.holidays)
        for r in df.collect()
    ]


def test_schedule_rows_and_order(feeds):
    rows = _schedule_rows(schedule(*feeds))
    assert len(rows) == 7
    assert sorted(rows[1:3], key=lambda r: r[5]) == EXPECTED_SCHEDULE[1:3]
    assert rows[:1] + rows[3:] == EXPECTED_SCHEDULE[:1] + EXPECTED_SCHEDULE[3:]


@pytest.mark.parametrize("zone", ["UTC", "America/Denver", "Asia/Tokyo"])
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_schedule_ignores_session_zone_and_ansi(spark, feeds, zone, ansi):
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.session.timeZone", zone)
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = _schedule_rows(schedule(*feeds))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)
    assert sorted(rows, key=repr) == sorted(EXPECTED_SCHEDULE, key=repr)


def test_json_array_file_reads_like_json_lines(spark, tmp_folder):
    lines = R.write_jsonl(tmp_folder, "lines", R.with_fetch(R.EVENTS))
    array = R.write_json_array(tmp_folder, "array", R.with_fetch(R.EVENTS))
    a = clean_listings(read_json(spark, lines, schemas.LISTING_RECORDS)).collect()
    b = clean_listings(read_json(spark, array, schemas.LISTING_RECORDS)).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))


def test_inferred_schema_passes_unknown_fields(spark, tmp_folder):
    path = R.write_jsonl(tmp_folder, "events", R.with_fetch(R.EVENTS))
    raw = read_json(spark, path)
    cleaned = clean_listings(raw)
    assert "extraField" in cleaned.columns
    assert "locale" not in cleaned.columns and "type" not in cleaned.columns
    pruned = prune_columns(raw)
    assert "extraField" in pruned.columns and "test" not in pruned.columns


def test_declared_schema_reads_absent_fields_as_null(spark, tmp_folder):
    only_e4 = R.write_jsonl(tmp_folder, "e4", R.with_fetch([R.EVENTS[3]]))
    rows = clean_listings(read_json(spark, only_e4, schemas.LISTING_RECORDS)).collect()
    assert len(rows) == 1 and len(rows[0]) == 22
    assert rows[0].description == "No description provided." and rows[0].info is None


def test_null_day_flag_is_in_neither_slice(spark, tmp_folder):
    weather = [{"city": "Denver", "fetched_at": R.FETCHED, "forecasts": [
        {"startTime": "2022-11-11T06:00:00-07:00", "isDaytime": None, "temperature": 1,
         "shortForecast": "Unknown"}]}]
    ev = R.write_jsonl(tmp_folder, "events", R.with_fetch([R.EVENTS[0]]))
    wx = R.write_jsonl(tmp_folder, "weather", weather)
    forecasts = clean_forecasts(read_json(spark, wx, schemas.FORECAST_RECORDS))
    assert forecasts.count() == 1
    cal = spark.createDataFrame([], "country STRING, date DATE, holidays ARRAY<STRING>")
    row = schedule(clean_listings(read_json(spark, ev, schemas.LISTING_RECORDS)), forecasts, cal).first()
    assert row.daytime_temperature is None and row.night_temperature is None


def _pages(spark, bodies):
    # Page rows made up for the tests around hand-written bodies.
    rows = [(i, "rq", "US", 6, page, dt.datetime(2022, 11, 6, 10, i, tzinfo=dt.timezone.utc), 200, body)
            for i, (page, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.LISTING_PAGES)


def test_empty_page_gives_no_rows_and_no_missing_pages(spark):
    pages = _pages(spark, [(0, '{"page":{"totalPages":0}}')])
    assert page_records(pages).count() == 0
    assert missing_pages(pages).count() == 0


def test_missing_middle_page_and_faults(spark):
    event = '{"id":"x1","name":"N","test":false,"dates":{"start":{"localDate":"2022-11-07"}}}'
    pages = _pages(spark, [
        (0, '{"_embedded":{"events":[' + event + ']},"page":{"totalPages":3}}'),
        (2, '{"_embedded":{"events":[]},"page":{"totalPages":3}}'),
        (1, '{"fault":{"faultstring":"Request quota exceeded"}}'),
        (1, 'not json'),
    ])
    assert [tuple(r) for r in missing_pages(pages).collect()] == [("rq", 6, 1)]
    recs = page_records(pages).collect()
    assert [(r.id, r.position, r.local_date) for r in recs] == [("x1", 0, "2022-11-07")]


def test_holiday_bodies(spark):
    # Lookups made up for the test: an empty answer, a repeated name, a
    # rate-limit error and an impossible date.
    rows = [("US", 2022, 11, d, dt.datetime(2022, 11, 1, tzinfo=dt.timezone.utc), s, body)
            for d, s, body in [(7, 200, "[]"), (8, 200, '[{"name":"A"},{"name":"A"}]'),
                               (9, 429, '{"error":{}}'), (31, 200, "[]")]]
    responses = spark.createDataFrame(rows, schemas.HOLIDAY_RESPONSES)
    got = {r.date: r.holidays for r in holiday_names(responses).collect()}
    assert got == {D(2022, 11, 7): [], D(2022, 11, 8): ["A", "A"], D(2022, 11, 9): None, None: []}
    table = {r.date: r.holidays for r in holiday_table(responses).collect()}
    assert None not in table and table[D(2022, 11, 9)] is None
    cal = holiday_calendar(responses, D(2022, 11, 6), days=9).orderBy("date").collect()
    assert [r.date for r in cal] == [D(2022, 11, 7) + dt.timedelta(days=i) for i in range(9)]
    assert [r.holidays for r in cal][:4] == [[], ["A", "A"], None, None]


def test_horizon_is_eight_whole_days(spark):
    rows = [(d, dt.datetime(2022, 11, 6, 23, tzinfo=dt.timezone.utc))
            for d in [D(2022, 11, 6), D(2022, 11, 7), D(2022, 11, 14), D(2022, 11, 15), None]]
    listings = spark.createDataFrame(rows, "start_date DATE, fetched_at TIMESTAMP").select(
        F.lit("x").alias("id"), "start_date", F.lit(None).cast("string").alias("start_time"),
        F.lit(None).cast("string").alias("city"), "fetched_at",
    )
    kept = sorted(r.start_date for r in within_horizon(listings).collect())
    assert kept == [D(2022, 11, 7), D(2022, 11, 14)]


def test_raw_holiday_snapshot_to_calendar(spark, tmp_folder):
    from marquee.operators.holidays import calendar_from_snapshot

    rows = [{"date": d, "holidays": names} for d, names in R.HOLIDAYS] + [{"date": "TBA", "holidays": None}]
    path = R.write_json_array(tmp_folder, "holidays", rows)
    cal = calendar_from_snapshot(read_json(spark, path, schemas.RAW_HOLIDAYS)).collect()
    got = {r.date: r.holidays for r in cal}
    assert got[D(2022, 11, 11)] == ["Veterans Day", "Local Day"] and got[D(2022, 11, 7)] == []
    assert None in got and len(cal) == 8 and {r.country for r in cal} == {"US"}


def test_landed_snapshot_round_trip_cleans_like_pages(spark, small_dir, tmp_folder):
    from marquee.operators.pages import page_event_records
    from marquee.plans import jobs
    from marquee.plans.inputs import landed
    from marquee.sources.sinks import SNAPSHOT_TIMESTAMPS

    jobs.listings_landing_job(spark, small_dir, tmp_folder)
    snap = read_json(spark, f"{tmp_folder}/listing_records.json", jobs.RECORD_SNAPSHOT_SCHEMA,
                     timestamp_format=SNAPSHOT_TIMESTAMPS)
    direct = page_event_records(landed(spark, small_dir).listing_pages)
    a = sorted(map(repr, clean_listings(snap).collect()))
    b = sorted(map(repr, clean_listings(direct).collect()))
    assert a == b and len(a) > 0
