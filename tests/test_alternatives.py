"""Dry alternatives for wet events, on rows made up for each case."""

from __future__ import annotations

import datetime as dt

from marquee.operators.alternatives import dry_alternatives

DAY, NEXT = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
SCHEDULE = "id string, start_date date, event_type string, city string, daytime_forecast string, night_forecast string"
GRID = "city string, latitude double, longitude double"
PLACES = [("Northville", 41.0, -80.0), ("Midtown", 40.0, -80.0), ("MIDTOWN ", 0.0, 0.0), ("Southport", 39.0, -80.0), ("Farside", -40.0, 100.0), ("Nowhere", None, None)]


def test_nearest_dry_event(spark):
    rows = [
        ("wet", DAY, "Music", " midtown", "Light Rain", "Clear"),
        ("wet", DAY, "Music", " midtown", "Sunny", "Clear"),
        ("south", DAY, "Music", "Southport", "Sunny", "Clear"),
        ("north", DAY, "Music", "Northville", "Sunny", "Clear"),
        ("half known", DAY, "Music", "Midtown", "Sunny", None),
        ("other kind", DAY, "Sports", "Midtown", "Sunny", "Clear"),
        ("other day", NEXT, "Music", "Midtown", "Sunny", "Clear"),
        ("snow", DAY, "Sports", "Farside", None, "Snow"),
        ("alone", NEXT, "Sports", "Midtown", "Showers", "Clear"),
        ("no place", DAY, "Music", "Nowhere", "Rain", "Rain"),
        ("no city", DAY, "Music", None, "Rain", "Rain"),
        ("no kind", DAY, None, "Midtown", "Rain", "Rain"),
        ("no kind either", DAY, None, "Midtown", "Sunny", "Clear"),
    ]
    grid = spark.createDataFrame(PLACES, GRID)
    found = {r.id: (r.alternative_id, r.distance_km) for r in dry_alternatives(spark.createDataFrame(rows, SCHEDULE), grid).collect()}
    # "MIDTOWN " is the smallest of the names alike, so its coordinates count.
    assert found.pop("wet")[0] == "south"
    name, distance = found.pop("snow")
    assert name == "other kind" and distance > 5000
    assert found == {name: (None, None) for name in ("alone", "no place", "no city", "no kind")}


def test_same_place_and_smallest_id(spark):
    rows = [("w", DAY, "Music", "Midtown", "Rain", "Rain")] + [(f"d{i}", DAY, "Music", "midtown", "Sunny", "Clear") for i in range(9, 3, -1)]
    schedule, grid = spark.createDataFrame(rows, SCHEDULE), spark.createDataFrame(PLACES[1:2], GRID)
    assert [tuple(r) for r in dry_alternatives(schedule, grid).collect()] == [("w", "d4", 0.0)]
    assert dry_alternatives(schedule.limit(0), grid).count() == 0
