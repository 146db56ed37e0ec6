"""Small hand-written feed records for operator tests.

All records are made up for the tests: event ids, venues, cities, prices and
forecasts are invented. They are written as JSON Lines so that the feed
readers are exercised too. The snapshot is 2022-11-06 (UTC).
"""

from __future__ import annotations

import json
import os

FETCHED = "2022-11-06T10:00:00Z"

EVENTS = [
    {"id": "e1", "name": "Full", "url": "https://example.test/1", "test": False,
     "description": "Live set", "info": "Doors 18:30", "pleaseNote": "No bags",
     "locale": "en-us", "type": "event",
     "dates": {"start": {"localDate": "2022-11-11", "localTime": "19:30:00"}},
     "_embedded": {"venues": [
         {"name": "Hall A", "city": {"name": "Denver"}, "postalCode": "80202"},
         {"name": "Decoy", "city": {"name": "Boulder"}, "postalCode": "00000"}]},
     "classifications": [
         {"segment": {"name": "Music"}, "genre": {"name": "Rock"}, "subGenre": {"name": "Indie"}},
         {"segment": {"name": "Decoy"}}],
     "priceRanges": [{"min": 25.0, "max": 80.5}, {"min": 1.0, "max": 999.0}]},
    {"id": "e2", "name": "Test record", "test": True},
    {"id": "e3", "name": "No test flag"},
    {"id": "e4", "name": "Two nights", "test": False,
     "dates": {"start": {"localDate": "2022-11-07"}},
     "_embedded": {"venues": [{"name": "Hall B", "city": {"name": "Boulder"}, "postalCode": "08030"}]}},
    {"id": "e5", "name": "Empty arrays", "test": False, "description": "",
     "dates": {"start": {"localDate": "2022-11-11"}},
     "_embedded": {"venues": []}, "classifications": [], "priceRanges": []},
    {"id": "e6", "name": "Lower-case city", "test": False,
     "dates": {"start": {"localDate": "2022-11-11", "localTime": "09:00:00"}},
     "_embedded": {"venues": [{"name": "Hall C", "city": {"name": "denver"}}]}},
    {"id": "e7", "name": "Eighth day", "test": False,
     "dates": {"start": {"localDate": "2022-11-14", "localTime": "12:00:00"}},
     "_embedded": {"venues": [{"name": "Hall A", "city": {"name": "Denver"}}]}},
    {"id": "e8", "name": "Bad date", "test": False, "extraField": "drift",
     "dates": {"start": {"localDate": "TBA"}},
     "_embedded": {"venues": [{"name": "Hall A", "city": {"name": "Denver"}}]}},
]

WEATHER = [
    {"city": "Denver", "forecasts": [
        {"startTime": "2022-11-11T06:00:00-07:00", "isDaytime": True, "temperature": 45,
         "shortForecast": "Sunny", "unused": 1},
        {"startTime": "2022-11-11T18:00:00-07:00", "isDaytime": False, "temperature": 20,
         "shortForecast": "Clear"},
        {"startTime": "2022-11-14T06:00:00-07:00", "isDaytime": True, "temperature": 38,
         "shortForecast": "Snow"}]},
    {"city": "Boulder", "forecasts": [
        {"startTime": "2022-11-07T02:00:00-07:00", "isDaytime": False, "temperature": 28,
         "shortForecast": "Fog"},
        {"startTime": "2022-11-07T18:00:00-07:00", "isDaytime": False, "temperature": 33,
         "shortForecast": "Cloudy"}]},
    {"city": "Morrison", "forecasts": []},
    {"city": "Grand Junction", "forecasts": None},
]

HOLIDAYS = [
    ("2022-11-07", []),
    ("2022-11-08", ["Election Day"]),
    ("2022-11-09", []),
    ("2022-11-10", []),
    ("2022-11-11", ["Veterans Day", "Local Day"]),
    ("2022-11-12", []),
    ("2022-11-13", []),
]


def with_fetch(rows: list[dict]) -> list[dict]:
    return [{**r, "fetched_at": FETCHED} for r in rows]


def write_jsonl(folder: str, name: str, rows: list[dict]) -> str:
    path = os.path.join(folder, f"{name}.jsonl")
    with open(path, "w", encoding="utf-8") as f:
        for r in rows:
            f.write(json.dumps(r) + "\n")
    return path


def write_json_array(folder: str, name: str, rows: list[dict]) -> str:
    path = os.path.join(folder, f"{name}.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write(json.dumps(rows))
    return path
