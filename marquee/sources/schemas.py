"""Declared schemas of the landed feeds and of the API response bodies.

Schemas are Spark DDL strings, accepted by ``DataFrameReader.schema`` and
``from_json`` alike.

Declaring the schema skips an inference pass over the data, keeps the output
types stable when a field is missing from a whole batch, and lets the
Parquet reader prune nested fields.
"""

from __future__ import annotations

# Nested parts of an event, as the search API sends them.
DATES_TYPE = (
    "STRUCT<start: STRUCT<localDate: STRING, localTime: STRING, "
    "dateTimeTBA: BOOLEAN>, timezone: STRING, status: STRUCT<code: STRING>>"
)
EMBEDDED_TYPE = (
    "STRUCT<venues: ARRAY<STRUCT<id: STRING, name: STRING, "
    "city: STRUCT<name: STRING>, postalCode: STRING, "
    "state: STRUCT<stateCode: STRING>>>>"
)
CLASSIFICATIONS_TYPE = (
    "ARRAY<STRUCT<primary: BOOLEAN, segment: STRUCT<name: STRING>, "
    "genre: STRUCT<name: STRING>, subGenre: STRUCT<name: STRING>>>"
)
PRICE_RANGES_TYPE = (
    "ARRAY<STRUCT<type: STRING, currency: STRING, min: DOUBLE, max: DOUBLE>>"
)

# The fields of one event record, in the order the feed stores them.
EVENT_FIELDS = (
    "name STRING, type STRING, url STRING, locale STRING, test BOOLEAN, "
    "description STRING, info STRING, pleaseNote STRING, "
    f"dates {DATES_TYPE}, _embedded {EMBEDDED_TYPE}, "
    f"classifications {CLASSIFICATIONS_TYPE}, priceRanges {PRICE_RANGES_TYPE}, "
    "promoter STRUCT<id: STRING, name: STRING>, "
    "ageRestrictions STRUCT<legalAgeEnforced: BOOLEAN>, "
    "_links STRUCT<self: STRUCT<href: STRING>>"
)

# Raw event records: one event of one fetched search page, with the request
# it came from and when it was fetched and landed.
LISTING_RECORDS = (
    "id STRING, request_id STRING, market INT, country STRING, page INT, "
    "fetched_at TIMESTAMP, landed_at TIMESTAMP, " + EVENT_FIELDS
)

# One forecast period; startTime stays text so its local date can be read as
# written, without a time zone conversion.
PERIOD_FIELDS = (
    "number INT, name STRING, startTime STRING, endTime STRING, "
    "isDaytime BOOLEAN, temperature BIGINT, temperatureUnit STRING, "
    "windSpeed STRING, windDirection STRING, shortForecast STRING"
)

FORECAST_RECORDS = (
    f"city STRING, fetched_at TIMESTAMP, "
    f"forecasts ARRAY<STRUCT<{PERIOD_FIELDS}, detailedForecast STRING>>"
)

LISTING_PAGES = (
    "fetch_id BIGINT, request_id STRING, country STRING, market INT, page INT, "
    "fetched_at TIMESTAMP, status INT, body STRING"
)

FORECAST_RESPONSES = (
    "grid_id STRING, grid_x INT, grid_y INT, fetched_at TIMESTAMP, status INT, "
    "body STRING"
)

CITY_GRID = (
    "city STRING, latitude DOUBLE, longitude DOUBLE, grid_id STRING, "
    "grid_x INT, grid_y INT"
)

HOLIDAY_RESPONSES = (
    "country STRING, year INT, month INT, day INT, fetched_at TIMESTAMP, "
    "status INT, body STRING"
)

# Response bodies, parsed with from_json.
SEARCH_PAGE_BODY = (
    f"STRUCT<_embedded: STRUCT<events: ARRAY<STRUCT<id STRING, {EVENT_FIELDS}>>>, "
    "page: STRUCT<size: INT, totalElements: BIGINT, totalPages: INT, number: INT>>"
)
FORECAST_BODY = (
    "STRUCT<properties: STRUCT<generatedAt: STRING, "
    f"periods: ARRAY<STRUCT<{PERIOD_FIELDS}>>>>"
)
HOLIDAY_BODY = "ARRAY<STRUCT<name: STRING>>"

# A raw holiday snapshot: one row per date looked up, with its names.
RAW_HOLIDAYS = "date STRING, holidays ARRAY<STRING>"

# A raw snapshot of all lookups: what each of them answered, NULL when it failed.
RAW_LOOKUPS = "country STRING, date DATE, fetched_at TIMESTAMP, status INT, holidays ARRAY<STRING>"

# Landed tables by name, as stored in a folder of landed tables.
LANDED = {
    "listing_records": LISTING_RECORDS,
    "listing_pages": LISTING_PAGES,
    "forecast_records": FORECAST_RECORDS,
    "forecast_responses": FORECAST_RESPONSES,
    "city_grid": CITY_GRID,
    "holiday_responses": HOLIDAY_RESPONSES,
}
