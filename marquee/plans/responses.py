"""Queries over landed API responses: search pages, forecast grids and
holiday lookups."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import utc_date
from marquee.operators import grid, holidays, pages
from marquee.operators.inventory import field_inventory
from marquee.operators.scope import stack_batches as stack
from marquee.plans.inputs import landed


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event record listed on each landed search page."""
    return pages.page_records(landed(spark, tables_dir).listing_pages)


def missing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search request, the result pages that never landed."""
    return pages.missing_pages(landed(spark, tables_dir).listing_pages)


def page_count_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests whose landed pages disagree on the total page count."""
    return pages.page_count_conflicts(landed(spark, tables_dir).listing_pages)


def stack_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event records of both landings aligned by column name."""
    t = landed(spark, tables_dir)
    return stack(t.listing_records, pages.page_records(t.listing_pages))


def forecast_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per forecast period of every landed grid response."""
    return grid.forecast_periods(landed(spark, tables_dir).forecast_responses)


def locate_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed grid responses with the cities of their grid cell."""
    t = landed(spark, tables_dir)
    return grid.locate_cities(t.forecast_responses, t.city_grid)


def unlisted_grid_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched grid cells that belong to no known city."""
    t = landed(spark, tables_dir)
    return grid.unlisted_grid_cells(t.forecast_responses, t.city_grid)


def holiday_names(spark: SparkSession, tables_dir: str, country: str = "US") -> DataFrame:
    """Each holiday lookup of ``country`` reduced to its date and names."""
    return holidays.holiday_names(landed(spark, tables_dir).holiday_responses, country)


def latest_lookup_date(responses: DataFrame) -> dt.date:
    """UTC date of the latest holiday lookup: the default run date."""
    return responses.agg(F.max(utc_date("fetched_at"))).first()[0]


def holiday_calendar(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date | None = None,
    days: int = 7,
    country: str = "US",
) -> DataFrame:
    """Dense calendar of the ``days`` days after ``as_of``.

    Without ``as_of`` the run date is the date of the latest lookup.
    """
    responses = landed(spark, tables_dir).holiday_responses
    if as_of is None:
        as_of = latest_lookup_date(responses)
    return holidays.holiday_calendar(responses, as_of, days, country)


def holiday_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates in each country's lookup range with no usable answer."""
    return holidays.holiday_gaps(landed(spark, tables_dir).holiday_responses)


def feed_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field found in the landed response bodies, to notice when a feed changes."""
    bodies = [
        landed(spark, tables_dir).read(name, schema="body STRING, fetched_at TIMESTAMP").select(F.lit(name).alias("source"), "body", "fetched_at")
        for name in ("listing_pages", "forecast_responses", "holiday_responses")
    ]
    return field_inventory(reduce(DataFrame.unionByName, bodies))
