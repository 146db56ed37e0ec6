"""Reading the landed feeds with the columns each query needs.

Declared read schemas name only the nested leaves a query uses, so the
Parquet reader skips long unused fields (forecast texts, images, links)
instead of decoding them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.current import RECENCY, newest_per_key
from marquee.operators.forecasts import clean_forecasts
from marquee.operators.holidays import holiday_table
from marquee.operators.listings import clean_listings
from marquee.sources import LandedTables

# Forecast fetches with only the period fields the clean table keeps.
FORECASTS_FOR_CLEANING = (
    "city STRING, fetched_at TIMESTAMP, forecasts ARRAY<STRUCT<startTime: STRING, "
    "isDaytime: BOOLEAN, temperature: BIGINT, shortForecast: STRING>>"
)


def landed(spark: SparkSession, tables_dir: str) -> LandedTables:
    return LandedTables(spark, tables_dir)


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean listings of the landed raw event records."""
    return clean_listings(landed(spark, tables_dir).listing_records)


def forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean forecast periods of the landed city forecasts."""
    return clean_forecasts(landed(spark, tables_dir).read("forecast_records", schema=FORECASTS_FOR_CLEANING))


def holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean holiday table of the landed lookups."""
    return holiday_table(landed(spark, tables_dir).holiday_responses)


def current_listings(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The newest clean record of every event id.

    With ``columns``, only those, the id and the columns that date a record; others,
    such as long descriptions, are then neither read nor shuffled."""
    clean = listings(spark, tables_dir)
    return newest_per_key(clean.select("id", *RECENCY, *columns) if columns else clean)
