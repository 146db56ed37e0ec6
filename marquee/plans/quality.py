"""Data-quality queries over the raw feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import coverage, quality
from marquee.plans import inputs
from marquee.plans.inputs import landed
from marquee.sources import replace_table, scratch_dir


def listing_field_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.listing_field_quality(landed(spark, tables_dir).listing_records)


def duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_listings(landed(spark, tables_dir).read("listing_records", declared=False))


def late_arrivals(
    spark: SparkSession, tables_dir: str, max_delay: dt.timedelta = dt.timedelta(hours=24)
) -> DataFrame:
    return quality.late_arrivals(landed(spark, tables_dir).listing_records, max_delay)


def listings_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write raw event records failing a check to a quarantine table and
    return it; cleaning is not affected."""
    path = out_dir or scratch_dir(spark, "listings_quarantine")
    replace_table(quality.listings_quarantine(landed(spark, tables_dir).listing_records), path)
    return spark.read.parquet(path)


def forecasts_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write failing forecast fetches and periods to a quarantine table and
    return it; cleaning is not affected."""
    path = out_dir or scratch_dir(spark, "forecasts_quarantine")
    replace_table(quality.forecasts_quarantine(landed(spark, tables_dir).forecast_records), path)
    return spark.read.parquet(path)


def night_period_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.night_period_conflicts(inputs.forecasts(spark, tables_dir))


def cities_without_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.cities_without_forecast(
        inputs.listings(spark, tables_dir), inputs.forecasts(spark, tables_dir)
    )


def forecast_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coverage.forecast_coverage(
        inputs.listings(spark, tables_dir), inputs.forecasts(spark, tables_dir)
    )


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = landed(spark, tables_dir)
    return coverage.city_name_variants(t.listing_records, t.forecast_records, t.city_grid)


def city_grid_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = landed(spark, tables_dir)
    return coverage.city_grid_match(t.listing_records, t.forecast_records, t.city_grid)
