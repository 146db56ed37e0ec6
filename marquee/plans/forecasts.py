"""Queries over the raw city forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import forecasts as ops
from marquee.operators.nearest import borrowed_forecasts
from marquee.plans.inputs import forecasts as clean
from marquee.plans.inputs import landed


def forecasts_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per forecast period with the period's local start date."""
    return clean(spark, tables_dir)


def unnest_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.unnest_periods(landed(spark, tables_dir).forecast_records)


def period_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.period_fields(ops.unnest_periods(landed(spark, tables_dir).forecast_records))


def period_local_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    periods = ops.unnest_periods(landed(spark, tables_dir).forecast_records)
    return ops.period_local_date(periods).select("city", "fetched_at", "startTime", "start_date")


def forecast_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For cities without a forecast on a day, that of the nearest city with one."""
    return borrowed_forecasts(clean(spark, tables_dir), landed(spark, tables_dir).city_grid)
