"""Flattening of city forecast fetches into one row per forecast period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import leading_local_date


def unnest_periods(df: DataFrame, periods: str = "forecasts", keep=("city", "fetched_at")) -> DataFrame:
    """One row per element of the period list, its fields as columns.

    A NULL or empty list contributes no row; a NULL element gives one row of
    NULL fields. ``keep`` columns of the fetch come first.
    """
    return (
        df.select(*keep, F.explode(periods).alias("_period"))
        .select(*keep, "_period.*")
    )


def period_fields(periods: DataFrame) -> DataFrame:
    """The period fields the schedule needs, under snake-case names."""
    return periods.select(
        "city",
        "startTime",
        F.col("isDaytime").alias("is_daytime"),
        "temperature",
        F.col("shortForecast").alias("short_forecast"),
    )


def period_local_date(periods: DataFrame, start: str = "startTime") -> DataFrame:
    """The calendar date written at the start of the period's local start.

    The offset is ignored, never applied, so a period starting at 18:00 local
    time stays on its date in every session time zone.
    """
    return periods.withColumn("start_date", leading_local_date(start))


def clean_forecasts(raw: DataFrame) -> DataFrame:
    """City forecast fetches to one row per period with its local date."""
    return unnest_periods(raw).select(
        "city",
        F.col("isDaytime").alias("is_daytime"),
        "temperature",
        F.col("shortForecast").alias("short_forecast"),
        leading_local_date("startTime").alias("start_date"),
        "fetched_at",
    )
