"""Streaming jobs over landing forecast fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.forecasts import clean_forecasts

LATEST_KEYS = ("city", "start_date", "is_daytime")
LATEST_SCHEMA = "city STRING, start_date DATE, is_daytime BOOLEAN, fetched_at TIMESTAMP, temperature BIGINT, short_forecast STRING"


def latest_periods(periods: DataFrame) -> DataFrame:
    """Newest period per city, date and day flag: latest fetch, then
    highest temperature (NULL lowest), then greatest short forecast.

    A ``max`` over a struct in that order, so it aggregates partially per
    task and merges across batches.
    """
    best = F.max(F.struct("fetched_at", "temperature", "short_forecast")).alias("_b")
    return periods.groupBy(*LATEST_KEYS).agg(best).select(*LATEST_KEYS, "_b.*")


def forecast_stream(records: DataFrame) -> DataFrame:
    """Landing forecast fetches flattened to periods with a usable date and
    day flag."""
    return clean_forecasts(records).where(
        F.col("start_date").isNotNull() & F.col("is_daytime").isNotNull()
    )
