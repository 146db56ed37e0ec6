"""Weather as it was known when a page was fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import utc_date
from marquee.operators.schedule import SCHEDULE_COLUMNS, attach_holidays, us_calendar, weather_pairs, with_snapshot_date


def valid_periods(forecasts: DataFrame) -> DataFrame:
    """Paired day and night periods with the time over which they were a city's newest
    forecast: from ``valid_from`` until before ``valid_to``, NULL for the last one.

    A newer forecast ends an older one also for dates that only the older one covers."""
    fetches = forecasts.where(F.col("city").isNotNull()).select("city", F.col("fetched_at").alias("valid_from")).distinct()
    following = F.lead("valid_from").over(Window.partitionBy("city").orderBy("valid_from"))
    pairs = weather_pairs(forecasts, F.col("fetched_at")).withColumnRenamed("snapshot_date", "valid_from")
    return pairs.join(fetches.withColumn("valid_to", following), ["city", "valid_from"])


def attach_weather_as_of(listings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Clean listings with the periods of the newest forecast of their city fetched at or
    before the listing's own ``fetched_at``.

    Each forecast is laid out over the days on which it was valid, so listings meet, by
    equal keys, only the few forecasts of their city that were valid on the same day.
    """
    last = F.lit(listings.agg(F.max(utc_date("fetched_at"))).first()[0]).cast("date")
    until = F.least(last, F.coalesce(utc_date("valid_to"), last))
    periods = valid_periods(forecasts).where(utc_date("valid_from") <= until)
    daily = periods.select("*", F.explode(F.sequence(utc_date("valid_from"), until)).alias("_day")).withColumnsRenamed({"city": "_city", "start_date": "_date"})
    dated = with_snapshot_date(listings)
    met = (
        (F.col("snapshot_date") == F.col("_day"))
        & (F.col("start_date") == F.col("_date"))
        & (F.col("city") == F.col("_city"))
        & (F.col("fetched_at") >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    )
    return dated.join(daily, met, "left").drop("_day", "_date", "_city", "valid_from", "valid_to")


def schedule_as_of(listings: DataFrame, forecasts: DataFrame, holidays: DataFrame) -> DataFrame:
    """Schedule rows, unordered, with the weather known at each listing's fetch."""
    enriched = attach_holidays(attach_weather_as_of(listings, forecasts), us_calendar(holidays))
    return enriched.select(*SCHEDULE_COLUMNS)
