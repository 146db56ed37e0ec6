"""One up-to-date schedule row per event, while listings and forecasts keep arriving.

Both feeds run through one query, so each batch may hold records of either. A batch adds
three small parts: the newest listing of each event in it, its latest forecasts, and the
schedule rows that these change. Such rows belong to events listed in the batch and to known
events on a date and in a city whose forecast it brings. Nothing stored is rewritten;
a reader takes the last row of each event. Parts are numbered by batch, so a batch that
is replayed after a stop adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.current import newest_per_key
from marquee.operators.lookup import attach
from marquee.operators.schedule import SCHEDULE_COLUMNS, us_calendar, with_snapshot_date
from marquee.sources.versioned import VersionedTable
from marquee.streaming.forecasts import LATEST_SCHEMA, forecast_stream, latest_periods
from marquee.streaming.listings import clean_stream

WEATHER_KEYS = ["city", "start_date"]


def both_feeds(records: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Landing event records and forecast fetches as one stream of ``listing`` or ``forecast``."""
    listings, periods = clean_stream(records), forecast_stream(forecasts)
    none = {n: F.lit(None).cast(df.schema).alias(n) for n, df in (("listing", listings), ("forecast", periods))}
    return listings.select(F.struct("*").alias("listing"), none["forecast"]).union(periods.select(none["listing"], F.struct("*").alias("forecast")))


def live_rows(listings: DataFrame, forecasts: DataFrame, holidays: DataFrame) -> DataFrame:
    """Schedule rows of listings, with the latest forecast of each date and city, whatever
    day it was fetched on. ``forecasts`` has one row per city, date and day flag."""
    sides = [
        F.max(F.when(F.col("is_daytime") == day, F.col(c))).alias(f"{name}_{end}")
        for day, name in ((True, "daytime"), (False, "night"))
        for c, end in (("temperature", "temperature"), ("short_forecast", "forecast"))
    ]
    weather = attach(with_snapshot_date(listings), forecasts.groupBy(*WEATHER_KEYS).agg(*sides), WEATHER_KEYS)
    return attach(weather, us_calendar(holidays), ["start_date"]).select(*SCHEDULE_COLUMNS)


class LiveSchedule:
    """The schedule under ``root``, kept by :meth:`merge` for ``foreachBatch``."""

    def __init__(self, spark: SparkSession, root: str, holidays: DataFrame, listing_schema: str, schedule_schema: str):
        self.holidays = holidays
        self.listings = VersionedTable(spark, f"{root}/listings", listing_schema)
        self.forecasts = VersionedTable(spark, f"{root}/forecasts", LATEST_SCHEMA)
        self.rows = VersionedTable(spark, f"{root}/schedule", f"{schedule_schema}, batch INT")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        part = batch_id + 1
        if part in self.rows.versions():
            return
        self.listings.commit(newest_per_key(batch.where("listing IS NOT NULL").select("listing.*")), part)
        self.forecasts.commit(latest_periods(batch.where("forecast IS NOT NULL").select("forecast.*")), part)
        seen = self.listings.read_all(last=part)
        renewed = self.forecasts.read_all(part, part).select(*WEATHER_KEYS).distinct()
        touched = self.listings.read_all(part, part).select("id").union(seen.join(renewed, WEATHER_KEYS, "left_semi").select("id"))
        current = newest_per_key(seen.join(touched.distinct(), "id", "left_semi"))
        weather = latest_periods(self.forecasts.read_all(last=part).join(current.select(*WEATHER_KEYS).distinct(), WEATHER_KEYS, "left_semi"))
        self.rows.commit(live_rows(current, weather, self.holidays).withColumn("batch", F.lit(part)), part)

    def read(self) -> DataFrame:
        """The schedule as it stands: one row per event."""
        return newest_per_key(self.rows.read_all(), order=("batch",)).select(*SCHEDULE_COLUMNS)
