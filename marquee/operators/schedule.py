"""The event schedule: clean listings with weather and holidays.

Listings and forecasts are matched within their daily snapshot: the UTC date
of ``fetched_at`` on both sides. A listing is repeated for every matching day
period and every matching night period, so duplicated forecast periods or two
night periods on one date give several rows; nothing is silently
de-duplicated. Holidays come from the snapshot's week calendar and never
duplicate a listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import utc_date
from marquee.operators.lookup import attach

SNAPSHOT_KEYS = ["snapshot_date", "start_date", "city"]

SCHEDULE_COLUMNS = (
    "start_date", "city", "snapshot_date", "id", "name", "url", "description",
    "info", "please_note", "venue_name", "zip_code", "start_time", "event_type",
    "genre", "sub_genre", "min_ticket_price", "max_ticket_price", "market",
    "daytime_temperature", "daytime_forecast", "night_temperature",
    "night_forecast", "holidays",
)

SCHEDULE_ORDER = ("start_date", "start_time", "id")


def with_snapshot_date(df: DataFrame, ts: str = "fetched_at") -> DataFrame:
    """Add ``snapshot_date``, the UTC calendar date of the fetch."""
    return df.withColumn("snapshot_date", utc_date(ts))


def day_periods(forecasts: DataFrame) -> DataFrame:
    """Daytime periods keyed by snapshot, date and city."""
    return forecasts.where(F.col("is_daytime")).select(
        utc_date("fetched_at").alias("snapshot_date"),
        "start_date",
        "city",
        F.col("temperature").alias("daytime_temperature"),
        F.col("short_forecast").alias("daytime_forecast"),
    )


def night_periods(forecasts: DataFrame) -> DataFrame:
    """Night periods keyed by snapshot, date and city; a NULL day flag is
    in neither slice."""
    return forecasts.where(~F.col("is_daytime")).select(
        utc_date("fetched_at").alias("snapshot_date"),
        "start_date",
        "city",
        F.col("temperature").alias("night_temperature"),
        F.col("short_forecast").alias("night_forecast"),
    )


def us_calendar(holidays: DataFrame, country: str = "US") -> DataFrame:
    """Holiday table rows of one country, keyed by date."""
    return holidays.where(F.col("country") == F.lit(country)).select(
        F.col("date").alias("start_date"), "holidays"
    )


def attach_day_weather(listings: DataFrame, forecasts: DataFrame) -> DataFrame:
    return attach(listings, day_periods(forecasts), SNAPSHOT_KEYS)


def attach_night_weather(listings: DataFrame, forecasts: DataFrame) -> DataFrame:
    return attach(listings, night_periods(forecasts), SNAPSHOT_KEYS)


def attach_holidays(listings: DataFrame, calendar: DataFrame, days: int = 7) -> DataFrame:
    """Holiday names for start dates from snapshot+1 to snapshot+days.

    ``calendar`` has one row per date (``start_date``, ``holidays``). A date
    outside the week, or missing from the calendar, gets NULL.
    """
    window = F.col("start_date").between(
        F.date_add("snapshot_date", 1), F.date_add("snapshot_date", days)
    )
    joined = attach(listings, calendar.withColumnRenamed("holidays", "_names"), ["start_date"])
    return joined.withColumn("holidays", F.when(window, F.col("_names"))).drop("_names")


def day_weather(listings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Each clean listing with the daytime forecast of its snapshot."""
    return attach_day_weather(with_snapshot_date(listings), forecasts).select(
        "snapshot_date", "start_date", "city", "id", "start_time",
        "daytime_temperature", "daytime_forecast",
    )


def night_weather(listings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Each clean listing with the night forecast of its snapshot."""
    return attach_night_weather(with_snapshot_date(listings), forecasts).select(
        "snapshot_date", "start_date", "city", "id", "start_time",
        "night_temperature", "night_forecast",
    )


def holiday_lookup(listings: DataFrame, holidays: DataFrame, days: int = 7) -> DataFrame:
    """Each clean listing with the holiday names of its start date."""
    return attach_holidays(with_snapshot_date(listings), us_calendar(holidays), days).select(
        "snapshot_date", "id", "start_date", "start_time", "holidays"
    )


def weather_pairs(forecasts: DataFrame, snapshot: Column | None = None) -> DataFrame:
    """Every (day period, night period) pairing per snapshot, date and city. A snapshot
    is the UTC date of the fetch, or what ``snapshot`` says.

    A key with d day and n night periods gives d x n pairs, or d (n) pairs
    with NULL night (day) values when the other slice has none; a listing
    joined to these pairs gets exactly the rows of joining it to the day
    slice and then to the night slice. The periods of one city, date and
    snapshot (a few per fetch) are gathered per key and expanded with
    ``explode_outer``; every pair built is an output row the schedule needs.
    Spark estimates this aggregate near the size of the forecast scan, so
    the planner broadcasts it while it is small and shuffles beyond that.
    """
    periods = forecasts.where(
        F.col("is_daytime").isNotNull()
        & F.col("start_date").isNotNull()
        & F.col("city").isNotNull()
    ).select(
        (utc_date("fetched_at") if snapshot is None else snapshot).alias("snapshot_date"),
        "start_date",
        "city",
        "is_daytime",
        F.struct("temperature", "short_forecast").alias("_p"),
    )
    # Grouping by one struct column leaves the pairs partitioned by that
    # struct, not by the join keys. A shuffled join then reads both sides
    # through its own exchanges, which is what lets adaptive execution split
    # a hot key of the listings; a broadcast join is unaffected.
    grouped = periods.groupBy(F.struct(*SNAPSHOT_KEYS).alias("_key")).agg(
        F.collect_list(F.when(F.col("is_daytime"), F.col("_p"))).alias("_day"),
        F.collect_list(F.when(~F.col("is_daytime"), F.col("_p"))).alias("_night"),
    ).select("_key.*", "_day", "_night")
    return (
        grouped.select(*SNAPSHOT_KEYS, "_night", F.explode_outer("_day").alias("_d"))
        .select(*SNAPSHOT_KEYS, "_d", F.explode_outer("_night").alias("_n"))
        .select(
            *SNAPSHOT_KEYS,
            F.col("_d.temperature").alias("daytime_temperature"),
            F.col("_d.short_forecast").alias("daytime_forecast"),
            F.col("_n.temperature").alias("night_temperature"),
            F.col("_n.short_forecast").alias("night_forecast"),
        )
    )


def attach_weather(listings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Listings with their day and night forecasts in one join.

    One join of the large side instead of two: when the pairs are too big to
    broadcast, the listings are shuffled once, and adaptive execution can
    split a hot (snapshot, date, city) partition, which it cannot do between
    two chained joins that share a partitioning.
    """
    return attach(listings, weather_pairs(forecasts), SNAPSHOT_KEYS)


def schedule_rows(listings: DataFrame, forecasts: DataFrame, holidays: DataFrame) -> DataFrame:
    """The schedule rows, unordered."""
    enriched = attach_weather(with_snapshot_date(listings), forecasts)
    enriched = attach_holidays(enriched, us_calendar(holidays))
    return enriched.select(*SCHEDULE_COLUMNS)


def in_schedule_order(df: DataFrame) -> DataFrame:
    """Sort by start date, start time and id, ascending with NULLs first."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in SCHEDULE_ORDER])


def schedule(listings: DataFrame, forecasts: DataFrame, holidays: DataFrame) -> DataFrame:
    """Every real listing with its day and night forecast and holidays, in
    date order."""
    return in_schedule_order(schedule_rows(listings, forecasts, holidays))


def first_rows(schedule_df: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` schedule rows, only the sort keys, so rows tied at the
    cut are interchangeable. ``orderBy`` + ``limit`` plans a top-k per task
    and a final merge, never a full sort."""
    keys = schedule_df.select(*SCHEDULE_ORDER)
    return in_schedule_order(keys).limit(n)


# Forecast words that call for precipitation, matched case-insensitively.
PRECIPITATION_WORDS = ("rain", "snow", "shower", "thunderstorm")


def calls_for_precipitation() -> Column:
    """Whether a schedule row's day or night forecast names rain or snow; false without one."""
    pattern = "(?i)(" + "|".join(PRECIPITATION_WORDS) + ")"
    wet = F.col("daytime_forecast").rlike(pattern) | F.col("night_forecast").rlike(pattern)
    return F.coalesce(wet, F.lit(False))


def precipitation_events(schedule_df: DataFrame) -> DataFrame:
    """Schedule rows whose day or night forecast calls for precipitation."""
    return schedule_df.where(calls_for_precipitation()).select(
        "snapshot_date", "id", "start_date", "start_time", "city",
        "daytime_forecast", "night_forecast",
    )
