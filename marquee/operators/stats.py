"""Counts, rankings and histories over clean listings and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import utc_date, week_start


def events_per_city_day(listings: DataFrame) -> DataFrame:
    """Distinct events and listing rows per city and local start date."""
    return (
        listings.where(F.col("city").isNotNull() & F.col("start_date").isNotNull())
        .groupBy("city", "start_date")
        .agg(F.count_distinct("id").alias("events"), F.count(F.lit(1)).alias("listings"))
    )


def genre_daily_counts(listings: DataFrame) -> DataFrame:
    """Distinct events and the lowest price per start date, segment, genre."""
    return (
        listings.where(F.col("start_date").isNotNull())
        .groupBy("start_date", "event_type", "genre")
        .agg(F.count_distinct("id").alias("events"), F.min("min_ticket_price").alias("min_price"))
    )


def venue_rankings(listings: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` venues with the most distinct events in each market.

    Venues are counted first (one row per market and venue), so the ranking
    window only sees aggregated venues, and Spark applies the rank limit
    inside each task before the window's shuffle.
    """
    counted = (
        listings.where(F.col("venue_name").isNotNull())
        .groupBy("market", "venue_name", "city")
        .agg(F.count_distinct("id").alias("events"))
    )
    w = Window.partitionBy("market").orderBy(
        F.col("events").desc(), F.col("venue_name").asc(), F.col("city").asc_nulls_first()
    )
    ranked = counted.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top).select("market", "rank", "venue_name", "city", "events")


def listing_lifespan(listings: DataFrame) -> DataFrame:
    """First and last listing, snapshots, records and start dates per id.

    An event has few distinct dates, so they are gathered as sets; two distinct
    counts would send every record through the shuffle twice."""
    return listings.groupBy("id").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.size(F.collect_set(utc_date("fetched_at"))).cast("long").alias("snapshots"),
        F.count(F.lit(1)).alias("records"),
        F.size(F.collect_set("start_date")).cast("long").alias("start_dates"),
    )


def price_history(listings: DataFrame) -> DataFrame:
    """Rows at which an event's listed price range changed.

    Exact repeats are removed first. Rows are ordered per id by fetched_at,
    landed_at, request_id and page; a row is a change when it is the id's
    first or its (min, max) differs from the previous row's, NULL equal to
    NULL.

    The ordering is split in two levels so that an event listed very often
    is never sorted in a single task: prices are compared within each
    (id, fetch hour) first, and each hour's first row is then compared with
    the last row of the id's previous listed hour, from one summary row per
    (id, hour). Any time-ordered bucketing gives the same changes; hours of
    the epoch keep buckets small and independent of the session zone.
    """
    order = ["fetched_at", "landed_at", "request_id", "page"]
    # Only the compared columns matter: rows equal in them are never a
    # change after one another, so de-duplicating the narrow projection
    # gives the same changes and shuffles far less than whole rows.
    rows = listings.select(
        "id", *order, "min_ticket_price", "max_ticket_price"
    ).distinct().withColumn(
        "_bucket", F.floor(F.unix_micros("fetched_at") / F.lit(3_600_000_000)).cast("long")
    )
    in_bucket = Window.partitionBy("id", "_bucket").orderBy(*order)
    rows = rows.select(
        "*",
        F.lag("min_ticket_price").over(in_bucket).alias("_pmin"),
        F.lag("max_ticket_price").over(in_bucket).alias("_pmax"),
        F.row_number().over(in_bucket).alias("_pos"),
    )
    last_of_bucket = rows.groupBy("id", "_bucket").agg(
        F.max_by(
            F.struct(F.col("min_ticket_price").alias("lmin"), F.col("max_ticket_price").alias("lmax")),
            F.struct(*order),
        ).alias("_last")
    )
    by_bucket = Window.partitionBy("id").orderBy("_bucket")
    carried = last_of_bucket.select(
        "id", "_bucket", F.lag("_last").over(by_bucket).alias("_prev_bucket")
    )
    joined = rows.join(carried, ["id", "_bucket"], "left")
    first_in_bucket = F.col("_pos") == 1
    prev_min = F.when(first_in_bucket, F.col("_prev_bucket.lmin")).otherwise(F.col("_pmin"))
    prev_max = F.when(first_in_bucket, F.col("_prev_bucket.lmax")).otherwise(F.col("_pmax"))
    is_first = first_in_bucket & F.col("_prev_bucket").isNull()
    changed = is_first | ~(
        F.col("min_ticket_price").eqNullSafe(prev_min) & F.col("max_ticket_price").eqNullSafe(prev_max)
    )
    return joined.where(changed).select(
        "id",
        "fetched_at",
        "min_ticket_price",
        "max_ticket_price",
        F.when(~is_first, prev_min).alias("prev_min_price"),
        F.when(~is_first, prev_max).alias("prev_max_price"),
    )


def _daytime(forecasts: DataFrame) -> DataFrame:
    return forecasts.where(
        F.col("is_daytime") & F.col("start_date").isNotNull() & F.col("temperature").isNotNull()
    )


def forecast_revisions(forecasts: DataFrame) -> DataFrame:
    """How each city's daytime forecast for a date changed across fetches.

    First and last temperatures come from the earliest and latest fetch,
    the highest when one fetch has several periods; all are aggregates, so
    the work is partial per task.
    """
    day = _daytime(forecasts)
    return day.groupBy("city", "start_date").agg(
        F.count_distinct("fetched_at").alias("fetches"),
        F.min_by("temperature", F.struct(F.col("fetched_at"), -F.col("temperature"))).alias("first_temperature"),
        F.max_by("temperature", F.struct("fetched_at", "temperature")).alias("last_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
    ).withColumn("spread", F.col("max_temperature") - F.col("min_temperature"))


def forecast_lead_drift(forecasts: DataFrame, max_lead: int = 7) -> DataFrame:
    """Per city and lead (1..max_lead days), the mean absolute difference
    between a daytime forecast and the last forecast for the same date."""
    day = _daytime(forecasts)
    finals = day.groupBy("city", "start_date").agg(
        F.max("fetched_at").alias("_last_fetch"),
        F.max_by("temperature", F.struct("fetched_at", "temperature")).alias("_final"),
    )
    lead = F.date_diff("start_date", utc_date("fetched_at"))
    early = day.select("city", "start_date", "fetched_at", "temperature", lead.alias("lead")).where(
        F.col("lead").between(1, max_lead)
    )
    paired = early.join(finals, ["city", "start_date"], "inner").where(
        F.col("fetched_at") < F.col("_last_fetch")
    )
    return paired.groupBy("city", F.col("lead").cast("int").alias("lead")).agg(
        F.count(F.lit(1)).alias("periods"),
        F.avg(F.abs(F.col("temperature") - F.col("_final")).cast("double")).alias("mean_abs_diff"),
    )


def market_week_prices(current: DataFrame) -> DataFrame:
    """Weekly price overview per market from current listings.

    The exact median is the 50th percentile with interpolation (the mean of
    the two middle values for an even count). Its buffer holds one value per
    current event of a market and week, bounded by distinct events rather
    than by raw record volume.
    """
    dated = current.where(F.col("start_date").isNotNull())
    return dated.groupBy("market", week_start("start_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count("min_ticket_price").alias("priced"),
        F.min("min_ticket_price").alias("min_price"),
        F.percentile("min_ticket_price", 0.5).alias("median_min_price"),
        F.max("max_ticket_price").alias("max_price"),
    )


def holiday_event_counts(holidays: DataFrame, current: DataFrame, country: str = "US") -> DataFrame:
    """Events falling on each holiday, by holiday name (0 when none)."""
    names = holidays.where(
        (F.col("country") == F.lit(country)) & (F.size("holidays") > 0)
    ).select("date", F.explode(F.array_distinct("holidays")).alias("holiday"))
    per_date = (
        current.where(F.col("start_date").isNotNull())
        .groupBy(F.col("start_date").alias("date"))
        .agg(F.count_distinct("id").alias("events"))
    )
    return names.join(per_date, "date", "left").select(
        "date", "holiday", F.coalesce(F.col("events"), F.lit(0).cast("bigint")).alias("events")
    )


def venue_double_bookings(listings: DataFrame) -> DataFrame:
    """Venue slots listing several distinct events at once.

    Per snapshot, venue (name and city, exact) and local start date and
    time, the slots where more than one distinct event id is listed: an
    event re-issued under a new id, or a scheduling error. Rows without a
    venue, date or time are left out. A grouped aggregate, partial per task.
    """
    slots = listings.where(
        F.col("venue_name").isNotNull()
        & F.col("start_date").isNotNull()
        & F.col("start_time").isNotNull()
    )
    return (
        slots.groupBy(
            utc_date("fetched_at").alias("snapshot_date"),
            "venue_name", "city", "start_date", "start_time",
        )
        .agg(
            F.count_distinct("id").alias("events"),
            F.count(F.lit(1)).alias("listings"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .where(F.col("events") > 1)
    )
