"""Data-quality checks of the raw feeds.

Checks are expressions evaluated in one pass over the data; failing rows can
be set aside in a quarantine table while cleaning itself stays unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from marquee.functions import first_element, leading_local_date, strict_local_date, utc_date

_MICROS_PER_HOUR = 3_600_000_000


def _empty(array: str) -> Column:
    """True when an array column is NULL or has no element."""
    return F.coalesce(F.size(F.col(array)), F.lit(0)) <= 0


def listing_checks() -> list[tuple[str, Column]]:
    """Named checks of a raw event record, each true when the record fails."""
    local_date = F.col("dates.start.localDate")
    price = first_element("priceRanges")
    return [
        ("unknown_test_flag", F.col("test").isNull()),
        ("bad_start_date", local_date.isNotNull() & strict_local_date(local_date).isNull()),
        ("no_venue", first_element("_embedded.venues").isNull()),
        ("price_order", F.coalesce(price["min"] > price["max"], F.lit(False))),
    ]


def _reasons(checks: list[tuple[str, Column]]) -> Column:
    return F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    )


def listings_quarantine(records: DataFrame) -> DataFrame:
    """Raw event records failing at least one check, with the names of the
    failed checks in check order; repeats kept."""
    flagged = records.select(
        "id", "request_id", "page", "fetched_at", _reasons(listing_checks()).alias("reasons")
    )
    return flagged.where(F.size("reasons") > 0)


def forecasts_quarantine(records: DataFrame) -> DataFrame:
    """Forecast fetches without periods and periods with an unreadable
    start, no day flag or no temperature.

    One pass: ``explode_outer`` keeps fetches with a NULL or empty list as a
    single row, which is reported as 'no_periods'.
    """
    periods = records.select(
        "city",
        "fetched_at",
        _empty("forecasts").alias("_no_periods"),
        F.explode_outer("forecasts").alias("_p"),
    )
    checks = [
        ("bad_start_time", leading_local_date("_p.startTime").isNull()),
        ("no_day_flag", F.col("_p.isDaytime").isNull()),
        ("no_temperature", F.col("_p.temperature").isNull()),
    ]
    reasons = F.when(F.col("_no_periods"), F.array(F.lit("no_periods"))).otherwise(_reasons(checks))
    out = periods.select(
        "city",
        "fetched_at",
        F.when(~F.col("_no_periods"), F.col("_p.number")).alias("number"),
        reasons.alias("reasons"),
    )
    return out.where(F.size("reasons") > 0)


def listing_field_quality(records: DataFrame) -> DataFrame:
    """Daily counts of the raw event feed's quality problems.

    A single grouped aggregation with partial aggregation on the map side,
    so the shuffle carries one row per task and snapshot date.
    """
    local_date = F.col("dates.start.localDate")
    price = first_element("priceRanges")
    return records.groupBy(utc_date("fetched_at").alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("test")).alias("test_true"),
        F.count_if(F.col("test").isNull()).alias("test_null"),
        F.count_if(local_date.isNotNull() & strict_local_date(local_date).isNull()).alias("bad_start_date"),
        F.count_if(local_date.isNull()).alias("null_start_date"),
        F.count_if(F.col("dates.start.localTime").isNull()).alias("null_start_time"),
        F.count_if(first_element("_embedded.venues").isNull()).alias("no_venue"),
        F.count_if(_empty("classifications")).alias("no_classification"),
        F.count_if(_empty("priceRanges")).alias("no_price"),
        F.count_if(price["min"] > price["max"]).alias("inverted_price"),
        F.count_if(F.col("description").isNull()).alias("null_description"),
    )


def duplicate_listings(records: DataFrame) -> DataFrame:
    """Event ids listed more than once in one snapshot, and how many of those
    rows are exact copies of another.

    Rows are compared through a hash of the whole row (every column,
    nested values included, NULL equal to NULL), so the shuffle carries a
    few dozen bytes per row instead of the row itself; copies are counted
    per (snapshot, id, hash) with partial aggregation, then per
    (snapshot, id). Rows are only ever compared within one snapshot and id.
    """
    keyed = records.select(
        utc_date("fetched_at").alias("snapshot_date"), "id", row_hash(records).alias("_row")
    )
    distinct_rows = keyed.groupBy("snapshot_date", "id", "_row").agg(F.count(F.lit(1)).alias("_copies"))
    per_id = distinct_rows.groupBy("snapshot_date", "id").agg(
        F.sum("_copies").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
    )
    return per_id.where(F.col("records") > 1).select(
        "snapshot_date",
        "id",
        "records",
        "distinct_records",
        (F.col("records") - F.col("distinct_records")).alias("exact_copies"),
    )


def row_hash(df: DataFrame) -> Column:
    """A 96-bit hash of the whole row for comparing rows within small groups.

    Scalar columns are hashed as they are, each with its NULL flag, since
    Spark's hashes skip NULLs; nested columns are hashed through their JSON,
    which spells out NULL elements. Two different hash functions (64-bit
    xxHash and 32-bit Murmur3) make a collision inside one group practically
    impossible while costing far less than a cryptographic digest.
    """
    parts = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            c = F.to_json(c)
        parts += [c, c.isNull()]
    return F.struct(F.xxhash64(*parts).alias("x"), F.hash(*parts).alias("m"))


def row_fingerprint(df: DataFrame) -> Column:
    """32-byte SHA-256 of the row's JSON: equal rows (nested values
    included, NULL equal to NULL) give equal fingerprints; distinct rows
    collide with negligible probability (about 2^-128 per pair)."""
    exact = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), exact), 256))


def late_arrivals(records: DataFrame, max_delay: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Records that landed more than ``max_delay`` after they were fetched."""
    delay = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    limit = int(max_delay / dt.timedelta(microseconds=1))
    return records.where(delay > F.lit(limit)).select(
        "id",
        "request_id",
        "page",
        "fetched_at",
        "landed_at",
        (delay / F.lit(float(_MICROS_PER_HOUR))).alias("delay_hours"),
    )


def night_period_conflicts(forecasts: DataFrame) -> DataFrame:
    """Fetches giving one city more than one night period on a date."""
    nights = forecasts.where(~F.col("is_daytime") & F.col("start_date").isNotNull())
    return (
        nights.groupBy("city", "fetched_at", "start_date")
        .agg(F.count(F.lit(1)).alias("night_periods"))
        .where(F.col("night_periods") > 1)
    )
