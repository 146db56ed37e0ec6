"""Streaming jobs over landing event records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.listings import clean_listings
from marquee.operators.quality import late_arrivals, row_fingerprint


def clean_stream(records: DataFrame) -> DataFrame:
    """Landing records cleaned as they arrive (stateless)."""
    return clean_listings(records)


def dedupe_stream(records: DataFrame) -> DataFrame:
    """Drop rows equal in every column to a row already passed, however
    late they arrive; nothing is dropped for lateness, so the seen set has
    no watermark and lives in checkpointed state. The state keeps a 32-byte
    fingerprint per distinct row instead of the row itself."""
    return (
        records.withColumn("_row", row_fingerprint(records))
        .dropDuplicates(["_row"])
        .drop("_row")
    )


def arrivals_hourly(records: DataFrame) -> DataFrame:
    """Rows landed per market in each UTC hour (tumbling windows on
    landed_at, aligned to whole hours).

    No watermark: a file landing out of order still counts in full. The
    state is one running count per hour and market, so it stays small.
    """
    return records.groupBy(F.window("landed_at", "1 hour"), "market").agg(
        F.count(F.lit(1)).alias("records")
    ).select(F.col("window.start").alias("window_start"), "market", "records")


def latest_counts(counts: DataFrame) -> DataFrame:
    """Of all running counts of an hour and market the last one, which is the highest."""
    return counts.groupBy("window_start", "market").agg(F.max("records").alias("records"))


def fetched_hourly_watermarked(records: DataFrame, delay: str = "2 days") -> DataFrame:
    """Rows per market and fetch hour. Each hour is closed and emitted once
    the fetch-time watermark (latest fetch seen minus ``delay``) passes its
    end; rows landing after their hour closed are dropped."""
    return (
        records.withWatermark("fetched_at", delay)
        .groupBy(F.window("fetched_at", "1 hour"), "market")
        .agg(F.count(F.lit(1)).alias("records"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "market",
            "records",
        )
    )


def late_stream(records: DataFrame) -> DataFrame:
    """Rows that landed more than a day after their fetch, as they arrive."""
    return late_arrivals(records)
