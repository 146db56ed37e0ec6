"""Learned fill-ins for records that arrive without a classification or
price ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import learn
from marquee.plans import inputs


def genre_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a segment classifier on events with a classification (newest
    record per event) and fill the segment of
    clean listings that arrived without one."""
    events = inputs.current_listings(spark, tables_dir, "event_type", "name", "venue_name")
    model = learn.train_segment_classifier(events)
    missing = inputs.listings(spark, tables_dir).where(F.col("event_type").isNull())
    return learn.predict_segments(model, missing).select(
        "id", "fetched_at", "name", "venue_name", "city", "predicted_event_type", "confidence"
    )


def price_estimator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the minimum price of clean listings that arrived without
    price ranges: the event's latest listed price when another snapshot
    priced it, else a model of segment, genre, venue and weekday trained on
    priced events (newest record per event)."""
    listings = inputs.listings(spark, tables_dir)
    events = inputs.current_listings(
        spark, tables_dir, "min_ticket_price", "event_type", "genre", "venue_name", "city", "start_date"
    )
    model = learn.train_price_estimator(events)
    missing = listings.where(F.col("min_ticket_price").isNull())
    known = learn.known_event_prices(listings)
    return learn.estimate_prices(model, missing, known).select(
        "id", "fetched_at", "event_type", "genre", "venue_name", "city", "start_date",
        "estimated_min_price", "basis",
    )

