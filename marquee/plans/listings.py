"""Queries over the raw event records: cleaning steps and the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import first_element

from marquee.operators import listings as ops
from marquee.operators.scope import within_horizon as horizon_filter
from marquee.operators.scope import within_scope as scope_filter
from marquee.plans.inputs import landed
from marquee.plans.inputs import listings as clean


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed(spark, tables_dir).listing_records


def listings_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw event records to the flat clean listing table."""
    return clean(spark, tables_dir)


def exclude_test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records explicitly flagged as not being test records."""
    return ops.exclude_test_rows(_raw(spark, tables_dir)).select(
        "id", "request_id", "page", "fetched_at", "name"
    )


def prune_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records without the feed's unused top-level fields."""
    return ops.prune_columns(landed(spark, tables_dir).read("listing_records", declared=False))


def first_venue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.first_venue(_raw(spark, tables_dir)).select(
        "id", "fetched_at", "venue_name", "city", "zip_code"
    )


def local_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir).withColumn("date_tba", F.col("dates.start.dateTimeTBA"))
    return ops.local_start(raw).select("id", "fetched_at", "start_date", "start_time", "date_tba")


def rename_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.rename_fields(_raw(spark, tables_dir)).select("id", "fetched_at", "please_note")


def first_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.first_classification(_raw(spark, tables_dir)).select(
        "id", "fetched_at", "event_type", "genre", "sub_genre"
    )


def first_price_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir).withColumn(
        "price_type", first_element("priceRanges")["type"]
    )
    return ops.first_price_range(raw).select(
        "id", "fetched_at", "min_ticket_price", "max_ticket_price", "price_type"
    )


def default_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.default_description(_raw(spark, tables_dir)).select(
        "id", "fetched_at", "description"
    )


def within_horizon(spark: SparkSession, tables_dir: str, days: int = 8) -> DataFrame:
    """Clean listings starting in the next ``days`` days of their snapshot."""
    return horizon_filter(clean(spark, tables_dir), days)


def within_scope(spark: SparkSession, tables_dir: str, countries=("US",), markets=(6,)) -> DataFrame:
    """Raw records of the requested countries and markets."""
    return scope_filter(_raw(spark, tables_dir), countries, markets).select(
        "id", "request_id", "market", "country", "fetched_at"
    )
