"""Request-window and request-scope filters, and stacking of landings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import first_element
from marquee.operators.schedule import with_snapshot_date


def within_horizon(listings: DataFrame, days: int = 8) -> DataFrame:
    """Clean listings starting in the look-ahead window of their snapshot:
    from snapshot+1 to snapshot+days inclusive, whatever the start time."""
    dated = with_snapshot_date(listings)
    window = F.col("start_date").between(
        F.date_add("snapshot_date", 1), F.date_add("snapshot_date", days)
    )
    return dated.where(window).select(
        "snapshot_date", "id", "start_date", "start_time", "city"
    )


def within_scope(
    records: DataFrame,
    countries: Sequence[str] = ("US",),
    markets: Sequence[int] = (6,),
) -> DataFrame:
    """Records of the requested countries and markets (exact match).

    Both predicates are plain ``IN`` lists, pushed into the Parquet scan.
    """
    return records.where(
        F.col("country").isin(list(countries)) & F.col("market").isin(list(markets))
    )


def stack_batches(records: DataFrame, page_rows: DataFrame) -> DataFrame:
    """Event records of both landings in one table aligned by name.

    Whole records and records unpacked from pages keep every duplicate; a
    column one side lacks is NULL there.
    """
    from_records = records.select(
        F.lit("record").alias("source"),
        "id", "request_id", "market", "page", "fetched_at",
        "name", "test",
        F.col("dates.start.localDate").alias("local_date"),
        first_element("_embedded.venues")["city"]["name"].alias("city"),
    )
    from_pages = page_rows.select(
        F.lit("page").alias("source"),
        "id", "request_id", "market", "page", "fetch_id",
        "name", "test", "local_date", "city",
    )
    return from_records.unionByName(from_pages, allowMissingColumns=True).select(
        "source", "id", "request_id", "market", "page", "fetched_at",
        "fetch_id", "name", "test", "local_date", "city",
    )
