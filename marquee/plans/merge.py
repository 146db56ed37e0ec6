"""Upserting clean listings into the current-listings table.

The table keeps the newest record of every event id. Each merge adds a part to it and does
not rewrite it (:class:`~marquee.sources.merged.MergedTable`), so a failed merge leaves the
table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.functions import utc_date
from marquee.operators.current import newest_per_key
from marquee.plans import inputs
from marquee.plans.jobs import CLEAN_LISTINGS_SCHEMA
from marquee.sources import scratch_dir
from marquee.sources.merged import MergedTable


def current_table(spark: SparkSession, path: str) -> MergedTable:
    """The current-listings table at ``path``. A row replaces the stored row of its id only
    when it is newer, so adding the same batch again leaves the same rows."""
    return MergedTable(spark, path, CLEAN_LISTINGS_SCHEMA, newest_per_key)


def current_listings_merge(
    spark: SparkSession,
    tables_dir: str,
    out: str | None = None,
    batches: int = 1,
) -> DataFrame:
    """Merge the clean listings, snapshot by snapshot in fetch order, into
    the current-listings table and return it.

    ``batches`` splits the snapshot dates into that many consecutive groups,
    each merged as one batch; the result does not depend on it.
    """
    table = current_table(spark, out or scratch_dir(spark, "current_listings"))
    clean = inputs.listings(spark, tables_dir)
    if batches <= 1:
        table.add(clean)
        return table.read()
    day = utc_date("fetched_at")
    days = sorted(r.d for r in clean.select(day.alias("d")).distinct().collect())
    size = -(-len(days) // batches)
    for i in range(0, len(days), size):
        table.add(clean.where(day.isin(days[i : i + size])))
    return table.read()
