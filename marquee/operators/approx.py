"""Approximate summaries for monitoring very large histories.

Sketch-based aggregates (theta sketches for distinct counts, Greenwald-Khanna
for quantiles) merge per task, so their cost is one small state per group and
task however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hash values a distinct-count sketch keeps, as a power of two. Groups with fewer
# distinct ids are counted exactly; above, the error is around one percent.
SKETCH_LOG = 14
# Accuracy of the quantile sketch: rank error at most 1/ACCURACY of the count.
QUANTILE_ACCURACY = 10_000


def distinct_events_approx(records: DataFrame, group: str = "market", key: str = "id") -> DataFrame:
    """Rows and estimated distinct ids per group, in one pass."""
    sketch = F.theta_sketch_agg(key, SKETCH_LOG)
    return records.groupBy(group).agg(
        F.count(F.lit(1)).alias("records"), F.theta_sketch_estimate(sketch).alias("approx_events")
    )


def ticket_price_quantiles(current: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of the minimum price per
    segment; each returned value is one of the group's prices."""
    priced = current.where(F.col("min_ticket_price").isNotNull())
    q = F.percentile_approx("min_ticket_price", [0.5, 0.9], QUANTILE_ACCURACY)
    return priced.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("priced"), q.alias("_q")
    ).select(
        "event_type",
        "priced",
        F.col("_q")[0].alias("p50_min_price"),
        F.col("_q")[1].alias("p90_min_price"),
    )


def top_venues_approx(listings: DataFrame, share: float = 0.01) -> DataFrame:
    """Venues holding at least ``share`` of all clean listing rows.

    Venue counts are aggregated partially per task, so they are exact at the
    cost of one row per venue and task; the total is a scalar subquery, so
    no venue list is ever gathered in one place.
    """
    total = listings.agg(F.count(F.lit(1))).scalar()
    counted = (
        listings.where(F.col("venue_name").isNotNull())
        .groupBy("venue_name", "city")
        .agg(F.count(F.lit(1)).alias("approx_rows"))
    )
    return counted.where(F.col("approx_rows") >= F.lit(share) * total)
