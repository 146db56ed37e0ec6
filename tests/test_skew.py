"""A hot key on the listing side is split by adaptive execution when the
forecast side is too large to broadcast."""

from __future__ import annotations

import contextlib

from pyspark.sql import functions as F

from marquee.operators.schedule import schedule_rows
from marquee.plans import inputs

# Settings that make a few kilobytes count as "large" and "skewed", so the
# behaviour of a many-gigabyte input shows on the small test tables.
SMALL_SCALE_SKEW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.shuffle.partitions": "16",
}


@contextlib.contextmanager
def settings(spark, values):
    old = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_hot_city_partition_is_split(spark, mid_dir):
    listings = inputs.listings(spark, mid_dir)
    # Repeat one city's listings on one snapshot and date until that key
    # holds about a third of all rows.
    hot = (
        listings.where(F.col("city") == "Port Calder").limit(100)
        .withColumn("fetched_at", F.lit("2026-04-01 12:00:00").cast("timestamp"))
        .withColumn("start_date", F.lit("2026-04-03").cast("date"))
    )
    copies = hot.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(30)))).drop("_copy")
    skewed = listings.unionByName(copies)
    with settings(spark, SMALL_SCALE_SKEW):
        rows = schedule_rows(skewed, inputs.forecasts(spark, mid_dir), inputs.holidays(spark, mid_dir))
        n = len(rows.collect())
        plan = rows._jdf.queryExecution().executedPlan().toString()
    assert n == rows.count()
    assert "SortMergeJoin(skew=true) [snapshot_date" in plan
