"""Search pages that were announced but did not arrive in time.

Each batch adds a small part that says when pages were first announced and first arrived,
and how far the fetches have come. A page is judged in the batch in which its time
runs out, so it is reported once, and pages judged before are not looked at again.
Parts are numbered by batch: one that is replayed after a stop adds nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.pages import page_totals
from marquee.sources.versioned import VersionedTable

PAGE = ["request_id", "page"]


def announced_and_arrived(pages: DataFrame) -> DataFrame:
    """When each page of a request was first announced and first arrived, if it was.

    A usable page announces as many pages as its body says there are."""
    usable = page_totals(pages).where(F.col("total_pages").isNotNull())
    announcing = usable.where(F.col("total_pages") > 0).groupBy("request_id", "total_pages").agg(F.min("fetched_at").alias("announced_at"))
    announced = announcing.select("request_id", F.explode(F.sequence(F.lit(0), F.col("total_pages") - 1)).alias("page"), "announced_at")
    arrived = usable.select(*PAGE, F.col("fetched_at").alias("arrived_at"))
    return first_times(announced.unionByName(arrived, allowMissingColumns=True))


def first_times(times: DataFrame) -> DataFrame:
    return times.groupBy(*PAGE).agg(F.min("announced_at").alias("announced_at"), F.min("arrived_at").alias("arrived_at"))


class OverduePages:
    """The alert table under ``root``, kept by :meth:`merge` for ``foreachBatch``."""

    def __init__(self, spark: SparkSession, root: str, wait: dt.timedelta):
        self.wait = F.lit(wait)
        self.pages = VersionedTable(spark, f"{root}/pages", "request_id STRING, page INT, announced_at TIMESTAMP, arrived_at TIMESTAMP")
        self.fetches = VersionedTable(spark, f"{root}/fetches", "latest TIMESTAMP")
        self.alerts = VersionedTable(spark, f"{root}/alerts", "request_id STRING, page INT, announced_at TIMESTAMP")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        part = batch_id + 1
        if part in self.alerts.versions():
            return
        self.pages.commit(announced_and_arrived(batch), part)
        self.fetches.commit(batch.agg(F.max("fetched_at").alias("latest")), part)
        judged, now = (self.fetches.read_all(last=p).agg(F.max("latest")).first()[0] for p in (part - 1, part))
        out_of_time = F.col("announced_at") < F.lit(now).cast("timestamp") - self.wait
        if judged is not None:
            out_of_time &= F.col("announced_at") >= F.lit(judged) - self.wait
        seen = self.pages.read_all(last=part)
        due = first_times(seen.join(seen.where(out_of_time).select(*PAGE).distinct(), PAGE, "left_semi")).where(out_of_time)
        late = F.col("arrived_at").isNull() | (F.col("arrived_at") > F.col("announced_at") + self.wait)
        self.alerts.commit(due.where(late).select(*PAGE, "announced_at"), part)

    def read(self) -> DataFrame:
        return self.alerts.read_all()
