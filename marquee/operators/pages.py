"""Landed event search pages: unpack records, find pages to fetch again.

A page row holds the unparsed JSON body of one search result page. Bodies
that carry no events (empty results, rate-limit faults, unparsable text)
yield no rows and never raise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import first_element
from marquee.sources.schemas import SEARCH_PAGE_BODY
from marquee.sources.tables import keep

# Only the fields a page summary needs; Jackson skips the rest unparsed.
_PAGE_SUMMARY_BODY = (
    "STRUCT<_embedded: STRUCT<events: ARRAY<STRUCT<id STRING, name STRING, "
    "test BOOLEAN, dates STRUCT<start: STRUCT<localDate: STRING, "
    "localTime: STRING>>, _embedded STRUCT<venues: ARRAY<STRUCT<"
    "city: STRUCT<name: STRING>>>>>>>>"
)
_PAGE_TOTAL_BODY = "STRUCT<page: STRUCT<totalPages: INT>>"

PAGE_KEYS = ("fetch_id", "request_id", "market", "page")


def _events(body: Column, schema: str) -> Column:
    return F.from_json(body, schema)["_embedded"]["events"]


def event_summary(event: Column) -> list[Column]:
    return [
        event["id"].alias("id"),
        event["name"].alias("name"),
        event["test"].alias("test"),
        event["dates"]["start"]["localDate"].alias("local_date"),
        event["dates"]["start"]["localTime"].alias("local_time"),
        first_element(event["_embedded"]["venues"])["city"]["name"].alias("city"),
    ]


def page_records(pages: DataFrame) -> DataFrame:
    """One row per event listed on each landed page, with its 0-based
    position; a page fetched twice lists its events twice."""
    exploded = pages.select(
        *PAGE_KEYS,
        F.posexplode(_events(F.col("body"), _PAGE_SUMMARY_BODY)).alias("position", "_event"),
    )
    return exploded.select(*PAGE_KEYS, "position", *event_summary(F.col("_event")))


def page_event_records(pages: DataFrame) -> DataFrame:
    """Every event of every page as a full nested raw record, with the
    page it came from. Used to land a raw record snapshot."""
    exploded = pages.select(
        *PAGE_KEYS,
        "country",
        "fetched_at",
        F.posexplode(_events(F.col("body"), SEARCH_PAGE_BODY)).alias("position", "_event"),
    )
    return exploded.select(*PAGE_KEYS, "country", "fetched_at", "position", "_event.*")


def page_totals(pages: DataFrame) -> DataFrame:
    """Page rows with the page.totalPages their body reports.

    It is NULL for faults and unparsable bodies, which do not count as landed:
    their market and page are NULL too. Filtering them here would parse every
    body a second time.
    """
    total = F.from_json(F.col("body"), _PAGE_TOTAL_BODY)["page"]["totalPages"]
    parsed = pages.select("request_id", "market", "page", "fetched_at", total.alias("total_pages"))
    landed = F.col("total_pages").isNotNull()
    return parsed.select(
        "request_id", *[F.when(landed, F.col(c)).alias(c) for c in ("market", "page")], "fetched_at", "total_pages"
    )


def missing_pages(pages: DataFrame) -> DataFrame:
    """Per request, the page numbers 0..n-1 that never landed.

    n is the total reported by the landed row with the highest page number,
    the latest fetch winning if that page landed twice. A request with n of
    0 or less lists nothing. Bodies are parsed once, into one small row per
    request and page; a request with very many pages is never gathered whole.
    """
    latest = F.max(F.when(F.col("total_pages").isNotNull(), F.struct("fetched_at", "total_pages"))).alias("latest")
    landed = keep(page_totals(pages).groupBy("request_id", "page").agg(latest, F.min("market").alias("market")), "landed_pages")
    last = F.when(F.col("latest").isNotNull(), F.struct("page", "latest"))
    requests = landed.groupBy("request_id").agg(F.max(last)["latest"]["total_pages"].alias("_n"), F.min("market").alias("market"))
    expected = requests.where(F.col("_n") > 0).select(
        "request_id", "market", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("page")
    )
    known = landed.select(F.col("request_id").alias("_request"), F.col("page").alias("_page"))
    same = F.col("request_id").eqNullSafe(F.col("_request")) & (F.col("page") == F.col("_page"))
    return expected.join(known, same, "left_anti")


def page_count_conflicts(pages: DataFrame) -> DataFrame:
    """Requests whose landed pages disagree on the total number of pages."""
    return (
        page_totals(pages)
        .groupBy("request_id")
        .agg(
            F.min("market").alias("market"),
            F.min("total_pages").alias("min_total"),
            F.max("total_pages").alias("max_total"),
            F.count_distinct("page").alias("pages_landed"),
        )
        .where(F.col("min_total") != F.col("max_total"))
    )
