"""Every version of each event listing, with the time over which it was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.changes import steps
from marquee.operators.current import RECENCY
from marquee.operators.listings import CLEAN_LISTING_COLUMNS, PROVENANCE
from marquee.operators.quality import row_fingerprint

VERSION_CONTENT = [c for c in CLEAN_LISTING_COLUMNS if c != "id" and c not in PROVENANCE] + ["market", "country"]


def listing_versions(listings: DataFrame) -> DataFrame:
    """Clean listings reduced to their versions: ``valid_from`` is the fetch that first
    showed a version's content, ``valid_to`` the fetch that showed the next one.

    Of several records of one fetch the newest counts, as in the current-listings table.
    Records are ordered by fetch, so those that land late find their place.

    Whole records are shuffled once, by fetch. Only hashes of their content are lined up
    over time; what they tell is joined to the records where these lie already.
    """
    order = [c for c in RECENCY if c != "fetched_at"]
    newest = F.max(F.struct(*order, *[c for c in VERSION_CONTENT if c not in order])).alias("_newest")
    # Keys within a struct may be NULL and still be joined by plain equality.
    fetched = (
        listings.groupBy(F.struct("id", "fetched_at").alias("_fetch"))
        .agg(newest)
        .select("_fetch", *[F.col("_newest")[c].alias(c) for c in VERSION_CONTENT])
    )
    marked = fetched.select("_fetch.*", row_fingerprint(fetched.select(*VERSION_CONTENT)).alias("_content"))
    opened = steps(marked, ["id"], "fetched_at", "_content")
    following = F.lead("fetched_at").over(Window.partitionBy("id").orderBy("fetched_at"))
    spans = opened.select(F.struct("id", "fetched_at").alias("_fetch"), following.alias("valid_to"))
    return fetched.join(spans, "_fetch").select("_fetch.id", F.col("_fetch.fetched_at").alias("valid_from"), "valid_to", *VERSION_CONTENT)


def valid_at(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The listings as they stood at a moment: one version per event listed by then."""
    at = F.lit(moment)
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
