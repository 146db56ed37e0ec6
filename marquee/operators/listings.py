"""Cleaning of raw event records into the flat listing table.

Each step is a ``DataFrame -> DataFrame`` function that adds its columns and
drops the nested field it read, so steps compose with ``DataFrame.transform``.
:func:`clean_listings` applies all of them as one filter and one projection.
Only the first venue, classification and price range of a record count;
later list elements never matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import first_element, strict_local_date

# Top-level fields of the event feed that no clean table uses.
UNUSED_FIELDS = (
    "_links",
    "accessibility",
    "ageRestrictions",
    "doorsTimes",
    "images",
    "locale",
    "products",
    "promoter",
    "promoters",
    "sales",
    "seatmap",
    "test",
    "ticketLimit",
    "ticketing",
    "type",
)

# Text given to events sent without a description.
DEFAULT_DESCRIPTION = "No description provided."

# Request and fetch columns carried through cleaning unchanged.
PROVENANCE = ("request_id", "market", "country", "page", "fetched_at", "landed_at")


def exclude_test_rows(df: DataFrame, flag: str = "test") -> DataFrame:
    """Keep rows explicitly flagged as not being test records.

    A NULL flag is unknown, not 'not a test', so those rows go too. The
    equality is pushed into the Parquet scan as a row-group filter.
    """
    return df.where(F.col(flag) == F.lit(False))


def prune_columns(df: DataFrame, names=UNUSED_FIELDS) -> DataFrame:
    """Drop the feed's unused top-level fields; absent names are ignored."""
    return df.drop(*[n for n in names if n in df.columns])


def venue_columns() -> dict[str, Column]:
    venue = first_element("_embedded.venues")
    return {
        "venue_name": venue["name"],
        "city": venue["city"]["name"],
        "zip_code": venue["postalCode"],
    }


def first_venue(df: DataFrame) -> DataFrame:
    """Venue name, city and postal code of the first listed venue."""
    return df.withColumns(venue_columns()).drop("_embedded")


def start_columns() -> dict[str, Column]:
    return {
        "start_date": strict_local_date("dates.start.localDate"),
        "start_time": F.col("dates.start.localTime"),
    }


def local_start(df: DataFrame) -> DataFrame:
    """Local start date as a date (NULL unless a valid year-month-day) and
    local start time as text. No time zone is applied."""
    return df.withColumns(start_columns()).drop("dates")


def rename_fields(df: DataFrame) -> DataFrame:
    """The feed's camel-case note field under its snake-case name."""
    return df.withColumnsRenamed({"pleaseNote": "please_note"})


def classification_columns() -> dict[str, Column]:
    cls = first_element("classifications")
    return {
        "event_type": cls["segment"]["name"],
        "genre": cls["genre"]["name"],
        "sub_genre": cls["subGenre"]["name"],
    }


def first_classification(df: DataFrame) -> DataFrame:
    """Segment, genre and sub-genre names of the first classification."""
    return df.withColumns(classification_columns()).drop("classifications")


def price_columns() -> dict[str, Column]:
    price = first_element("priceRanges")
    return {"min_ticket_price": price["min"], "max_ticket_price": price["max"]}


def first_price_range(df: DataFrame) -> DataFrame:
    """Minimum and maximum of the first price range, exactly as sent."""
    return df.withColumns(price_columns()).drop("priceRanges")


def description_column() -> Column:
    return F.coalesce(F.col("description"), F.lit(DEFAULT_DESCRIPTION))


def default_description(df: DataFrame) -> DataFrame:
    """A NULL description becomes the default text; '' stays as it is."""
    return df.withColumn("description", description_column())


# Raw fields that cleaning consumes or drops.
_CONSUMED = set(UNUSED_FIELDS) | {
    "id", "name", "url", "info", "description", "pleaseNote", "dates",
    "_embedded", "classifications", "priceRanges", *PROVENANCE,
}


def clean_listings(raw: DataFrame) -> DataFrame:
    """Raw event records to the flat clean listing table.

    Real events only (test is false), first venue, classification and price
    range, local start date and time, default description. Repeated records
    stay repeated. Columns the feed does not declare pass through at the end.
    """
    present = set(raw.columns)
    cols = {
        "description": description_column(),
        "id": F.col("id"),
        "info": F.col("info"),
        "name": F.col("name"),
        "please_note": F.col("pleaseNote"),
        "url": F.col("url"),
        **venue_columns(),
        **start_columns(),
        **classification_columns(),
        **price_columns(),
    }
    out = [c.alias(n) for n, c in cols.items()]
    out += [F.col(c) for c in PROVENANCE if c in present]
    out += [F.col(c) for c in raw.columns if c not in _CONSUMED]
    return exclude_test_rows(raw).select(*out)


# Columns of the clean listing table, in order.
CLEAN_LISTING_COLUMNS = (
    "description", "id", "info", "name", "please_note", "url", "venue_name",
    "city", "zip_code", "start_date", "start_time", "event_type", "genre",
    "sub_genre", "min_ticket_price", "max_ticket_price", *PROVENANCE,
)
