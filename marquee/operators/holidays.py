"""Holiday lookups: response bodies to names, calendars and gaps.

A lookup answers for one country and date. Its body is a JSON array of
holidays (``[]`` when there is none) or an error object. ``[]`` means
"looked up, no holiday" and NULL means "not known"; the two never merge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import strict_local_date
from marquee.sources.schemas import HOLIDAY_BODY


def lookup_date(year="year", month="month", day="day") -> Column:
    """Calendar date of year, month and day columns; NULL when invalid."""
    return F.try_make_timestamp_ntz(
        F.col(year), F.col(month), F.col(day), F.lit(0), F.lit(0), F.lit(0)
    ).cast("date")


def is_answer(body: str = "body") -> Column:
    """True when the body is a JSON array, i.e. a usable answer.

    ``from_json`` turns an error object into ``[NULL]``, so the array check
    has to come from ``json_array_length``, which is NULL for anything that
    is not a well-formed array.
    """
    return F.json_array_length(F.col(body)).isNotNull()


def names_column(body: str = "body") -> Column:
    """Holiday names in body order, repeats kept; NULL unless an answer."""
    parsed = F.from_json(F.col(body), HOLIDAY_BODY)
    return F.when(is_answer(body), F.transform(parsed, lambda h: h["name"]))


def holiday_names(responses: DataFrame, country: str | None = "US") -> DataFrame:
    """One row per lookup of ``country``: its date and its holiday names."""
    df = responses if country is None else responses.where(F.col("country") == F.lit(country))
    return df.select(
        "country",
        lookup_date().alias("date"),
        "fetched_at",
        "status",
        names_column().alias("holidays"),
    )


def latest_answers(names: DataFrame) -> DataFrame:
    """Lookups with their holiday names reduced to one row per country and valid date,
    with the answer of the latest lookup that has one; NULL when every lookup failed.

    ``max_by`` ignores rows whose ordering key is NULL, so failed lookups
    never win. The aggregation is partial on the map side, so a date
    looked up many times never gathers its rows in one task.
    """
    answered_at = F.when(F.col("holidays").isNotNull(), F.col("fetched_at"))
    return names.where(F.col("date").isNotNull()).groupBy("country", "date").agg(
        F.max_by("holidays", answered_at).alias("holidays")
    )


def holiday_table(responses: DataFrame) -> DataFrame:
    """One row per country and valid date looked up, with the answer of the
    latest lookup whose body is an array; NULL when every lookup failed."""
    return latest_answers(holiday_names(responses, None))


def calendar_from_snapshot(raw: DataFrame, country: str = "US") -> DataFrame:
    """A raw holiday snapshot (``date`` text, ``holidays`` list) as holiday
    table rows of ``country``; a malformed date becomes NULL and stays."""
    return raw.select(
        F.lit(country).alias("country"),
        strict_local_date("date").alias("date"),
        "holidays",
    )


def date_range(spark: SparkSession, first: dt.date, last: dt.date, name: str = "date") -> DataFrame:
    """One row per date from ``first`` to ``last`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias(name)
    )


def holiday_calendar(
    responses: DataFrame,
    as_of: dt.date,
    days: int = 7,
    country: str = "US",
) -> DataFrame:
    """Dense calendar: exactly one row for each date from as_of+1 to
    as_of+days with that date's holiday names (NULL when unknown)."""
    spark = responses.sparkSession
    first = as_of + dt.timedelta(days=1)
    last = as_of + dt.timedelta(days=days)
    answers = (
        holiday_table(responses.where(F.col("country") == F.lit(country)))
        .where(F.col("date").between(F.lit(first), F.lit(last)))
        .select("date", "holidays")
    )
    return date_range(spark, first, last).join(answers, "date", "left")


def holiday_gaps(responses: DataFrame) -> DataFrame:
    """Dates in each country's looked-up range with no usable answer.

    'missing' when never looked up, 'failed' when only failed lookups exist.
    The range of each country is expanded from its first to its last looked
    up date; the expansion has one row per calendar day, so it grows with the
    range, not with the number of lookups.
    """
    table = holiday_table(responses)
    ranges = table.groupBy("country").agg(
        F.min("date").alias("_first"), F.max("date").alias("_last")
    )
    days = ranges.select(
        "country", F.explode(F.sequence("_first", "_last")).alias("date")
    )
    seen = table.withColumn("_seen", F.lit(True))
    return (
        days.join(seen, ["country", "date"], "left")
        .where(F.col("holidays").isNull())
        .select(
            "country",
            "date",
            F.when(F.col("_seen").isNull(), F.lit("missing"))
            .otherwise(F.lit("failed"))
            .alias("problem"),
        )
    )
