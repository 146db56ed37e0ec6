"""What changed in a listed event since it was last known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import utc_date
from marquee.operators.listings import exclude_test_rows, start_columns, venue_columns


def followed_fields() -> dict[str, Column]:
    """The fields that ticket holders have to know of, as text."""
    return {
        "status": F.col("dates.status.code"),
        "start_date": start_columns()["start_date"].cast("string"),
        "start_time": start_columns()["start_time"],
        "venue_name": venue_columns()["venue_name"],
    }


def steps(rows: DataFrame, keys: list[str], at: str, value: str) -> DataFrame:
    """Rows whose ``value`` differs from the one before it by ``at``, with that as ``before``;
    the first row of each key has none.

    Neither ``value`` nor ``at`` may be NULL, and ``at`` may not repeat within a key. Values are compared within
    each day first; only the first row of a day and its changes are then lined up with those
    of other days, so a key with very many rows is not sorted in one task.
    """
    dated = rows.withColumn("_day", utc_date(at))
    day = Window.partitionBy(*keys, "_day").orderBy(at)
    whole_day = day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    compared = dated.select("*", F.lag(value).over(day).alias("_before"), F.last(value).over(whole_day).alias("_last"))
    changed = compared.where(F.col("_before").isNull() | (F.col("_before") != F.col(value)))
    earlier_days = F.lag("_last").over(Window.partitionBy(*keys).orderBy(at))
    lined_up = changed.withColumn("before", F.coalesce("_before", earlier_days)).drop("_day", "_before", "_last")
    return lined_up.where(F.col("before").isNull() | (F.col("before") != F.col(value)))


def change_notices(records: DataFrame) -> DataFrame:
    """One row per event, field and fetch at which the field differs from its last known value.

    NULL is unknown: it neither changes a value nor hides the one before it. Of several
    records of one fetch the greatest value counts.
    """
    fields = followed_fields()
    fetched = exclude_test_rows(records).select("id", "fetched_at", *[c.alias(n) for n, c in fields.items()])
    known = (
        fetched.groupBy("id", "fetched_at")
        .agg(*[F.max(n).alias(n) for n in fields])
        .unpivot(["id", "fetched_at"], list(fields), "field", "new_value")
        .where(F.col("new_value").isNotNull())
    )
    changed = steps(known, ["id", "field"], "fetched_at", "new_value").where(F.col("before").isNotNull())
    return changed.select("id", "field", "fetched_at", F.col("before").alias("old_value"), "new_value")
