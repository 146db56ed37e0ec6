"""How well listing cities line up with forecasts and the grid lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import first_element, normal_name, utc_date
from marquee.operators.schedule import with_snapshot_date


def cities_without_forecast(listings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per snapshot, listing cities with no forecast period at all.

    Listings are counted first, so the join sees one row per city and snapshot."""
    covered = forecasts.select(utc_date("fetched_at").alias("snapshot_date"), "city")
    counted = (
        with_snapshot_date(listings)
        .where(F.col("city").isNotNull())
        .groupBy("snapshot_date", "city")
        .agg(F.count(F.lit(1)).alias("listings"))
    )
    return counted.join(covered.distinct(), ["snapshot_date", "city"], "left_anti")


def forecast_coverage(listings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per city, how many listings found a day and a night forecast.

    Both sides are brought to one row per (snapshot, date, city) before they
    meet: the number of listings, and whether a day and a night period exist.
    A listing with two matching periods thus counts once, and a busy city's
    listings are summed up in every task before they are shuffled.
    """
    keys = ["snapshot_date", "start_date", "city"]
    covered = (
        forecasts.where(F.col("is_daytime").isNotNull())
        .groupBy(utc_date("fetched_at").alias("snapshot_date"), "start_date", "city")
        .agg(
            F.max(F.when(F.col("is_daytime"), F.lit(True))).alias("_day"),
            F.max(F.when(~F.col("is_daytime"), F.lit(True))).alias("_night"),
        )
    )
    dated = with_snapshot_date(listings).where(F.col("city").isNotNull())
    counted = dated.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))

    def total(having: str) -> Column:
        return F.sum(F.when(F.col(having), F.col("_n")).otherwise(F.lit(0)))

    return counted.join(covered, keys, "left").groupBy("city").agg(
        F.sum("_n").alias("listings"),
        total("_day").alias("with_day"),
        total("_night").alias("with_night"),
    ).withColumn("day_share", F.col("with_day") / F.col("listings"))


def written_names(records: DataFrame, forecast_records: DataFrame, grid: DataFrame | None = None) -> DataFrame:
    """Written city names per source with their row counts; NULLs ignored."""
    parts = [
        records.select(
            F.lit("listings").alias("source"),
            first_element("_embedded.venues")["city"]["name"].alias("city"),
        ),
        forecast_records.select(F.lit("forecasts").alias("source"), "city"),
    ]
    if grid is not None:
        parts.append(grid.select(F.lit("grid").alias("source"), "city"))
    names = parts[0]
    for p in parts[1:]:
        names = names.unionByName(p)
    return (
        names.where(F.col("city").isNotNull())
        .groupBy("source", "city")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def city_name_variants(records: DataFrame, forecast_records: DataFrame, grid: DataFrame) -> DataFrame:
    """City names written in several ways across the three sources."""
    names = written_names(records, forecast_records, grid).withColumn(
        "normal_name", normal_name("city")
    )
    shared = (
        names.groupBy("normal_name")
        .agg(F.count_distinct("city").alias("_spellings"))
        .where(F.col("_spellings") >= 2)
        .select("normal_name")
    )
    return names.join(shared, "normal_name", "left_semi").select(
        "normal_name", "source", "city", "rows"
    )


def city_grid_match(records: DataFrame, forecast_records: DataFrame, grid: DataFrame) -> DataFrame:
    """Listing and forecast city names matched to grid cities by normal form.

    When several grid cities share a normal form the smallest name wins.
    """
    names = written_names(records, forecast_records).withColumn("_norm", normal_name("city"))
    cells = grid.groupBy(normal_name("city").alias("_norm")).agg(
        F.min(F.struct("city", "grid_id", "grid_x", "grid_y")).alias("_g")
    )
    return names.join(cells, "_norm", "left").select(
        "source",
        "city",
        F.col("_g.city").alias("grid_city"),
        F.col("_g.grid_id").alias("grid_id"),
        F.col("_g.grid_x").alias("grid_x"),
        F.col("_g.grid_y").alias("grid_y"),
        "rows",
    )
