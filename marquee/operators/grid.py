"""Landed forecast-grid responses and the city-to-grid-cell lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import leading_local_date
from marquee.sources.schemas import FORECAST_BODY

GRID_CELL = ["grid_id", "grid_x", "grid_y"]


def periods_column():
    """The period list of a forecast body; NULL for error bodies."""
    return F.from_json(F.col("body"), FORECAST_BODY)["properties"]["periods"]


def forecast_periods(responses: DataFrame) -> DataFrame:
    """One row per forecast period of every response body."""
    exploded = responses.select(
        *GRID_CELL, "fetched_at", F.explode(periods_column()).alias("_p")
    )
    return exploded.select(
        *GRID_CELL,
        "fetched_at",
        F.col("_p.number").alias("number"),
        F.col("_p.startTime").alias("start_time"),
        F.col("_p.isDaytime").alias("is_daytime"),
        F.col("_p.temperature").alias("temperature"),
        F.col("_p.shortForecast").alias("short_forecast"),
        leading_local_date("_p.startTime").alias("start_date"),
    )


def locate_cities(responses: DataFrame, grid: DataFrame) -> DataFrame:
    """Responses paired with the cities of their grid cell.

    Cells no city uses are dropped; a shared cell gives a row per city.
    The city lookup is a dimension, so Spark broadcasts it while its
    measured size stays under the broadcast threshold and falls back to a
    shuffled join beyond it.
    """
    cities = grid.select("city", *GRID_CELL)
    return responses.join(cities, GRID_CELL, "inner").select(
        "city", *GRID_CELL, "fetched_at", "status", "body"
    )


def city_forecasts(responses: DataFrame, grid: DataFrame) -> DataFrame:
    """Raw city forecasts: one row per city and response holding a period
    list (error bodies skipped; an empty list stays empty)."""
    located = locate_cities(responses, grid)
    return located.select(
        "city", *GRID_CELL, "fetched_at", periods_column().alias("forecasts")
    ).where(F.col("forecasts").isNotNull())


def usable_forecasts(responses: DataFrame, grid: DataFrame) -> DataFrame:
    """Raw city forecasts that list periods: one row per city and moment of fetch.

    Of several responses of a cell at one moment, the greatest body counts, so a
    response stored twice gives one row."""
    periods = periods_column()
    listed = F.when(F.size(periods) > 0, F.struct("body", periods.alias("forecasts")))
    newest = responses.groupBy(*GRID_CELL, "fetched_at").agg(F.max(listed)["forecasts"].alias("forecasts"))
    cities = grid.select("city", *GRID_CELL)
    return newest.where(F.col("forecasts").isNotNull()).join(cities, GRID_CELL).select("city", *GRID_CELL, "fetched_at", "forecasts")


def unlisted_grid_cells(responses: DataFrame, grid: DataFrame) -> DataFrame:
    """Fetched grid cells that belong to no known city."""
    cells = grid.select(*GRID_CELL)
    return (
        responses.join(cells, GRID_CELL, "left_anti")
        .groupBy(*GRID_CELL)
        .agg(
            F.count(F.lit(1)).alias("responses"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
