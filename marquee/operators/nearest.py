"""The nearest place on a sphere, and forecasts borrowed from it."""

from __future__ import annotations

from functools import reduce
from itertools import product
from math import asin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import normal_name, utc_date
from marquee.sources.tables import keep

EARTH_RADIUS_KM = 6371.0
#: Widths of the search cells, in earth radii. The last one takes in the whole sphere.
CELL_WIDTHS = (1 / 64, 1 / 16, 1 / 4, 2)


def great_circle_km(latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column) -> Column:
    """Distance along the surface between two points given in degrees."""
    a, b = F.radians(latitude), F.radians(to_latitude)
    across = F.radians(to_longitude - longitude)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(across / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def _cell(width: float) -> list[Column]:
    """The cube of this width around the earth's centre in which a place lies."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude))
    return [F.floor(axis / width).cast("int") for axis in axes]


def nearest(wanted: DataFrame, offered: DataFrame, within: str, name: str) -> DataFrame:
    """For each wanted place the nearest offered one with an equal ``within``.

    Both have ``within``, ``name``, ``latitude`` and ``longitude``; a place is named once.
    Columns: ``within``, ``name``, ``source`` (the name of the nearest place, the smallest
    of those equally near) and ``distance_km``. Places without an offer are left out.

    Places are looked up in their own cube and the 26 around it, so a match nearer than a
    cube's width is the nearest of all. Those without one go on to wider cubes.
    """
    found = []
    for width in CELL_WIDTHS:
        around = F.array(*[F.struct(*[(c + F.lit(d)).alias(n) for c, d, n in zip(_cell(width), step, "xyz")]) for step in product((-1, 0, 1), repeat=3)])
        asked = wanted.select(within, name, "latitude", "longitude", F.explode(around).alias("_cell"))
        there = offered.select(
            within, F.col(name).alias("_source"), F.col("latitude").alias("_latitude"), F.col("longitude").alias("_longitude"),
            F.struct(*[c.alias(n) for c, n in zip(_cell(width), "xyz")]).alias("_cell"),
        )
        distance = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("_latitude"), F.col("_longitude"))
        best = asked.join(there, [within, "_cell"]).groupBy(within, name).agg(F.min(F.struct(distance.alias("km"), F.col("_source").alias("source"))).alias("_best"))
        # Two points a cube's width apart, measured through the earth.
        reach = 2 * EARTH_RADIUS_KM * asin(min(width / 2, 1)) * (1 - 1e-9)
        sure = best if width >= 2 else best.where(F.col("_best.km") <= reach)
        found.append(keep(sure.select(within, name, "_best.source", F.col("_best.km").alias("distance_km")), "nearest"))
        wanted = keep(wanted.join(found[-1], [within, name], "left_anti"), "far_places")
        if wanted.isEmpty():
            break
    return reduce(DataFrame.union, found)


def borrowed_forecasts(forecasts: DataFrame, grid: DataFrame) -> DataFrame:
    """Clean forecast periods for the cities that have none on a day, from the nearest city
    that has some.

    ``grid`` has one row per city with its coordinates; names are compared in normal
    form. Days on which no city has a forecast are left out.
    """
    dated = forecasts.select("*", utc_date("fetched_at").alias("snapshot_date"), normal_name("city").alias("_name")).drop("city")
    with_weather = dated.groupBy("_name").agg(F.collect_set("snapshot_date").alias("_days"))
    located = grid.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cities = keep(located.select("city", normal_name("city").alias("_name"), "latitude", "longitude").join(with_weather, "_name", "left"), "city_days")
    # One value for each calendar day of history.
    days = sorted(r.day for r in cities.select(F.explode("_days").alias("day")).distinct().collect())
    every = F.array(*[F.lit(d) for d in days]).cast("array<date>")
    missing = F.array_except(every, F.coalesce("_days", F.array().cast("array<date>")))
    place = ["city", "latitude", "longitude"]
    lenders = nearest(
        cities.select(*place, F.explode(missing).alias("snapshot_date")),
        cities.select(*place, F.explode("_days").alias("snapshot_date")),
        "snapshot_date", "city",
    ).withColumnRenamed("source", "source_city")
    periods = lenders.withColumn("_name", normal_name("source_city")).join(dated, ["snapshot_date", "_name"])
    return periods.select("snapshot_date", "city", "source_city", "distance_km", "fetched_at", "start_date", "is_daytime", "temperature", "short_forecast")
