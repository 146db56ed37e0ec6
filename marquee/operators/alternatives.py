"""A dry event for each one whose forecast brings rain or snow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import normal_name
from marquee.operators.lookup import attach
from marquee.operators.nearest import nearest
from marquee.operators.schedule import calls_for_precipitation
from marquee.sources.tables import keep


def located_events(schedule: DataFrame, grid: DataFrame) -> DataFrame:
    """One row per event of the current schedule: its ``occasion`` (date and kind of event,
    NULL unless both are known), place, and whether it is ``wet`` or ``dry``.

    An event is wet if any of its schedule rows calls for precipitation; to be dry it
    needs a row with both a day and a night forecast.
    """
    forecast = F.col("daytime_forecast").isNotNull() & F.col("night_forecast").isNotNull()
    events = schedule.groupBy("id", "start_date", "event_type", normal_name("city").alias("_name")).agg(
        F.max(calls_for_precipitation()).alias("wet"), F.max(forecast).alias("_forecast")
    )
    places = grid.groupBy(normal_name("city").alias("_name")).agg(F.min_by(F.struct("latitude", "longitude"), "city").alias("_place"))
    known = F.col("start_date").isNotNull() & F.col("event_type").isNotNull()
    return attach(events, places, ["_name"]).select(
        "id", F.when(known, F.struct("start_date", "event_type")).alias("occasion"), "_place.latitude", "_place.longitude",
        "wet", (~F.col("wet") & F.col("_forecast")).alias("dry"),
    )


def dry_alternatives(schedule: DataFrame, grid: DataFrame) -> DataFrame:
    """Each wet event with the nearest dry one of the same date and kind, or NULL.

    ``schedule`` has the schedule rows of each event's current listing. Places and not
    events are compared: however many events share a date, kind and place, each place is
    looked up once and offers its smallest id.
    """
    events = keep(located_events(schedule, grid), "located_events")
    place = ["occasion", "latitude", "longitude"]
    usable = events.dropna(subset=["latitude", "longitude"]).where("occasion IS NOT NULL")
    asking = usable.where("wet").select(*place).distinct().withColumn("name", F.concat_ws(" ", "latitude", "longitude"))
    offering = usable.where("dry").groupBy(*place).agg(F.min("id").alias("name"))
    found = nearest(asking, offering, "occasion", "name").withColumnRenamed("source", "alternative_id")
    wet = events.where("wet").withColumn("name", F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.concat_ws(" ", "latitude", "longitude")))
    return attach(wet, found, ["occasion", "name"]).select("id", "alternative_id", "distance_km")
