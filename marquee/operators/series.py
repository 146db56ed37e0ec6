"""Event series: the same show at the same venue on consecutive days.

Two ids are linked when rows of each share a show key (trimmed, lower-cased
name, plus venue and city) and start dates at most one day apart. A series
is a connected component of those links.

No pairs are ever built. Per show key, the distinct start dates are cut
into runs of consecutive days (a gaps-and-islands window over one row per
key and date, so it is bounded by the calendar, not by the number of
listings). Every id on a run's dates belongs to that run, which gives a
bipartite graph of ids and runs with one edge per (id, run). Its connected
components are the series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import normal_name
from marquee.operators.components import connected_components

def show_runs(listings: DataFrame) -> DataFrame:
    """Edges (id, run): each id with each run of consecutive days it is on."""
    usable = listings.where(
        F.col("name").isNotNull()
        & F.col("venue_name").isNotNull()
        & F.col("city").isNotNull()
        & F.col("start_date").isNotNull()
    ).select(
        F.struct(normal_name("name").alias("n"), "venue_name", "city").alias("show"),
        "start_date",
        "id",
    )
    dates = usable.select("show", "start_date").distinct()
    w = Window.partitionBy("show").orderBy("start_date")
    gap = F.date_diff("start_date", F.lag("start_date").over(w))
    starts = dates.withColumn("_new", F.when(gap.isNull() | (gap > 1), 1).otherwise(0))
    runs = starts.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    run_of_date = runs.select(
        "show", "start_date", F.sha2(F.to_json(F.struct("show", "_run")), 256).alias("run")
    )
    return usable.join(run_of_date, ["show", "start_date"]).select("id", "run").distinct()


def connected_labels(edges: DataFrame) -> DataFrame:
    """Label every id on a run with the smallest id of its component.

    Ids and runs are the two kinds of nodes; ids are marked to sort first, so
    the smallest node of a component is an id."""
    nodes = edges.select(F.concat(F.lit("i"), "id").alias("a"), F.concat(F.lit("r"), "run").alias("b"))
    labels = connected_components(nodes).where(F.col("node").startswith("i"))
    return labels.select(F.substring("node", 2, 1 << 30).alias("id"), F.substring("component", 2, 1 << 30).alias("label"))


def event_series(listings: DataFrame) -> DataFrame:
    """One row per distinct id: its series (smallest id of the component in
    binary order) and the number of ids in the series."""
    ids = listings.select("id").where(F.col("id").isNotNull()).distinct()
    labels = connected_labels(show_runs(listings))
    labelled = ids.join(labels, "id", "left").select(
        "id", F.coalesce("label", "id").alias("series_id")
    )
    sizes = labelled.groupBy("series_id").agg(F.count(F.lit(1)).alias("series_size"))
    return labelled.join(sizes, "series_id").select("id", "series_id", "series_size")
