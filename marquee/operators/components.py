"""Connected components of an undirected graph held as a table of links.

Every round, each node takes the neighbour (or itself) that a fresh random
order puts first, and links are redrawn between the nodes so chosen. A round
leaves a constant fraction of the nodes at most, whatever the shape of the
graph, so the rounds grow with the logarithm of its size: long chains and stars
with one very busy centre both shrink at once. Rounds are written out, which
keeps plans short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.tables import keep


def _links(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each link once, its smaller end first, loops and null ends left out."""
    return (
        links.where(F.col(a) != F.col(b))
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .distinct()
    )


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has the two ends of a link in columns ``a`` and ``b``, of one
    type; direction and repeats do not matter. The result has columns ``node``
    and ``component``. A node without a link to another one gets no row.
    """
    links = keep(_links(links, a, b), "links")
    moves: list[DataFrame] = []
    while not links.isEmpty():
        turn = F.lit(len(moves))

        def place(node: str):
            return F.struct(F.xxhash64(turn, F.col(node)).alias("order"), F.col(node).alias("node"))

        ends = links.union(links.select("b", "a"))
        moved = keep(
            ends.groupBy("a")
            .agg(F.min(place("b")).alias("first"))
            .select(F.col("a").alias("node"), F.least("first", place("a"))["node"].alias("to")),
            "moves",
        )
        moves.append(moved)
        redrawn = links.join(moved.select(F.col("node").alias("a"), F.col("to").alias("x")), "a").join(
            moved.select(F.col("node").alias("b"), F.col("to").alias("y")), "b"
        )
        links = keep(_links(redrawn, "x", "y"), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = moves.pop()
    while moves:
        later = roots.select(F.col("node").alias("to"), F.col("to").alias("root"))
        roots = keep(
            moves.pop().join(later, "to", "left").select("node", F.coalesce("root", "to").alias("to")),
            "roots",
        )
    smallest = keep(roots.groupBy("to").agg(F.min("node").alias("component")), "smallest")
    return roots.join(smallest, "to").select("node", "component")
