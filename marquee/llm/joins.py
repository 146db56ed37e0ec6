"""Joins against a table that is usually small but has no bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.tables import keep

BROADCAST_ROWS = 2_000_000


def sized(df: DataFrame, name: str, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` written out and counted: marked for a broadcast when it has at most
    ``rows`` rows, otherwise left to a shuffled join, which Spark can split
    where a key is hot. Meant for narrow rows of a few numbers."""
    kept = keep(df, name)
    return F.broadcast(kept) if kept.count() <= rows else kept
