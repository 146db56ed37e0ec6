"""The current listing of every event: its newest record.

"Newest" orders records by fetched_at, then landed_at, request_id and page,
all latest or greatest first. The remaining columns break any tie left, so
the result never depends on task order. Picking the newest row is a
``max`` over a struct: Spark aggregates it partially on the map side, so an
event listed on every snapshot never gathers all its records in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECENCY = ("fetched_at", "landed_at", "request_id", "page")


def newest_per_key(df: DataFrame, key: str = "id", order: Sequence[str] = RECENCY) -> DataFrame:
    """One row per ``key``: the row greatest by ``order``, then by the other
    columns. Columns keep their order."""
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *rest)])
    return (
        df.groupBy(key)
        .agg(F.max(packed).alias("_newest"))
        .select(key, "_newest.*")
        .select(*df.columns)
    )
