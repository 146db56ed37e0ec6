"""Left lookups of a fact table into a keyed dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def attach(facts: DataFrame, dimension: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left-join ``dimension`` onto ``facts`` by equal ``on`` columns.

    Every fact row is kept: once per matching dimension row, or once with
    NULL dimension columns when nothing matches. NULL keys never match.

    No strategy is forced: Spark broadcasts the dimension while its
    estimated (and, with adaptive execution, measured) size is below the
    broadcast threshold, and otherwise shuffles both sides by the keys,
    where adaptive execution splits a skewed key of the fact side.
    """
    return facts.join(dimension, list(on), "left")

