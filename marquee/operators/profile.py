"""Profiling and previewing a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_summary(df: DataFrame) -> DataFrame:
    """One row per top-level column: position, name, type, and the table's
    row count (a scalar subquery, so the count runs as a distributed job)."""
    spark = df.sparkSession
    columns = [
        (i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)
    ]
    described = spark.createDataFrame(
        columns, "position INT, column_name STRING, data_type STRING"
    )
    return described.withColumn("row_count", df.agg(F.count(F.lit(1))).scalar())


def table_preview(df: DataFrame, order_by: Sequence[str], columns: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (ascending, NULLs first).

    ``orderBy`` followed by ``limit`` plans a top-k: each task keeps n rows
    and one task merges them, so the table is never sorted whole.
    """
    ordered = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
    return ordered.select(*columns)
