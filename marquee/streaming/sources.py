"""Streaming reads of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def landed_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New Parquet files of a landed table as a stream, oldest file first.

    ``path`` is a glob, such as ``landed/listing_records*.parquet``. It may match
    single files and table folders of part files; both are read.
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
