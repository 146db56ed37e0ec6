"""Writers that replace a table whole."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.tables import SNAPSHOT_TIMESTAMPS, move, path_exists, remove_tree


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Put what ``write`` writes into a folder in the place of ``path``.

    The new folder is written beside the old one, under a name that Spark's readers
    pass over, and takes its place by renaming once it is complete. A run that fails
    leaves the old folder as it was. The old folder is not deleted: it stays beside the
    new one as ``_<name>.old-<run>`` until its owner clears it.
    """
    name = path.rstrip("/").rpartition("/")[2]
    run = uuid.uuid4().hex[:12]
    new, old = (path.rstrip("/").removesuffix(name) + f"_{name}.{state}-{run}" for state in ("new", "old"))
    try:
        write(new)
    except BaseException:
        remove_tree(spark, new)
        raise
    replaced = path_exists(spark, path)
    if replaced:
        move(spark, path, old)
    try:
        move(spark, new, path)
    except BaseException:
        if replaced:
            move(spark, old, path)
        raise


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> None:
    """Write ``df`` as the table at ``path``, in the place of an earlier one."""
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    replace_folder(df.sparkSession, path, writer.save)


def write_json_snapshot(df: DataFrame, path: str) -> None:
    """Write a raw snapshot as JSON Lines, in the place of an earlier one.

    JSON Lines files can be split between tasks on read, unlike a file holding
    one JSON array on a single line. Timestamps are written with their offset
    so they read back as the same instants.
    """
    writer = df.write.option("timestampFormat", SNAPSHOT_TIMESTAMPS).option("ignoreNullFields", "false")
    replace_folder(df.sparkSession, path, writer.json)
