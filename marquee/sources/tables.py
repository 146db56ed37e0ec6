"""Readers for landed tables and JSON snapshots."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marquee.sources import schemas

# Timestamps in JSON snapshots: microseconds and the UTC offset, so they read
# back as the same instants in any session time zone.
SNAPSHOT_TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_table(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read a Parquet table, through a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_json(
    spark: SparkSession,
    paths: str | Iterable[str],
    schema: StructType | str | None = None,
    multi_line: bool = False,
    timestamp_format: str | None = None,
) -> DataFrame:
    """Read JSON Lines files, or files holding one single-line JSON array.

    Both layouts read with ``multiLine`` off: an array on one line yields one
    row per element. Pretty-printed arrays need ``multi_line=True``, which in
    turn reads only the first record of a JSON Lines file. Without a schema
    the fields are inferred, which costs an extra pass over the data.
    """
    reader = spark.read.option("multiLine", multi_line)
    if timestamp_format is not None:
        reader = reader.option("timestampFormat", timestamp_format)
    if schema is not None:
        reader = reader.schema(schema)
    if isinstance(paths, str):
        return reader.json(paths)
    return reader.json(list(paths))


class LandedTables:
    """A folder of landed feed tables, one per feed name: a Parquet table
    (``<name>.parquet``) or, where there is none, a JSON Lines snapshot
    (``<name>.json``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str, declared: bool = True, schema: str | None = None) -> DataFrame:
        """Read a feed through ``schema`` or, with ``declared``, its declared one."""
        if schema is None and declared:
            schema = schemas.LANDED.get(name)
        snapshot = f"{self.root}/{name}.json"
        if path_exists(self.spark, snapshot) and not path_exists(self.spark, self.path(name)):
            return read_json(self.spark, snapshot, schema, timestamp_format=SNAPSHOT_TIMESTAMPS)
        return read_table(self.spark, self.path(name), schema)

    @property
    def listing_records(self) -> DataFrame:
        return self.read("listing_records")

    @property
    def listing_pages(self) -> DataFrame:
        return self.read("listing_pages")

    @property
    def forecast_records(self) -> DataFrame:
        return self.read("forecast_records")

    @property
    def forecast_responses(self) -> DataFrame:
        return self.read("forecast_responses")

    @property
    def city_grid(self) -> DataFrame:
        return self.read("city_grid")

    @property
    def holiday_responses(self) -> DataFrame:
        return self.read("holiday_responses")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for tables, checkpoints and state written by a run.

    It lies under the shared folder the session names in
    ``spark.checkpoint.dir`` (or the one set on the SparkContext), so any
    executor can read what another wrote. Without that setting the folder
    lies in the user's home on Hadoop's default file system; where that is a
    machine's own disk, only a local session may use it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        jvm = spark.sparkContext._jvm
        fs = jvm.org.apache.hadoop.fs.FileSystem.get(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.getScheme() != "file":
            root = f"{fs.getHomeDirectory().toString()}/.marquee-scratch"
        elif re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            root = f"{tempfile.gettempdir()}/marquee-{os.getpid()}"
        else:
            raise RuntimeError(
                "no shared folder for written tables: set spark.checkpoint.dir "
                "or pass an explicit output path"
            )
    return f"{root.rstrip('/')}/marquee/{name}-{uuid.uuid4().hex[:12]}"


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh scratch folder and read it back.

    The result has a short plan and a size Spark knows before it joins, and
    it outlives the executors that made it.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    fs, p = _file_system(spark, path)
    return bool(fs.exists(p))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``."""
    fs, p = _file_system(spark, path)
    return fs.getContentSummary(p).getLength()


def remove_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder the caller has written in this run."""
    fs, p = _file_system(spark, path)
    fs.delete(p, True)


def move(spark: SparkSession, path: str, to: str) -> None:
    """Rename a folder within its file system."""
    fs, p = _file_system(spark, path)
    if not fs.rename(p, _file_system(spark, to)[1]):
        raise OSError(f"could not rename {path} to {to}")
