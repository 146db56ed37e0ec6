"""A table replaced whole by versions, for merges that must be atomic.

Each write goes to its own version folder (``v=000001``, ...). A version
counts only once its success marker exists, and readers take the newest
counted version, so a reader never sees a half-written merge and a failed
write leaves the previous version as the table. Writing a version that is
already committed is skipped, which makes replaying a numbered batch a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.sinks import replace_table


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def version_path(self, version: int) -> str:
        return f"{self.path}/v={version:09d}"

    def versions(self) -> list[int]:
        """Committed version numbers, ascending."""
        fs, root = self._fs(self.path)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                found.append(int(name[2:]))
        return sorted(found)

    def read(self, before: int | None = None) -> DataFrame | None:
        """The newest committed version (older than ``before`` if given)."""
        vs = [v for v in self.versions() if before is None or v < before]
        if not vs:
            return None
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.version_path(vs[-1]))

    def read_all(self, first: int = 0, last: int | None = None) -> DataFrame:
        """All rows of the committed versions from ``first`` to ``last``, for tables whose
        versions add to one another. Needs a schema."""
        vs = [v for v in self.versions() if v >= first and (last is None or v <= last)]
        if not vs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[self.version_path(v) for v in vs])

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as ``version`` (default: the next one).

        Returns the version number; an already committed version is left
        as it is.
        """
        vs = self.versions()
        if version is None:
            version = (vs[-1] + 1) if vs else 1
        elif version in vs:
            return version
        replace_table(df, self.version_path(version))
        return version
