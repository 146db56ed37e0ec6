"""A table kept by merging batches into it, at the cost of the batch and not of the table.

Each batch is stored as a part of its own; a reader merges the parts. Once the parts since
the last whole table weigh as much as that table, or are many, they are merged into a
new whole table, so each row is rewritten only a few times however long the table is kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.tables import stored_bytes
from marquee.sources.versioned import VersionedTable


class MergedTable:
    """The table under ``path``. ``merge`` reduces rows of any number of batches to those
    that count, and must not depend on their order or on repeats."""

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame], most_parts: int = 100):
        self.spark = spark
        self.merge = merge
        self.most_parts = most_parts
        self.parts = VersionedTable(spark, f"{path.rstrip('/')}/parts", schema)
        self.whole = VersionedTable(spark, f"{path.rstrip('/')}/whole", schema)

    def _pending(self) -> tuple[int | None, list[int]]:
        """The newest whole table, numbered by the last part in it, and the parts after it."""
        whole = max(self.whole.versions(), default=None)
        return whole, [p for p in self.parts.versions() if whole is None or p > whole]

    def add(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch. Fits ``foreachBatch``: a batch replayed under its number is
        skipped. Without a number it counts as a new one."""
        done = self.parts.versions()
        part = max(done, default=0) + 1 if batch_id is None else batch_id + 1
        if part not in done:
            self.parts.commit(self.merge(batch), part)
        self._compact()

    def _compact(self) -> None:
        whole, pending = self._pending()
        if len(pending) < 2:
            return
        weight = sum(stored_bytes(self.spark, self.parts.version_path(p)) for p in pending)
        if len(pending) >= self.most_parts or whole is None or weight >= stored_bytes(self.spark, self.whole.version_path(whole)):
            self.whole.commit(self.read(), pending[-1])

    def read(self) -> DataFrame:
        """The merged rows; none before the first batch."""
        whole, pending = self._pending()
        if whole is None:
            rows = self.parts.read_all()
        elif pending:
            rows = self.whole.read().unionByName(self.parts.read_all(first=pending[0]))
        else:
            return self.whole.read()
        return rows if len(pending) + (whole is not None) < 2 else self.merge(rows)
