"""Reading landed feeds and writing snapshots.

Feeds are read through declared schemas (fields absent from the data read as
NULL, unknown fields are ignored), or inferred on request. Sinks replace a
table whole, so a rerun never doubles rows, and keep the replaced one beside it.
"""

from marquee.sources import schemas
from marquee.sources.sinks import replace_folder, replace_table, write_json_snapshot
from marquee.sources.tables import (
    LandedTables,
    path_exists,
    read_json,
    read_table,
    scratch_dir,
)

__all__ = [
    "LandedTables",
    "path_exists",
    "read_json",
    "read_table",
    "replace_folder",
    "replace_table",
    "schemas",
    "scratch_dir",
    "write_json_snapshot",
]
