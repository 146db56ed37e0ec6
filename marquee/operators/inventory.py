"""Which fields the landed response bodies contain, and with which types."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = "array<struct<path: string, type: string>>"
TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def fields_of(body: str | None) -> list[tuple[str, str]]:
    """Every path in a JSON text with its type, sorted, each pair once.

    ``$`` is the whole text, ``.key`` a member and ``[]`` any element of a list. A text that
    is missing, not JSON, or nested more deeply than the parser goes, is ``$`` with type
    ``invalid``. Of a key repeated in one object, the last value counts.
    """
    try:
        # Numbers are only told apart from other types, however many digits they have.
        waiting = [("$", json.loads(body or "", parse_int=len, parse_constant=_refuse))]
    except (ValueError, RecursionError):
        return [("$", "invalid")]
    found = set()
    while waiting:
        path, value = waiting.pop()
        found.add((path, TYPES[type(value)]))
        if isinstance(value, dict):
            waiting += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", element) for element in value]
    # Half of a surrogate pair can be escaped in JSON, but not stored.
    return sorted({(path.encode("utf-8", "replace").decode(), kind) for path, kind in found})


def body_fields(body: Column) -> Column:
    """:func:`fields_of` as a column of (path, type) structs."""

    @F.arrow_udf(FIELDS)
    def fields(bodies: pa.Array) -> pa.Array:
        rows = [[{"path": p, "type": t} for p, t in fields_of(b.as_py())] for b in bodies]
        return pa.array(rows, pa.list_(pa.struct([("path", pa.string()), ("type", pa.string())])))

    return fields(body)


def field_inventory(responses: DataFrame) -> DataFrame:
    """One row per source, path and type: in how many bodies it occurs, and when it was
    first and last fetched. ``responses`` has ``source``, ``body`` and ``fetched_at``.

    Most bodies of a feed have the same fields, so bodies are counted by their whole set
    of fields before the sets are taken apart.
    """
    alike = responses.select("source", body_fields(F.col("body")).alias("fields"), "fetched_at").groupBy("source", "fields")
    sets = alike.agg(F.count(F.lit(1)).alias("n"), F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    return (
        sets.select("source", F.explode("fields").alias("field"), "n", "first", "last")
        .groupBy("source", "field.path", "field.type")
        .agg(F.sum("n").alias("bodies"), F.min("first").alias("first_fetched_at"), F.max("last").alias("last_fetched_at"))
    )
