"""Normalisation of written names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a string.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def normal_name(name: Column | str) -> Column:
    """White space trimmed at both ends, then lower-cased (Unicode)."""
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.regexp_replace(c, _EDGE_SPACE, ""))
