"""Access to nested JSON-shaped values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_element(array: Column | str) -> Column:
    """First element of an array, NULL when the array is NULL or empty.

    ``F.get`` returns NULL for a missing index instead of raising
    INVALID_ARRAY_INDEX under ANSI mode, as ``array[0]`` would.
    """
    a = F.col(array) if isinstance(array, str) else array
    return F.get(a, 0)
