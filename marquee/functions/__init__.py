"""Column expressions shared by the operators.

They are plain built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from marquee.functions.dates import (
    fetched_on,
    leading_local_date,
    strict_local_date,
    utc_date,
    week_start,
)
from marquee.functions.nested import first_element
from marquee.functions.names import normal_name

__all__ = [
    "fetched_on",
    "first_element",
    "leading_local_date",
    "normal_name",
    "strict_local_date",
    "utc_date",
    "week_start",
]
