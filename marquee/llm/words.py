"""Column expressions on words and lines, shared by the corpus operators.

A word is a run of characters other than the space and the five ASCII
control spaces (tab to carriage return), whatever the script.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = "[ \\t-\\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, also where the
    body names it inside another lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null or blank text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def n_words(text: Column) -> Column:
    """The number of words of a text, 0 for null."""
    return F.size(words(text)).cast("long")


def lines(text: Column) -> Column:
    """The lines of a text; one empty line for null."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def normal_line(line: Column) -> Column:
    """A line as compared with others: lower case, single spaces, trimmed."""
    return F.lower(F.regexp_replace(F.btrim(line, F.lit(BLANKS)), "[ \\t-\\r]{2,}|[\\t-\\r]", " "))


def rows_where(rows: DataFrame, condition: Column, *columns: str) -> DataFrame:
    """The ``columns`` of rows for which a costly condition holds. A plain filter
    would be moved below the columns it is made of and work them out twice."""
    row = F.when(condition, F.array(F.struct(*columns)))
    return rows.select(F.explode_outer(row).alias("row")).where("row IS NOT NULL").select("row.*")


def documents(spark, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
