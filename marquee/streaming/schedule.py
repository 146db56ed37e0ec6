"""Streaming enrichment of landing records into schedule rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.operators.listings import clean_listings
from marquee.operators.schedule import schedule_rows


def schedule_stream(records: DataFrame, forecasts: DataFrame, holidays: DataFrame) -> DataFrame:
    """Each landing record cleaned and matched to fixed forecast and holiday
    tables (stream-static left joins), as in the batch schedule."""
    return schedule_rows(clean_listings(records), forecasts, holidays)
