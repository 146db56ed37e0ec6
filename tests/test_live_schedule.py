"""The live schedule does not depend on the order in which its two feeds arrive."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marquee.functions import utc_date
from marquee.plans import streams
from marquee.plans.inputs import landed
from marquee.streaming import live


def _files(spark, folder, name, staged):
    """The rows of a table in three files, by their fetch."""
    rows = landed(spark, folder).read(name).withColumn("_part", F.pmod(F.hash(utc_date("fetched_at")), F.lit(3)))
    for part in range(3):
        rows.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(f"{staged}/{name}_{part}.parquet")
    return [f"{name}_{part}.parquet" for part in range(3)]


def _rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("first", ["listing_records", "forecast_records"])
def test_feeds_in_any_order_with_stops(spark, small_dir, tmp_folder, monkeypatch, first):
    landing, staged, out = (f"{tmp_folder}/{n}" for n in ("landing", "staged", "out"))
    os.makedirs(landing)
    landed(spark, small_dir).holiday_responses.write.parquet(f"{landing}/holiday_responses.parquet")
    files = _files(spark, small_dir, "listing_records", staged) + _files(spark, small_dir, "forecast_records", staged)
    files.sort(key=lambda f: (not f.startswith(first), f), reverse=False)
    for f in [files[2], files[0]]:
        os.rename(f"{staged}/{f}", f"{landing}/{f}")
    # The query needs both feeds to be there, if only with an empty file.
    for name in ("listing_records", "forecast_records"):
        landed(spark, small_dir).read(name).limit(0).write.parquet(f"{landing}/{name}_none.parquet")
    streams.live_schedule_stream(spark, landing, out, max_files=1)
    for f in [files[1], *files[3:]]:
        os.rename(f"{staged}/{f}", f"{landing}/{f}")

    def stop(*_):
        raise RuntimeError("stop")

    with monkeypatch.context() as broken:
        broken.setattr(live, "live_rows", stop)
        with pytest.raises(Exception):
            streams.live_schedule_stream(spark, landing, out, max_files=1)
    found = streams.live_schedule_stream(spark, landing, out, max_files=1)
    assert _rows(found) == _rows(streams.live_schedule_stream(spark, small_dir, f"{tmp_folder}/once"))
    assert _rows(found) == _rows(streams.live_schedule_stream(spark, landing, out))
