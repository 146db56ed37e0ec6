"""Tables replaced by renaming: nothing complete is lost, and stored order lasts."""

from __future__ import annotations

import os

import pytest

from marquee.operators.schedule import SCHEDULE_ORDER
from marquee.plans import jobs
from marquee.sources import replace_table, sinks


@pytest.mark.parametrize("failing", [1, 2])
def test_failed_switch_keeps_a_complete_table(spark, tmp_folder, monkeypatch, failing):
    path = f"{tmp_folder}/table"
    replace_table(spark.range(10), path)
    moves = []

    def move(session, old, new, real=sinks.move):
        moves.append(old)
        if len(moves) == failing:
            raise OSError("stop")
        real(session, old, new)

    monkeypatch.setattr(sinks, "move", move)
    with pytest.raises(OSError):
        replace_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 10
    monkeypatch.undo()
    replace_table(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3
    kept = [spark.read.parquet(f"{tmp_folder}/{f}").count() for f in os.listdir(tmp_folder) if ".old-" in f]
    assert kept == [10]


def test_reruns_store_the_schedule_in_order(spark, small_dir, tmp_folder):
    coalescing = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalescing, "false")
    try:
        for _ in range(2):
            stored = jobs.schedule_job(spark, small_dir, f"{tmp_folder}/schedule").count()
    finally:
        spark.conf.unset(coalescing)
    files = sorted(f for f in os.listdir(f"{tmp_folder}/schedule") if f.endswith(".parquet"))
    rows = [tuple(r) for f in files for r in spark.read.parquet(f"{tmp_folder}/schedule/{f}").select(*SCHEDULE_ORDER).collect()]
    assert len(files) > 1 and len(rows) == stored
    assert rows == sorted(rows, key=lambda r: [(v is not None, str(v)) for v in r])
