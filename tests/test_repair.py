"""Late repair: runs grouped into jobs or not, stopped or not, leave the same table and log."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.functions import utc_date
from marquee.operators.schedule import SCHEDULE_COLUMNS
from marquee.plans import repair, schedule
from marquee.plans.inputs import landed


@pytest.fixture()
def few_days(spark, small_dir, tmp_folder):
    """The small tables with the records that landed in one week."""
    t = landed(spark, small_dir)
    week = utc_date("landed_at").between(F.lit(dt.date(2026, 3, 9)), F.lit(dt.date(2026, 3, 15)))
    t.listing_records.where(week).write.parquet(f"{tmp_folder}/in/listing_records.parquet")
    for name in ("forecast_records", "holiday_responses"):
        t.read(name).write.parquet(f"{tmp_folder}/in/{name}.parquet")
    return f"{tmp_folder}/in"


def _rows(df):
    return sorted(map(repr, df.collect()))


def _table(spark, root):
    return _rows(spark.read.parquet(f"{root}/schedule").select(*SCHEDULE_COLUMNS))


def test_each_run_alone_and_all_together(spark, few_days, tmp_folder):
    alone = repair.schedule_late_repair(spark, few_days, f"{tmp_folder}/alone", runs_per_job=1)
    together = repair.schedule_late_repair(spark, few_days, f"{tmp_folder}/together")
    assert _rows(alone) == _rows(together) and alone.count() >= 7
    whole = _rows(schedule.schedule(spark, few_days))
    assert _table(spark, f"{tmp_folder}/alone") == _table(spark, f"{tmp_folder}/together") == whole


def test_stopped_before_the_log(spark, few_days, tmp_folder, monkeypatch):
    done, root = [], f"{tmp_folder}/stopped"

    def build(*args, real=repair.repair_dates):
        found = real(*args)
        done.append(args[3])
        if len(done) == 3:
            raise RuntimeError("stop")
        return found

    monkeypatch.setattr(repair, "repair_dates", build)
    with pytest.raises(RuntimeError):
        repair.schedule_late_repair(spark, few_days, root, runs_per_job=2)
    log = repair.schedule_late_repair(spark, few_days, root, runs_per_job=2)
    assert done[2] == done[3]
    assert _table(spark, root) == _rows(schedule.schedule(spark, few_days))
    runs = len(done)
    assert _rows(repair.schedule_late_repair(spark, few_days, root)) == _rows(log) and len(done) == runs


def test_late_records_do_not_build_a_partition_twice(spark, few_days, tmp_folder, monkeypatch):
    built = []

    def build(*args, real=repair.repair_dates):
        built.extend(args[3])
        return real(*args)

    monkeypatch.setattr(repair, "repair_dates", build)
    log = repair.schedule_late_repair(spark, few_days, f"{tmp_folder}/once", runs_per_job=2).collect()
    late = [r for r in log if r.snapshot_date < r.run_date]
    assert late and len(built) == len(set(built)) == len({r.snapshot_date for r in log})
    for r in late:
        before = max((x for x in log if x.snapshot_date == r.snapshot_date and x.run_date < r.run_date), key=lambda x: x.run_date)
        assert r.schedule_rows > before.schedule_rows > 0
