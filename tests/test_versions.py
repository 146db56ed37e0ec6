"""The version table looked up at a moment."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from marquee.operators.versions import VERSION_CONTENT, listing_versions, valid_at
from marquee.plans import inputs, jobs, merge


def test_versions_show_the_listings_of_any_time(spark, small_dir, tmp_folder):
    versions = jobs.listing_versions(spark, small_dir, f"{tmp_folder}/versions")
    clean = inputs.listings(spark, small_dir)
    for moment in (dt.datetime(2026, 3, 20, 12), dt.datetime(2026, 5, 2)):
        table = merge.current_table(spark, f"{tmp_folder}/{moment:%d}")
        table.add(clean.where(F.col("fetched_at") <= F.lit(moment)))
        expected = table.read().select("id", *VERSION_CONTENT)
        found = valid_at(versions, moment).select("id", *VERSION_CONTENT)
        assert found.count() == expected.count() > 0
        assert found.exceptAll(expected).count() == 0


def test_whole_records_are_shuffled_once(spark, small_dir):
    versions = listing_versions(inputs.listings(spark, small_dir))
    plan = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(versions._jdf.queryExecution(), "formatted")
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\((.*?)\)", plan)
    keys = {re.sub(r"#\d+", "", by) for columns, by in shuffled if re.search(r"\b(max|description)#", columns)}
    assert len(keys) == 1 and len(shuffled) > 1


def test_versions_of_records_without_id_or_fetch_time(spark, small_dir):
    one = inputs.listings(spark, small_dir).limit(1)
    times = [dt.datetime(2026, 1, day) for day in (1, 2, 3)]
    fetches = spark.createDataFrame(
        [(None, times[0], "a"), (None, times[1], "a"), (None, times[2], "b"), ("x", times[0], "a"), ("y", None, "a")],
        "id string, fetched_at timestamp, name string",
    )
    rows = one.drop("id", "fetched_at", "name").crossJoin(fetches).select(*one.columns)
    found = {(r.id, r.name, r.valid_from, r.valid_to) for r in listing_versions(rows).collect()}
    assert found == {(None, "a", times[0], times[2]), (None, "b", times[2], None), ("x", "a", times[0], None), ("y", "a", None, None)}
