"""Overdue pages do not depend on how the pages are cut into batches."""

from __future__ import annotations

import duckdb

from marquee.functions import utc_date
from marquee.plans import inputs, streams
from marquee.plans.sql import load


def test_overdue_pages_in_small_batches(spark, mid_dir, tmp_folder):
    """One page in seven is left out, so that some are overdue."""
    pages = inputs.landed(spark, mid_dir).listing_pages.where("fetch_id % 7 <> 3")
    for i, (first, last) in enumerate((("2026-03-01", "2026-03-20"), ("2026-03-21", "2026-04-20"), ("2026-04-21", "2026-06-30"))):
        pages.where(utc_date("fetched_at").between(first, last)).coalesce(1).write.parquet(f"{tmp_folder}/in/listing_pages_{i}.parquet")
    found = [streams.overdue_pages_stream(spark, f"{tmp_folder}/in", f"{tmp_folder}/out", max_files=1) for _ in range(2)]
    expected = sorted(map(repr, streams.overdue_pages_stream(spark, f"{tmp_folder}/in").collect()))
    assert [sorted(map(repr, f.collect())) for f in found] == [expected] * 2 and len(expected) > 5
    pages_in = duckdb.sql(f"SELECT * FROM read_parquet('{tmp_folder}/in/*/*.parquet')")
    plain = duckdb.sql(load("overdue_pages_stream").replace("listing_pages", "pages_in"))
    assert {(r.request_id, r.page) for r in found[0].collect()} == {r[:2] for r in plain.fetchall()} and len(pages_in) > len(expected)
