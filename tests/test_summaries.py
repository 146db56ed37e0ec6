"""Queries whose result is checked against brute-force Python versions or
their stated bounds rather than expected-result SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from marquee.plans import history, inputs


def _clean_rows(spark, folder):
    return inputs.listings(spark, folder).select(
        "id", "name", "venue_name", "city", "start_date", "min_ticket_price", "venue_name"
    ).collect()


def brute_force_series(rows):
    """Union-find over all linked pairs: equal show key, dates within a day."""
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for r in rows:
        parent.setdefault(r.id, r.id)
    groups = defaultdict(list)
    for r in rows:
        if r.name is None or r.venue_name is None or r.city is None or r.start_date is None:
            continue
        groups[(r.name.strip().lower(), r.venue_name, r.city)].append((r.start_date, r.id))
    for members in groups.values():
        for i, (d1, a) in enumerate(members):
            for d2, b in members[i + 1:]:
                if abs((d1 - d2).days) <= 1:
                    union(a, b)
    roots = {i: find(i) for i in parent}
    sizes = defaultdict(int)
    for root in roots.values():
        sizes[root] += 1
    return {i: (root, sizes[root]) for i, root in roots.items()}


def test_event_series_matches_union_find(spark, mid_dir):
    expected = brute_force_series(_clean_rows(spark, mid_dir))
    got = {r.id: (r.series_id, r.series_size) for r in history.event_series(spark, mid_dir).collect()}
    assert got == expected


def test_event_series_chains_transitively(spark):
    from marquee.operators.series import event_series

    # Made-up listings: a, b, c chain across consecutive days (a-b on the
    # 1st/2nd, b-c on the 3rd/4th through b's second date); d is the same
    # show three days later; e differs only in case and spaces of the name.
    D = dt.date
    rows = [
        ("a", " Show ", "Hall", "Town", D(2026, 3, 1)),
        ("b", "show", "Hall", "Town", D(2026, 3, 2)),
        ("b", "show", "Hall", "Town", D(2026, 3, 4)),
        ("c", "SHOW", "Hall", "Town", D(2026, 3, 5)),
        ("d", "show", "Hall", "Town", D(2026, 3, 9)),
        ("e", "Show", "Hall", "Town", D(2026, 3, 10)),
        ("f", "show", "Hall", "town", D(2026, 3, 1)),
        ("g", None, "Hall", "Town", D(2026, 3, 1)),
    ]
    listings = spark.createDataFrame(rows, "id STRING, name STRING, venue_name STRING, city STRING, start_date DATE")
    got = {r.id: (r.series_id, r.series_size) for r in event_series(listings).collect()}
    assert got == {
        "a": ("a", 3), "b": ("a", 3), "c": ("a", 3),
        "d": ("d", 2), "e": ("d", 2), "f": ("f", 1), "g": ("g", 1),
    }


def test_event_series_on_odd_rows(spark, odd_dir):
    expected = brute_force_series(_clean_rows(spark, odd_dir))
    got = {r.id: (r.series_id, r.series_size) for r in history.event_series(spark, odd_dir).collect()}
    assert got == expected


def test_ticket_price_quantiles_within_rank_tolerance(spark, mid_dir):
    current = inputs.current_listings(spark, mid_dir).where("min_ticket_price IS NOT NULL")
    values = defaultdict(list)
    for r in current.select("event_type", "min_ticket_price").collect():
        values[r.event_type].append(r.min_ticket_price)
    got = history.ticket_price_quantiles(spark, mid_dir).collect()
    assert {r.event_type for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.event_type])
        n = len(vs)
        assert r.priced == n
        for q, v in [(0.5, r.p50_min_price), (0.9, r.p90_min_price)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, "returned value is not one of the group's values"
            assert min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_top_venues_bounds(spark, mid_dir):
    rows = inputs.listings(spark, mid_dir).select("venue_name", "city").collect()
    n = len(rows)
    counts = defaultdict(int)
    for r in rows:
        if r.venue_name is not None:
            counts[(r.venue_name, r.city)] += 1
    got = {(r.venue_name, r.city): r.approx_rows for r in history.top_venues_approx(spark, mid_dir).collect()}
    for venue, c in counts.items():
        if c >= 0.011 * n:
            assert venue in got
        if c < 0.009 * n:
            assert venue not in got
    for venue, est in got.items():
        assert abs(est - counts[venue]) <= 0.001 * n


def test_distinct_events_exact_for_small_markets(spark, mid_dir):
    rows = inputs.landed(spark, mid_dir).listing_records.select("market", "id").collect()
    ids = defaultdict(set)
    recs = defaultdict(int)
    for r in rows:
        ids[r.market].add(r.id)
        recs[r.market] += 1
    got = {r.market: (r.records, r.approx_events) for r in history.distinct_events_approx(spark, mid_dir).collect()}
    for m in ids:
        exact = len(ids[m])
        assert got[m][0] == recs[m]
        assert abs(got[m][1] - exact) <= 0.05 * exact
        if exact <= 100:
            assert got[m][1] == exact


def test_table_summary(spark, mid_dir):
    raw = inputs.landed(spark, mid_dir).listing_records
    got = history.table_summary(spark, mid_dir).orderBy("position").collect()
    assert [r.column_name for r in got] == raw.columns
    assert [r.position for r in got] == list(range(1, len(raw.columns) + 1))
    assert got[0].data_type == "string"
    assert got[15].data_type.startswith("struct<start:struct<localDate:string")
    assert {r.row_count for r in got} == {raw.count()}


def test_table_summary_of_empty_table(spark):
    from marquee.operators.profile import table_summary

    empty = spark.createDataFrame([], "a INT, b ARRAY<STRUCT<x: STRING>>")
    got = table_summary(empty).orderBy("position").collect()
    assert [(r.position, r.column_name, r.data_type, r.row_count) for r in got] == [
        (1, "a", "int", 0), (2, "b", "array<struct<x:string>>", 0)]


def test_holiday_calendar_is_dense(spark, mid_dir):
    from marquee.plans import responses

    cal = responses.holiday_calendar(spark, mid_dir, as_of=dt.date(2026, 3, 1), days=9).collect()
    assert len(cal) == 9 and len({r.date for r in cal}) == 9
