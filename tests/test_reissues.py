"""Re-issued events against a plain greedy matching."""

from __future__ import annotations

import datetime as dt
import re

from marquee.operators.reissues import reissued_events
from marquee.plans import history, inputs

SCHEMA = "id string, name string, venue_name string, city string, start_date date, fetched_at timestamp, landed_at timestamp, request_id string, page int"


def plain(rows):
    events = {}
    for r in rows:
        events.setdefault(r.id, []).append(r)
    seen = {}
    for i, found in events.items():
        r = max(found, key=lambda r: (r.fetched_at, r.landed_at, r.request_id, r.page))
        words = {w.lower() for w in re.findall(r"[^\W_]+", r.name or "")}
        seen[i] = ((r.venue_name, r.city, r.start_date), words, min(r.fetched_at for r in found), max(r.fetched_at for r in found))
    slots = {}
    for i, (slot, *_) in seen.items():
        if None not in slot:
            slots.setdefault(slot, []).append(i)
    candidates = []
    for ids in slots.values():
        for old in ids:
            for new in ids:
                (_, a, _, last), (_, b, first, _) = seen[old], seen[new]
                if a and b and last < first and len(a & b) / len(a | b) >= 0.6:
                    candidates.append((-len(a & b) / len(a | b), first - last, old, new, last, first))
    olds, news, taken = set(), set(), []
    for s, _, old, new, last, first in sorted(candidates):
        if old not in olds and new not in news:
            olds.add(old)
            news.add(new)
            taken.append((old, new, -s, last, first))
    return sorted(taken)


def test_whole_tables(spark, mid_dir):
    columns = [c.split()[0] for c in SCHEMA.split(", ")]
    rows = inputs.listings(spark, mid_dir).select(*columns).collect()
    assert sorted(map(tuple, history.reissued_events(spark, mid_dir).collect())) == plain(rows)


def test_chains_and_ties(spark):
    """Made-up events of one hall whose names differ by a word or two."""
    day, slot = dt.date(2026, 4, 1), ("Hall", "Town")
    names = ["The Long Night Show", "long night: THE show!", "The Long Night Show 2", "Long Night", "Other Evening", None, "---", "The Long Night Show"]
    rows = []
    for i in range(120):
        at = dt.datetime(2026, 3, 1 + i % 9, i % 5)
        rows.append((f"e{i:03d}", names[i % len(names)], *slot, day if i % 7 else None, at, at, "r", 0))
    listings = spark.createDataFrame(rows, SCHEMA)
    expected = plain(listings.collect())
    assert sorted(map(tuple, reissued_events(listings).collect())) == expected
    assert len(expected) > 10 and {e[0] for e in expected} & {e[1] for e in expected}
    assert reissued_events(listings.limit(0)).count() == 0
