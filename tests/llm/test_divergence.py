"""Source divergence against a plain version."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from marquee.llm.divergence import divergence, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def plain(rows, min_docs=10, top=10):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(UPPER) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        groups = {s: c for (g, s), c in counts.items() if g == lang}
        whole = sum(groups.values(), Counter())

        def shares(c):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 2) // total for t in kept}

        q = shares(whole)
        ps = {s: shares(c) for s, c in groups.items()}
        far = lambda a, b: (a - b) ** 2 // (a + b)
        for s, p in ps.items():
            pairs = [(-sum(far(p[t], o[t]) for t in kept), other.encode(), other) for other, o in ps.items() if other != s]
            telling = [(-far(p[t], q[t]), t.encode(), t) for t in kept if groups[s][t] and p[t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(telling)[:top])):
                found += [(lang, s, part, item, -value, i) for i, (value, _, item) in enumerate(items, 1)]
    return sorted(found)


def test_whole_tables(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        rows = spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang", "source").collect()
        assert sorted(map(tuple, source_divergence(spark, folder).collect())) == plain(rows)


@pytest.mark.parametrize("block", [1, 1_000_000])
def test_odd_rows(spark, monkeypatch, block):
    """Terms of all lengths, at the ends of texts, in sources without a name or a text."""
    monkeypatch.setattr("marquee.llm.divergence.BLOCK_CELLS", block)
    long = ["straße", "exactly8", "sixteen_", "abcdefghijklmnop", "abcdefghijklmnopq", "é" * 40, "x" * 70_000, "ß", "Ａ", "a"]
    rows = [(f"{w} {w.upper()}9{v}-", lang, source) for lang in ("en", None) for source in ("a", "b", None) for w in long for v in long]
    rows += [(None, "en", "a"), ("", "en", "empty"), ("12 34", "xx", "one"), (None, "xx", "two"), ("end", "en", "a"), ("end", "en", "a")] * 5
    docs = spark.createDataFrame([(*r, 1, "no") for r in rows], "text string, lang string, source string, n int, term string")
    assert sorted(map(tuple, divergence(docs, min_docs=3, top=4).collect())) == plain(rows, 3, 4)
    assert divergence(docs.limit(0)).count() == 0
