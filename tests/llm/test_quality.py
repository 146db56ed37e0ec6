"""Quality measures against a plain version, and host lines on made-up pages."""

from __future__ import annotations

import re
from collections import Counter

from marquee.llm.quality import document_quality, judge

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    ws = WORD.findall(text or "")
    seen = Counter(tuple(ws[i : i + 5]) for i in range(len(ws) - 4))
    covered = {k for i in range(len(ws) - 4) if seen[tuple(ws[i : i + 5])] > 1 for k in range(i, i + 5)}
    full = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(ws), sum(map(len, ws)), sum((text or "").count(c) for c in "#*$%&|<>"), len(full) - len(set(full)), len(covered)


def test_measures(spark, mid_dir, odd_dir):
    for folder in (mid_dir, odd_dir):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        for r in document_quality(spark, folder).collect():
            expected = measures(texts[r.doc_id])
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
            assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
            assert not (r.base_failed and r.kept)


def test_host_lines(spark):
    own = "these {0} ten words stand on page number {0} of all"
    rows = [(i, f"Home  Menu about\n{own.format(i)}", "a", 1) for i in range(40)]
    rows += [(100, f"home menu ABOUT\n{own.format(100)}", "b", 1), (101, f"home menu about {'more words of furniture ' * 5}", "a", 1)]
    rows += [(200 + i, "one popular text that was copied whole many times over and over", "a", 1) for i in range(60)]
    rows += [(None, None, None, None), (300, "", "a", 1)]
    found = {r.doc.doc_id: r for r in judge(spark.createDataFrame(rows, "doc_id long, text string, source string, n_words int")).collect()}
    assert found[0].clean_text == own.format(0) and found[0].kept
    assert found[100].clean_text == rows[40][1] and found[200].kept
    assert not found[None].kept and not found[300].kept
