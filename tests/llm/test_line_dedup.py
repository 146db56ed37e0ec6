"""Line dedup against a brute-force comparison of all lines."""

from __future__ import annotations

import random

from marquee.llm.line_dedup import dedup_lines


def near(a, b):
    if a == b:
        return True
    if min(len(a), len(b)) < 7 or max(len(a), len(b)) < 8 or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return len(a) >= 8 and sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return len(short) >= 8 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(docs):
    seen, out = [], {}
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        left = []
        for line in text.split("\n"):
            ws = line.lower().split()
            if not ws:
                left.append(line)
                continue
            if not any(near(ws, s) for s in seen):
                left.append(line)
            seen.append(ws)
        out[doc_id] = "\n".join(left)
    return out


def made_up_documents():
    """Random words, with copies edited by up to two words."""
    rng = random.Random(11)
    base = [[rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(rng.randint(1, 30))] for _ in range(40)]
    docs = []
    for i in range(120):
        text = []
        for _ in range(rng.randint(0, 6)):
            ws = list(rng.choice(base))
            for _ in range(rng.choice((0, 0, 1, 1, 2))):
                k = rng.randrange(len(ws) + 1)
                kind = rng.randrange(3)
                if kind == 0:
                    ws.insert(k, "new")
                elif ws and k < len(ws):
                    ws[k : k + 1] = ["other"] if kind == 1 else []
            text.append(" ".join(ws))
        docs.append((i, "\n".join(text)))
    return docs


def test_matches_brute_force(spark):
    docs = made_up_documents()
    found = {r.doc.doc_id: r.clean_text for r in dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == expected(docs)


def test_odd_rows(spark):
    rows = [
        (None, "a line here\nlong  LINE of many words that is the very first", 1, "x"),
        (1, None, None, None),
        (2, "", 2, "y"),
        (3, "A line  here\n\nlong line of many words that was the very first\nown", 3, "z"),
        (3, "A line  here\n\nlong line of many words that was the very first\nown", 3, "z"),
        (4, " \n", 3, "z"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int, line string")
    found = sorted((r.doc.doc_id or 0, r.clean_text, r.n_lines, r.n_removed) for r in dedup_lines(docs).collect() if r.clean_text is not None)
    assert found == [(0, rows[0][1], 2, 0), (2, "", 0, 0), (3, "\nown", 3, 2), (3, "\nown", 3, 2), (4, " \n", 0, 0)]
    assert dedup_lines(docs.limit(0)).count() == 0
