"""The quality classifier: accuracy on held-out labels, n-grams and updates against plain versions."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from marquee.llm.classifier import Leader, classify, hashed_words, ngrams, quality_scores
from marquee.llm.slabs import text_bytes
from tests.conftest import data_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_held_out_labels(spark):
    folder = os.path.join(data_root(), "sf0.1")
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    found = quality_scores(spark, folder).collect()
    assert len(found) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and r.predicted == (r.score >= 0.7) for r in found)
    held = [r for r in found if r.held_out and r.doc_id in quality]
    for label in (0, 1):
        right = [r.predicted == label for r in held if quality[r.doc_id] == label]
        assert len(right) > 100 and sum(right) > 0.95 * len(right)


def test_words():
    """Two words have the same hash just when they are equal."""
    draw = random.Random(2)
    texts = ["".join(draw.choices(["a", "b", "B", "é", " ", "\n", "\x0b", "\xa0", "!"], k=draw.randint(0, 9))) for _ in range(3000)]
    hashes, builds, of = hashed_words(*text_bytes(pa.array(texts)))
    words = [(w, i) for i, t in enumerate(texts) for w in WORD.findall(t)]
    assert of.tolist() == [i for _, i in words]
    assert len(set(zip(hashes.tolist(), (w for w, _ in words)))) == len(set(hashes.tolist())) == len({w for w, _ in words})
    kinds = [(bool(re.search("[ab]", w)), "B" in w, "!" in w, bool(re.search("[é\xa0]", w))) for w, _ in words]
    assert len(set(zip(builds.tolist(), kinds))) == len(set(builds.tolist())) == len(set(kinds))


def test_ngrams_stay_in_their_text():
    texts = ["a b a b c", "", "c", "a b", "x x x"]
    together = Counter((p, t) for places, of in ngrams(pa.array(texts)) for p, t in zip(places.tolist(), of.tolist()))
    alone = Counter((p, i) for i, text in enumerate(texts) for places, _ in ngrams(pa.array([text])) for p in places.tolist())
    assert together == alone and together.total() == 2 * (12 + 1 + 3 + 6) + len(texts)


def test_updates():
    """Against the formulas written out place by place."""
    draw = np.random.default_rng(3)
    leader, z, n = Leader(rate=0.5, penalty=0.1), Counter(), Counter()
    weight = lambda i: 0.0 if abs(z[i]) <= 0.1 else -(z[i] - 0.1 * np.sign(z[i])) / ((1 + n[i] ** 0.5) / 0.5)
    for _ in range(200):
        places, label = draw.choice(20, 5, replace=False), int(draw.integers(2))
        values = draw.random(5)
        w = [weight(i) for i in places]
        p = 1 / (1 + np.exp(-sum(a * b for a, b in zip(w, values))))
        leader.learn(places, values, label)
        for i, a, x in zip(places, w, values):
            g = (p - label) * x
            z[i] += g - ((n[i] + g * g) ** 0.5 - n[i] ** 0.5) / 0.5 * a
            n[i] += g * g
    assert np.allclose(leader.weights(np.arange(20)), [weight(i) for i in range(20)])


def test_odd_rows(spark):
    good, bad = "a plain line of words here", "LOUD!! LOUD!! WORDS!! HERE!!"
    rows = [(i, (good, bad)[i % 2], "x") for i in range(400)] + [(1000, None, "x"), (1001, "", "x"), (1001, "", "x"), (None, good, "x"), (1002, "w " * 200_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(400)] + [(None, 1, 0), (1002, None, 0)], "doc_id long, quality int, text int")
    found = classify(docs, labels).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert all(r.predicted == 1 - r.doc_id % 2 for r in found if r.doc_id is not None and r.doc_id < 400)
    assert {r.score for r in found if r.doc_id in (1000, 1001)} == {0.5}
    assert {r.score for r in classify(docs, labels.limit(0)).collect()} == {0.5}
    assert classify(docs.limit(0), labels).count() == 0
