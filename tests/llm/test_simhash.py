"""SimHash groups against all pairs of fingerprints."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from marquee.llm.simhash import keep_one_of_each, near_duplicates, near_pairs


def fingerprint(text, shingle=4):
    """Bit by bit, as defined."""
    ws = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not ws:
        return 0
    shingles = [" ".join(ws[i : i + shingle]) for i in range(max(1, len(ws) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, distance):
    label = {i: i for i in prints}
    moved = True
    while moved:
        moved = False
        for i in prints:
            for j in prints:
                if bin(prints[i] ^ prints[j]).count("1") <= distance and label[j] < label[i]:
                    label[i], moved = label[j], True
    return label


def test_matches_all_pairs(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("AbcdÉfgh") * rng.randint(1, 4) for _ in range(rng.randint(0, 60))) for _ in range(60)]
    for _ in range(60):
        ws = rng.choice(texts[:60]).split()
        if ws:
            ws[rng.randrange(len(ws))] = "changed"
        texts.append("\n".join(ws))
    texts += [None, "", " \t", "one", "ONE", "a b c", "a b c d e"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for distance in (4, 9):
        found = {r.doc_id: (r.print % 2**64, r.component_id) for r in near_duplicates(docs, 4, distance).collect()}
        prints = {i: fingerprint(t) for i, t in enumerate(texts)}
        assert {i: p for i, (p, _) in found.items()} == prints
        assert {i: c for i, (_, c) in found.items()} == groups(prints, distance)


def test_pairs_for_several_parts(spark):
    rng = random.Random(8)
    base = [rng.getrandbits(64) for _ in range(30)]
    codes = sorted({b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 6))) for b in base for _ in range(5)})
    signed = [c - 2**64 if c >> 63 else c for c in codes]
    prints = spark.createDataFrame([(c,) for c in signed], "print long")
    expected = {(a, b) for a in signed for b in signed if a < b and bin((a ^ b) % 2**64).count("1") <= 5}
    for parts in (2, 3, 6):
        assert {(r.a, r.b) for r in near_pairs(prints, 5, parts).collect()} == expected


def test_keys_are_not_broadcast(spark, tmp_folder):
    spark.range(1000).select(F.xxhash64("id").alias("print")).write.parquet(f"{tmp_folder}/prints")
    pairs = near_pairs(spark.read.parquet(f"{tmp_folder}/prints"), 4)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_of_each_stays(spark):
    copy = "some words that are copied whole from one page to another"
    rows = [(None, copy, "a"), (4, copy, "b"), (2, copy, "c"), (2, copy, "c"), (3, "quite another text stands here alone", None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    left = keep_one_of_each(docs)
    assert left.columns == docs.columns
    assert sorted(left.collect(), key=str) == sorted([rows[2], rows[3], rows[4], rows[5]], key=str)
    assert keep_one_of_each(docs.limit(0)).count() == 0
