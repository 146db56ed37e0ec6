"""Near vectors against all pairs: no false link, and the recall asked for."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from marquee.llm import embeddings
from marquee.llm.embeddings import _linked_in_chunks, embedding_groups, hamming_tables, near_vectors


def all_pairs(ids, vectors, cosine=0.9):
    unit = np.array(vectors, float) / np.linalg.norm(np.array(vectors, float), axis=1, keepdims=True)
    near = unit @ unit.T >= cosine
    np.fill_diagonal(near, False)
    label = np.array(ids)
    while True:
        step = np.minimum(label, np.where(near, label[None, :], label.max()).min(axis=1))
        if (step == label).all():
            return dict(zip(ids, near.sum(axis=1).tolist())), dict(zip(ids, label.tolist()))
        label = step


def test_recall_at_the_limit(spark):
    """Pairs exactly on the far side of the limit, a large bucket of copies, and noise."""
    rng = np.random.default_rng(1)
    base = rng.normal(size=(500, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    side = rng.normal(size=base.shape)
    side -= (side * base).sum(axis=1, keepdims=True) * base
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    other = 0.905 * base + math.sqrt(1 - 0.905**2) * side
    crowd = base[0] + 0.02 * rng.normal(size=(700, 64))
    vectors = np.concatenate([base, other, crowd, crowd[:5]]).tolist()
    links, groups = all_pairs(list(range(len(vectors))), vectors)
    found = near_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()
    assert all(r.n_links <= links[r.vec_id] for r in found)
    pairs = [r for r in found if 1 <= r.vec_id < 1000 and links[r.vec_id]]
    assert sum(r.n_links for r in pairs) >= 0.9 * sum(links[r.vec_id] for r in pairs)
    assert sum(r.n_links for r in found) >= 0.97 * sum(links.values())
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_table(spark, mid_dir):
    rows = spark.read.parquet(f"{mid_dir}/embeddings.parquet").collect()
    links, groups = all_pairs([r.vec_id for r in rows], [r.embedding for r in rows])
    found = embedding_groups(spark, mid_dir).collect()
    assert {r.vec_id: r.n_links for r in found} == links
    assert {r.vec_id: r.component_id for r in found} == groups


def test_odd_rows(spark):
    a, nan = [1.0, 2.0, 0.5], float("nan")
    rows = [(4, a), (3, a), (3, a), (None, a), (5, None), (6, []), (7, [0.0] * 3), (8, [1.0, None, 2.0]), (9, [1.0, nan, 2.0]), (1, [2.0, 4.0, 1.01]), (2, [1.0])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as code", "2 as rep")
    found = sorted(((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in near_vectors(docs).collect()), key=str)
    expected = [(0, 4, None, False), (1, 4, 1, True), (2, 0, 2, True), (3, 4, 1, False), (3, 4, 1, False), (4, 4, 1, False)]
    assert found == expected + [(i, 0, i, True) for i in range(5, 10)]
    assert near_vectors(docs.limit(0)).count() == 0


def test_recall_does_not_fall_with_size():
    """Codes that differ in as many bits as vectors at the limit do on average meet as
    often among a billion vectors as the recall asks for."""
    rng = np.random.default_rng(3)
    for bits, n in ((64, 10**5), (64, 10**8), (64, 10**9), (32, 10**7), (32, 10**9)):
        masks = hamming_tables(n, bits, 0.9, 0.97)
        differ = round(bits * math.acos(0.9) / math.pi)
        apart = [sum(1 << int(b) for b in rng.choice(bits, differ, replace=False)) for _ in range(2000)]
        assert sum(any(not a & m for m in masks) for a in apart) >= 0.95 * len(apart)


def test_vectors_of_several_lengths(spark):
    rows = [(i, [1.0, 2.0, 0.5 + i / 100]) for i in range(4)] + [(5, [3.0, 1.0]), (6, [3.0, 1.0]), (7, [6.0, 2.0])]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (3, 0) for i in range(4)} | {i: (2, 5) for i in (5, 6, 7)}


def test_buckets_compared_in_one_call_stay_apart():
    """Equal vectors in three buckets: within one chunk, then between two."""
    rows = pa.table({"rep": [3, 1, 4, 2, 5, 6], "code": [5, 0, 1, 4, 4, 2], "side": [0, 0, 1, 1, 1, 1], "copies": [1] * 6, "vector": [[1.0, 2.0]] * 6})
    compare = _linked_in_chunks(2, 0.9, [3])

    def linked(rows, low, high):
        return {(r["rep"], r["links"]): r["other"] for r in compare(tuple(map(pa.scalar, (0, 0, low, high))), rows).to_pylist()}

    whole = linked(rows.set_column(2, "side", pa.array([0] * 6)), 0, 0)
    assert whole.keys() == {(1, 2), (2, 2), (5, 2), (3, 1), (4, 1)}
    assert len({whole[1, 2], whole[2, 2], whole[5, 2]}) == 1 and whole[3, 1] == whole[4, 1] in (3, 4)
    assert linked(rows, 0, 1).keys() == {(1, 2), (2, 1), (5, 1), (3, 1), (4, 1)}


def test_single_precision_is_shuffled_as_it_is(spark, monkeypatch):
    """Half the bytes, and the same links as for the widened vectors."""
    stored = {}

    def kept(df, name, real=embeddings.keep):
        stored[name] = dict(df.dtypes)
        return real(df, name)

    monkeypatch.setattr(embeddings, "keep", kept)
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([base, base + 0.1 * rng.normal(size=base.shape)]))]
    rows += [(200, rows[0][1]), (201, None), (202, [0.0, -0.0]), (203, [1.0, None]), (204, [1.0, float("nan")]), (None, rows[1][1])]
    single = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = sorted(map(str, near_vectors(single).collect()))
    assert stored["distinct_vectors"]["vector"] == stored["coded_vectors"]["vector"] == "array<float>"
    double = single.withColumn("embedding", single.embedding.cast("array<double>"))
    assert sorted(map(str, near_vectors(double).collect())) == found
    assert stored["coded_vectors"]["vector"] == "array<double>"
