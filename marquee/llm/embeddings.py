"""Embedding near-dedup by iterative quantisation.

Vectors become binary codes: the data is rotated so that the signs of its
coordinates keep as much of it as they can (iterative quantisation), and each
coordinate gives one bit. The rotation is learnt on a bounded sample; every vector is
coded. Codes are looked up in several Hamming tables, each keyed by some of the
bits, and vectors that meet in a table are compared by the cosine of the original
vectors, in double precision.

With more vectors, keys get longer, so that buckets stay small, and tables more
numerous, so that two vectors at the limit still meet with the recall asked for. Keys
stop growing where that would take more than 200 tables; buckets grow from there on. A
large bucket (a thousand copies of one vector) is cut into chunks, and each pair
of chunks is compared apart from the others: rows grow with chunks per bucket, memory
does not grow. Small buckets share a piece of work. What leaves a piece of work is a count
per vector and enough links to connect what is connected, never all pairs. A pair that
meets in several tables is counted in the first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.joins import sized
from marquee.operators.components import connected_components
from marquee.sources.tables import keep

SAMPLE = 20_000
CHUNK = 512
MOST_BITS = 64
MOST_TABLES = 200


def learn_rotation(sample: np.ndarray, rounds: int = 50, seed: int = 0) -> np.ndarray:
    """Projection to at most 64 coordinates whose signs are balanced codes: principal
    directions, turned so that the coordinates come closest to their signs."""
    directions = np.linalg.eigh(sample.T @ sample)[1][:, ::-1][:, :MOST_BITS]
    projected = sample @ directions
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(directions.shape[1],) * 2))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ turn >= 0, 1.0, -1.0).T @ projected)
        turn = (left @ right).T
    return directions @ turn


def hamming_tables(n: int, bits: int, cosine: float, recall: float, seed: int = 0) -> list[int]:
    """Masks of the bits that key each table, for ``n`` vectors. Two vectors at the
    limit differ in a bit with probability angle / pi."""
    differ = bits * math.acos(cosine) / math.pi

    def needed(width: int) -> int:
        meet = math.prod(max(bits - differ - k, 0.5) / (bits - k) for k in range(width))
        return max(2, math.ceil(math.log(1 - recall) / math.log(1 - meet)))

    width = min(bits, max(4, round(math.log2(max(n, 2))) - 4))
    while width > 1 and needed(width) > MOST_TABLES:
        width -= 1
    count = needed(width)
    rng = np.random.default_rng(seed)
    order = [b for _ in range(math.ceil(count * width / bits) + 1) for b in rng.permutation(bits).tolist()]
    return [sum(1 << b for b in {*order[t * width : (t + 1) * width]}) for t in range(count)]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _coded(vectors: DataFrame, size: int, rotation: np.ndarray) -> DataFrame:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                signs = _unit(_matrix(batch.column("vector"), size)) @ rotation >= 0
                padded = np.zeros((len(signs), MOST_BITS), np.uint8)
                padded[:, : signs.shape[1]] = signs
                codes = np.packbits(padded, axis=1, bitorder="little").view("<i8").ravel()
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes)], [*batch.schema.names, "code"])

    return vectors.mapInArrow(code, f"rep long, copies long, vector {dict(vectors.dtypes)['vector']}, code long")


def _linked_in_chunks(size: int, cosine: float, masks: list[int]):
    """The comparison of one piece of work: in each of its buckets, the rows of two chunks
    (or of one chunk with itself)."""
    keys = np.array(masks, np.uint64)

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        table = int(key[0].as_py())
        side = rows.column("side").to_numpy()
        bits = rows.column("code").to_numpy().view(np.uint64) & keys[table]
        order = np.lexsort((side, bits))
        rows, side, bits = rows.take(order), side[order], bits[order]
        reps, copies = rows.column("rep").to_numpy(), rows.column("copies").to_numpy()
        codes = rows.column("code").to_numpy().view(np.uint64)
        unit = _unit(_matrix(rows.column("vector"), size))
        starts = np.append(0, np.flatnonzero(bits[1:] != bits[:-1]) + 1)
        ends = np.append(starts[1:], len(bits))
        cuts = starts + np.add.reduceat(side == 0, starts, dtype=np.int64)
        seconds = starts if key[2].as_py() == key[3].as_py() else cuts
        near = []
        for start, cut, second, end in zip(*(x.tolist() for x in (starts, cuts, seconds, ends)), strict=True):
            i, j = np.nonzero(unit[start:cut] @ unit[second:end].T >= cosine)
            near.append((i + start, j + second))
        i, j = (np.concatenate(x) for x in zip(*near, strict=True))
        i, j = i[i < j], j[i < j]
        apart = codes[i] ^ codes[j]
        new = np.ones(len(i), bool)
        for mask in keys[:table]:
            new &= apart & mask != 0
        i, j = i[new], j[new]
        links = np.bincount(i, copies[j], len(reps)) + np.bincount(j, copies[i], len(reps))
        label = np.arange(len(reps))
        while True:
            low = np.minimum(label[i], label[j])
            step = label.copy()
            np.minimum.at(step, i, low)
            np.minimum.at(step, j, low)
            step = step[step]
            if (step == label).all():
                break
            label = step
        met = links > 0
        return pa.table({"rep": reps[met], "links": links[met].astype(np.int64), "other": reps[label[met]]})

    return compare


def _links(named: DataFrame, size: int, n: int, cosine: float, recall: float) -> DataFrame:
    """Links among the ``n`` distinct vectors of one length."""
    sample = named.select("rep", "vector").orderBy(F.xxhash64("rep")).limit(SAMPLE).collect()
    rotation = learn_rotation(_unit(np.array([r.vector for r in sample], np.float64)))
    masks = hamming_tables(n, rotation.shape[1], cosine, recall)
    coded = keep(_coded(named.select("rep", "copies", "vector"), size, rotation), "coded_vectors")

    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = F.array(*[F.struct(F.lit(t).alias("table"), F.col("code").bitwiseAND(F.lit(m).cast("long")).alias("bits")) for t, m in enumerate(signed)])
    buckets = coded.select(F.inline(keyed)).groupBy("table", "bits").count().where("count > 1")
    chunks = sized(buckets.select("table", "bits", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks")), "buckets")
    placed = coded.select("rep", "copies", "vector", "code", F.inline(keyed)).join(chunks, ["table", "bits"])
    own = F.pmod(F.xxhash64("rep"), F.col("chunks")).cast("int")
    others = F.transform(
        F.sequence(F.lit(0), F.col("chunks") - 1),
        lambda c: F.struct(F.least(c, own).alias("low"), F.greatest(c, own).alias("high"), F.when(own > c, 1).otherwise(0).alias("side")),
    )
    # Most buckets are small: those of a part are compared in one call.
    part = F.pmod(F.xxhash64("bits"), F.lit(math.ceil(n / CHUNK))).alias("part")
    work = placed.select("rep", "copies", "vector", "code", "table", part, F.inline(others)).groupBy("table", "part", "low", "high")
    return keep(work.applyInArrow(_linked_in_chunks(size, cosine, masks), "rep long, links long, other long"), "linked_vectors")


def near_vectors(
    vectors: DataFrame, cosine: float = 0.9, recall: float = 0.97, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """Links and group of every vector.

    Columns: ``vec_id``, ``n_links`` (other rows with a cosine of at least ``cosine``),
    ``component_id`` (smallest id reachable over links, itself included) and ``kept``.
    Vectors that are null, empty or zero, or hold null or non-finite components, link
    with nothing. Vectors of each length are compared among themselves. Rows without an
    id are counted as neighbours and have no group.
    """
    e = F.col(embedding)
    if vectors.select(e).dtypes[0][1] != "array<float>":  # single precision is widened where it is compared
        e = e.cast("array<double>")
    valid = F.forall(e, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(e, lambda x: x != 0)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.when(valid, e).alias("vector"))
    key = F.when(F.col("vector").isNotNull(), F.struct(F.xxhash64("vector").alias("h"), F.hash("vector").alias("g")))
    rows = rows.withColumn("key", key)
    distinct = keep(
        rows.where("key IS NOT NULL").groupBy("key").agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector")),
        "distinct_vectors",
    )
    named = distinct.where("rep IS NOT NULL")
    sizes = named.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy("size").collect()
    if not sizes:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    found = reduce(DataFrame.union, [_links(named.where(F.size("vector") == r["size"]), r["size"], r["n"], cosine, recall) for r in sizes])
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    labels = (
        distinct.select("key", "rep", "copies")
        .join(links, "rep", "left")
        .join(groups, F.col("rep") == F.col("node"), "left")
        .select(F.col("key").alias("of"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("group"))
    )
    component = F.coalesce("group", "vec_id")
    return rows.join(keep(labels, "vector_labels"), F.col("key") == F.col("of"), "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and near-duplicate group of every row of ``embeddings``."""
    return near_vectors(spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet"))
