"""SimHash near-dedup by the generalised pigeonhole principle.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles. Documents whose fingerprints differ in at most
``distance`` bits are linked, and linked documents form groups.

To find the links, the bits are dealt into parts, correlated bits together, and
each part gets its own threshold. If the thresholds add up to ``distance - parts
+ 1``, fingerprints within the distance agree within the threshold in one part at
least. Which thresholds cost least depends on the corpus, so they are chosen by
dynamic programming on the number of candidates and of keys each would give,
estimated from counts over all fingerprints. Fingerprints then meet on part
values with up to half the threshold of bits flipped on either side, and the whole
distance is verified in the join.

Equal fingerprints are merged before the search, so a text copied a million
times is one fingerprint.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.joins import sized
from marquee.llm.words import documents
from marquee.operators.components import connected_components
from marquee.sources.tables import keep

BITS = 64
SEED = 42
BLOCK = 8
STRETCH = 1 << 16


def shingle_hashes(text: bytes, shingle: int):
    """Hashes of a text's shingles, in arrays of bounded length. A text with
    fewer words has one shingle, the whole sequence; a blank one has none."""
    found = text.lower().split()
    if not found:
        return
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(found))
    starts, ends = starts[: len(found) - width + 1], ends[width - 1 :]
    for at in range(0, len(starts), STRETCH):
        cuts = map(slice, starts[at : at + STRETCH].tolist(), ends[at : at + STRETCH].tolist())
        yield np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(SEED)), np.uint64)


def fingerprint_of(text: bytes | None, shingle: int) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 without words."""
    ones, total = np.zeros(BITS, np.int64), 0
    for hashes in shingle_hashes(text or b"", shingle):
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * ones > total).view(np.int64)[0])


def fingerprint(text: Column, shingle: int) -> Column:
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py(), shingle) for t in texts], pa.int64())

    return of(text.cast("binary"))


def _bit_groups(prints: DataFrame, parts: int) -> list[list[int]]:
    """Bits dealt into equal parts, correlated bits in the same one."""

    def together(batches):
        counts = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            codes = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for at in range(0, len(codes), STRETCH):
                bits = np.unpackbits(codes[at : at + STRETCH].astype("<i8").view(np.uint8), bitorder="little").reshape(-1, BITS).astype(np.float32)
                counts += (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(counts.ravel())], ["cell", "n"])

    sums = prints.select("print").mapInArrow(together, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    counts = np.zeros(BITS * BITS)
    for row in sums.collect():
        counts[row.cell] = row.n
    counts = counts.reshape(BITS, BITS)
    n = max(prints.count(), 1)
    share = np.diag(counts) / n
    spread = np.sqrt(share * (1 - share)) + 1e-9
    linked = np.abs(counts / n - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for part in range(parts):
        size = BITS // parts + (part < BITS % parts)
        group = [max(sorted(free), key=lambda b: linked[b, sorted(free)].sum())]
        free.discard(group[0])
        while len(group) < size:
            group.append(max(sorted(free), key=lambda b: linked[b, group].sum()))
            free.discard(group[-1])
        groups.append(group)
    return groups


def _pick(value: Column, bits: list[int]) -> Column:
    """The chosen bits of a number, as a small number."""
    picked = [F.shiftright(value, b).bitwiseAND(F.lit(1)) * (1 << k) for k, b in enumerate(bits)]
    total = picked[0]
    for x in picked[1:]:
        total = total + x
    return total.cast("int")


def _distance_shares(prints: DataFrame, groups: list[list[int]]) -> list[np.ndarray]:
    """For each part, the share of pairs at each distance, from counts of the
    values of its blocks of eight bits over all fingerprints."""
    blocks = [(g, group[at : at + BLOCK]) for g, group in enumerate(groups) for at in range(0, len(group), BLOCK)]
    values = F.array(*[F.struct(F.lit(k).alias("block"), _pick(F.col("print"), bits).alias("value")) for k, (_, bits) in enumerate(blocks)])
    counts = np.zeros((len(blocks), 1 << BLOCK))
    for row in prints.select(F.inline(values)).groupBy("block", "value").count().collect():
        counts[row.block, row.value] = row["count"]
    apart = np.bitwise_count(np.arange(1 << BLOCK)[:, None] ^ np.arange(1 << BLOCK)[None, :])
    shares = [np.ones(1) for _ in groups]
    for (g, _), count in zip(blocks, counts):
        p = count / max(count.sum(), 1)
        shares[g] = np.convolve(shares[g], np.bincount(apart.ravel(), np.outer(p, p).ravel(), BLOCK + 1))
    return shares


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _masks(bits: list[int], flips: int) -> list[int]:
    """All ways to flip up to ``flips`` of the given bits, as signed numbers."""
    return [_signed(sum(1 << b for b in chosen)) for k in range(flips + 1) for chosen in combinations(bits, k)]


def allocate(n: int, groups: list[list[int]], shares: list[np.ndarray], distance: int) -> list[int]:
    """Thresholds of the parts (-1: part not searched) that cost least in
    candidate pairs and keys and add up to ``distance - parts + 1``."""

    def cost(g: int, t: int) -> float:
        if t < 0:
            return 0.0
        keys = len(_masks(groups[g], t // 2)) + len(_masks(groups[g], t - t // 2))
        return n * n / 2 * shares[g][: t + 1].sum() + n * keys

    best = {0: (0.0, [])}
    for g in range(len(groups)):
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (spent, chosen) in best.items():
            for t in range(-1, distance + 1):
                option = (spent + cost(g, t), [*chosen, t])
                if total + t not in step or option < step[total + t]:
                    step[total + t] = option
        best = step
    return best[distance - len(groups) + 1][1]


def near_pairs(prints: DataFrame, distance: int, parts: int = 2) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints (column ``print``) that differ in
    at most ``distance`` bits. A pair may come from more than one part."""
    groups = _bit_groups(prints, parts)
    thresholds = allocate(prints.count(), groups, _distance_shares(prints, groups), distance)
    found = None
    for group, threshold in zip(groups, thresholds):
        if threshold < 0:
            continue
        part = F.lit(_signed(sum(1 << b for b in group))).cast("long")

        def keyed(name: str, flips: int) -> DataFrame:
            value = F.col("print").bitwiseAND(part)
            near = F.transform(F.array(*map(F.lit, _masks(group, flips))), lambda m: value.bitwiseXOR(m.cast("long")))
            return prints.select(F.col("print").alias(name), F.explode(near).alias("key"))

        # Spark takes the keys for as small as the fingerprints they come from. They are many
        # times more, so they are shuffled, never collected on the driver for a broadcast.
        left = keyed("a", threshold // 2).hint("merge")
        right = keyed("b", threshold - threshold // 2).withColumnRenamed("key", "other").hint("merge")
        apart = F.col("a").bitwiseXOR(F.col("b"))
        # Of the keys a pair shares, count those that flip only bits in which the two differ.
        flipped = F.col("key").bitwiseXOR(F.col("a")).bitwiseAND(part)
        met = left.join(
            right,
            (F.col("key") == F.col("other"))
            & (F.col("a") < F.col("b"))
            & (F.bit_count(apart) <= distance)
            & (flipped.bitwiseAND(F.bitwise_not(apart)) == 0),
        ).select("a", "b")
        found = met if found is None else found.union(met)
    return found


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint and group of every document.

    Columns: ``doc_id``, ``copy`` (a hash of the text), ``print`` and
    ``component_id``, the smallest id in the group. Texts without words (null,
    empty, blank) have fingerprint 0 and are linked like any other. A null id takes
    part, but names a group only if the group has no other id.
    """
    rows = keep(
        docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("copy"), fingerprint(F.col(text), shingle).alias("print")),
        "fingerprints",
    )
    distinct = keep(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    linked = connected_components(near_pairs(distinct, distance))
    grouped = distinct.join(linked, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    names = keep(grouped.groupBy("component").agg(F.min("first").alias("component_id")), "group_names")
    labels = keep(grouped.join(names, "component").select("print", "component_id"), "labels")
    return rows.join(labels, "print").select("doc_id", "copy", "print", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group, the one with the
    smallest id. Rows alike in id and text are one document."""
    groups = near_duplicates(docs, shingle, distance, doc_id, text)
    gone = groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("gone_id"), F.col("copy").alias("gone_copy"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(doc_id).alias("row_id"), F.xxhash64(text).alias("row_copy"))
    gone = sized(gone.distinct(), "near_copies")
    return rows.join(gone, F.col("row_id").eqNullSafe(F.col("gone_id")) & (F.col("row_copy") == F.col("gone_copy")), "left_anti").select("doc.*")


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (hex) and near-duplicate group of every document."""
    found = near_duplicates(documents(spark, tables_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
