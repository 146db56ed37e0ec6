"""A quality classifier: logistic regression over hashed word n-grams.

A text is described by its runs of one to three words, each seen twice: by the
words themselves, and by their build, which is the kinds of characters in a word and whether
it repeats the word before. Every n-gram is hashed to a place in a table of weights. The
value of a place is its share of the text's n-grams of that kind, so a text is a sparse
vector whose size does not depend on its length, and its score comes from the dot
product with the weights.

The weights are learned in one pass over labelled texts by follow-the-regularised-leader
updates: each place has a learning rate of its own that falls as it is met, and stays at
zero until the evidence for it outweighs the penalty. The pass runs in one task over a
bounded sample, and its result has a fixed size. Scoring runs wherever the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.slabs import slabs, text_bytes
from marquee.llm.words import documents
from marquee.sources.tables import read_table

SAMPLE = 10_000
PLACES = 1 << 20
LONGEST = 3
TEXT_BYTES = 1 << 21
#: Places of the features that every text has: one if it has words, the other if not.
WORDS, NO_WORDS = 0, 1

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_ASCII = np.arange(0x80)
_LETTER = (_ASCII | 0x20 >= ord("a")) & (_ASCII | 0x20 <= ord("z"))
_DIGIT = (_ASCII >= ord("0")) & (_ASCII <= ord("9"))
#: A bit for small letters, capitals, digits and characters beyond ASCII, and for every other sign.
_KIND = np.full(256, 1 << 3, np.uint64)
_KIND[:0x80] = 1 << np.where(_LETTER, 1 - (_ASCII >> 5 & 1), np.where(_DIGIT, 2, 4 + _ASCII % 59)).astype(np.uint64)


def mixed(numbers: np.ndarray) -> np.ndarray:
    """64-bit numbers spread evenly."""
    numbers = (numbers ^ (numbers >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> np.uint64(31))


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash and the build of each word of the texts, and the text it is in."""
    inside = ~_BLANK[data]
    before = np.concatenate(([False], inside[:-1]))
    before[offsets[offsets < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
    if not len(starts):
        return starts.astype(np.uint64), starts.astype(np.uint64), texts
    words = np.concatenate(([0], starts))
    place = (np.arange(len(data)) - np.repeat(words, np.diff(words, append=len(data)))).astype(np.uint64)
    hashes = np.where(inside, mixed((place << np.uint64(8)) + data + np.uint64(1)), np.uint64(0))
    kinds = np.where(inside, _KIND[data], np.uint64(0))
    return np.add.reduceat(hashes, starts), np.bitwise_or.reduceat(kinds, starts), texts


def ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of all n-grams, one kind after the other, and the text each is in."""
    words, builds, text = hashed_words(*text_bytes(texts))
    again = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    builds[1:] |= again.astype(np.uint64) << np.uint64(63)
    for view, seen in enumerate((words, builds)):
        runs = np.full(len(seen), view, np.uint64)
        for n in range(min(LONGEST, len(seen))):
            runs = mixed(runs[: len(seen) - n] * np.uint64(3) + seen[n:] + np.uint64(n))
            whole = text[: len(runs)] == text[n:]
            yield (runs[whole] % np.uint64(PLACES)).astype(np.int64), text[: len(runs)][whole]
    yield np.where(np.bincount(text, minlength=len(texts)) > 0, WORDS, NO_WORDS), np.arange(len(texts))


def probability(total: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


class Leader:
    """Weights that follow the regularised leader."""

    def __init__(self, rate: float = 3.0, penalty: float = 0.02):
        self.rate, self.penalty = rate, penalty
        self.pull, self.met = np.zeros(PLACES), np.zeros(PLACES)

    def weights(self, places: np.ndarray | slice = slice(None)) -> np.ndarray:
        pull = self.pull[places]
        past = np.sign(pull) * np.maximum(np.abs(pull) - self.penalty, 0)
        return -past * self.rate / (1 + np.sqrt(self.met[places]))

    def learn(self, places: np.ndarray, values: np.ndarray, label: float) -> None:
        """Take in one text; each place may be named once."""
        weights, met = self.weights(places), self.met[places]
        slope = (probability(weights @ values) - label) * values
        self.pull[places] += slope - (np.sqrt(met + slope**2) - np.sqrt(met)) / self.rate * weights
        self.met[places] += slope**2


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    leader = Leader()
    for slab in slabs(batches, size=TEXT_BYTES):
        kinds = [(places, np.searchsorted(text, np.arange(slab.num_rows + 1))) for places, text in ngrams(slab.column("text"))]
        for i, label in enumerate(slab.column("label").to_pylist()):
            found = [places[ends[i] : ends[i + 1]] for places, ends in kinds]
            places, of = np.unique(np.concatenate(found), return_inverse=True)
            leader.learn(places, np.bincount(of, np.repeat([1 / max(len(f), 1) for f in found], list(map(len, found)))), label)
    yield pa.record_batch([pa.array([leader.weights().astype("<f4").tobytes()])], ["weights"])


def train(labelled: DataFrame) -> np.ndarray:
    """Weights learned from ``text`` and ``label`` (0 or 1) in ``order``.

    One task learns from all rows, so their number must be bounded. Null texts count as
    empty. Without rows all weights are zero."""
    rows = labelled.select("order", F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("double").alias("label"))
    found = rows.repartition(1).sortWithinPartitions("order", "text", "label").select("text", "label").mapInArrow(_learn, "weights binary").collect()
    return np.frombuffer(found[0].weights, "<f4") if found else np.zeros(PLACES, "<f4")


def score(spark: SparkSession, text: Column, weights: np.ndarray) -> Column:
    """How likely a text has label 1, from 0 to 1. Null and empty texts get the share that
    was learned from such texts, 0.5 if there were none."""
    shared = spark.sparkContext.broadcast(weights.astype(np.float64))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for slab in slabs(iter([pa.record_batch([texts], ["text"])]), size=TEXT_BYTES):
            total = np.zeros(slab.num_rows)
            for places, of in ngrams(slab.column("text")):
                total += np.bincount(of, shared.value[places], slab.num_rows) / np.maximum(np.bincount(of, minlength=slab.num_rows), 1)
            found.append(probability(total))
        return pa.array(np.concatenate(found))

    return scored(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned: one in four, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def classify(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, least: float = 0.7) -> DataFrame:
    """Scores of all documents by the ``quality`` that ``labels`` gives to some.

    At most ``sample`` labelled documents are learned from, chosen by a hash of their id,
    none of them held out. Columns: ``doc_id``, ``held_out``, ``score`` and ``predicted``,
    which is 1 from a score of ``least`` on. Only texts decide a score. Rows without a
    label or an id teach nothing; repeated documents are scored alike.
    """
    order = F.xxhash64("doc_id").alias("order")
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.select("doc_id", F.col("quality").alias("label"), order).orderBy("order", "doc_id", "label").limit(sample)
    weights = train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(docs.sparkSession, F.col("text"), weights).alias("score"))
    return scored.select("*", (F.col("score") >= least).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learned from ``labels``."""
    return classify(documents(spark, tables_dir), read_table(spark, f"{tables_dir.rstrip('/')}/labels.parquet"))
