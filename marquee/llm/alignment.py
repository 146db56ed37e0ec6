"""How the tokens of two tokenizers correspond, text by text and over a corpus.

A byte-level BPE tokenizer (A) and a SentencePiece model (B) cut the same bytes in
different places. Where tokens of both end together, the text is cut into groups; tokens
of one group are linked. For each pair of linked ids the corpus tells in how many
documents it is met, and so which id of B usually stands where an id of A does.

Which bytes a token covers is a sparse matrix of tokens by bytes, kept as compressed rows.
The product A·Bᵀ, worked out row by row, has an entry for each two tokens that overlap, and
overlapping tokens that end together mark the groups. The product of the matrices of ids
by groups gives the links. Neither tokenizer joins a word to the white space after it, so
both products are made once for each distinct word, and a document, as a row of
counted words, is multiplied by the links of the words.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.joins import sized
from marquee.llm.slabs import slabs
from marquee.llm.words import documents
from marquee.sources.tables import keep

# White space and the word after it. White space that one of the tokenizers may join to the
# word before it does not end a word.
WORD = re.compile(r"\s*\S+(?:[^\S\t\n\x0b\x0c ]\s*\S*)*|\s+")
#: Within one side of a group, between its sides, between groups, between words.
SIGNS = ",|;\n"
WORD_END = re.compile(r"\S[\t\n\x0b\x0c ]")
#: Bytes of words whose products are made at a time.
PORTION_BYTES = 1 << 18
#: Bytes of texts that are aligned at a time.
TEXT_BYTES = 1 << 21
#: About as many bytes of words, with 40 more for each, are remembered by a task.
KEPT_BYTES = 1 << 23


@dataclass
class Rows:
    """A sparse matrix as compressed rows: the entries of row ``i`` are those from
    ``starts[i]`` to ``starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int) -> Rows:
        """The matrix of these entries; those of the same place are added up."""
        places = rows.astype(np.int64) * width + columns
        order = np.argsort(places, kind="stable")
        places = places[order]
        first = np.flatnonzero(np.concatenate(([True], places[1:] != places[:-1]))) if len(places) else order
        values = np.add.reduceat(values[order], first) if len(places) else values
        rows, columns = np.divmod(places[first], width)
        return cls(np.searchsorted(rows, np.arange(height + 1)), columns, values, width)

    def row_of(self) -> np.ndarray:
        """The row of each entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self) -> Rows:
        return Rows.of(self.columns, self.row_of(), self.values, self.width, len(self.starts) - 1)

    def times(self, other: Rows) -> Rows:
        """The product: each row is the sum of the rows of ``other`` that its entries name."""
        firsts = other.starts[self.columns]
        sizes = other.starts[self.columns + 1] - firsts
        entry = np.repeat(np.arange(len(sizes)), sizes)
        met = np.arange(len(entry)) + np.repeat(firsts - np.cumsum(sizes) + sizes, sizes)
        return Rows.of(self.row_of()[entry], other.columns[met], self.values[entry] * other.values[met], len(self.starts) - 1, other.width)


def token_bytes(sizes: np.ndarray) -> Rows:
    """Tokens by the bytes they cover, for tokens that follow one another."""
    ends = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    return Rows(ends, np.arange(ends[-1]), np.ones(ends[-1], np.int64), int(ends[-1]))


def shared_ends(a: Rows, b: Rows) -> np.ndarray:
    """Where tokens of both sides end together."""
    overlaps = a.times(b.transposed())
    ends = a.starts[1:][overlaps.row_of()]
    return ends[ends == b.starts[1:][overlaps.columns]]


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Aligner:
    """Aligns texts word by word, and remembers the words."""

    def __init__(self, tokenizer: str, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(tokenizer)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=model)
        # Byte-level tokens spell each byte as one character: printable ones of Latin-1 as
        # themselves, the others, in order, from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        spelled = {chr(c): c for c in plain} | {chr(0x100 + i): c for i, c in enumerate(sorted({*range(256)} - {*plain}))}
        self.bytes_a = [bytes(spelled.get(c, 0) for c in self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        if any(WORD_END.search(p.decode("utf-8", "replace")) for p in self.bytes_b):
            raise ValueError(f"{model}: pieces that reach over the end of a word cannot be aligned word by word")
        self.sizes_a, self.sizes_b = (np.array(list(map(len, side))) for side in (self.bytes_a, self.bytes_b))
        # Every id with each sign that may follow it in spelled groups.
        self.spelled = [f"{i}{sign}" for i in range(max(len(self.bytes_a), len(self.bytes_b))) for sign in SIGNS]
        self.forget()

    def forget(self) -> None:
        self.numbers, self.size, self.groups = Numbers(), 0, []
        # By word: tokens of A, tokens of B, groups, links, and whether it was left out.
        self.measures = np.zeros((0, 5), np.int64)
        self.links = Rows(np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), len(self.bytes_a) * len(self.bytes_b))

    def ids(self, words: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Tokens of both sides; none for a word that they do not spell as it is."""
        a = [e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)]
        # The model puts a space first; no piece holds it together with a line break.
        b = [ids[2:] for ids in self.b.encode(["\n" + w for w in words], num_threads=1)]
        sides = ((self.bytes_a, a), (self.bytes_b, b))
        if any(b"".join(map(of.__getitem__, chain.from_iterable(ids))) != "".join(words).encode() for of, ids in sides):
            for i, word in enumerate(words):
                if any(b"".join(map(of.__getitem__, ids[i])) != word.encode() for of, ids in sides):
                    a[i], b[i] = [], []
        return a, b

    def learn(self, words: list[str]) -> None:
        """Align new words."""
        ids = self.ids(words)
        n_a, n_b = (np.fromiter(map(len, side), np.int64, len(words)) for side in ids)
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in ids)
        bytes_a = token_bytes(self.sizes_a[a])
        bytes_b = token_bytes(self.sizes_b[b])
        ends = shared_ends(bytes_a, bytes_b)
        group_a, group_b = np.searchsorted(ends, bytes_a.starts[1:]), np.searchsorted(ends, bytes_b.starts[1:])

        # A row for each word and id of A in it, so that a long group of few ids stays small.
        rows, row_a = np.unique(np.repeat(np.arange(len(words)), n_a) * len(self.bytes_a) + a, return_inverse=True)
        in_groups = Rows.of(row_a, group_a, np.ones(len(a), np.int64), len(rows), len(ends))
        links = in_groups.times(Rows.of(group_b, b, np.ones(len(b), np.int64), len(ends), len(self.bytes_b)))
        word, id_a = np.divmod(rows[links.row_of()], len(self.bytes_a))
        new = np.searchsorted(word, np.arange(1, len(words) + 1))
        self.links.starts = np.concatenate((self.links.starts, self.links.starts[-1] + new))
        self.links.columns = np.concatenate((self.links.columns, id_a * len(self.bytes_b) + links.columns))
        self.links.values = np.concatenate((self.links.values, links.values))

        last = np.concatenate(([0], np.cumsum(n_a)))
        first_group = np.concatenate((group_a, [len(ends)]))[last]
        n_links = np.bincount(word, links.values, len(words)).astype(np.int64)
        self.measures = np.concatenate((self.measures, np.stack((n_a, n_b, np.diff(first_group), n_links, n_a == 0), 1)))
        self.groups += self.spell(a, b, group_a, group_b, first_group, n_a > 0)

    def spell(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, first_group: np.ndarray, whole: np.ndarray) -> list[str]:
        """The groups of each word as text; those of words left out are empty."""
        place = np.concatenate((2 * group_a, 2 * group_b + 1))
        order = np.argsort(place, kind="stable")
        place = place[order]
        last = np.flatnonzero(np.diff(place, append=-1))
        sign = np.zeros(len(place), np.int64)
        sign[last] = 1 + place[last] % 2
        sign[last[2 * first_group[1:][whole] - 1]] = 3
        words = iter("".join(map(self.spelled.__getitem__, (np.concatenate((a, b))[order] * len(SIGNS) + sign).tolist())).split("\n"))
        return [next(words) if some else "" for some in whole.tolist()]

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], Rows]:
        """Measures, spelled groups and links of each text, by pairs of ids."""
        if self.size > KEPT_BYTES:
            self.forget()
        known = len(self.numbers)
        found = [np.fromiter(map(self.numbers.__getitem__, WORD.findall(" " + t) if t else ()), np.int64) for t in texts]
        new = list(islice(self.numbers, known, None))
        sizes = np.cumsum([len(w) + 40 for w in new])
        self.size += int(sizes[-1]) if new else 0
        cuts = np.unique(sizes // PORTION_BYTES, return_index=True)[1].tolist()
        for first, end in zip(cuts, [*cuts[1:], len(new)]):
            self.learn(new[first:end])
        found = [words if not self.measures[words, 4].any() else words[:0] for words in found]
        rows = np.repeat(np.arange(len(texts)), [len(words) for words in found])
        counted = Rows.of(rows, np.concatenate(found), np.ones(len(rows), np.int64), len(texts), len(self.numbers))
        measures = np.zeros((len(texts), 4), np.int64)
        np.add.at(measures, counted.row_of(), self.measures[counted.columns, :4] * counted.values[:, None])
        return measures, [";".join(map(self.groups.__getitem__, words)) for words in found], counted.times(self.links)


@functools.lru_cache(maxsize=1)
def aligner(tokenizer: str, model: str) -> Aligner:
    return Aligner(tokenizer, model)


LINKS = "array<struct<a: int, b: int, n: long>>"


def align(docs: DataFrame, tokenizer: str, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts aligned between a byte-level BPE ``tokenizer`` file and a SentencePiece
    ``model``, both over the text with a space before it.

    Columns: ``doc_id``; ``n_a`` and ``n_b`` tokens; ``n_groups``; ``groups``, the ids as
    ``a1,a2|b1;a3|b2,b3``; ``n_links``; ``links``, how often each pair of ids is linked.
    Null and empty texts, and texts that a tokenizer does not spell as they are, have no
    tokens. Repeated rows are aligned alike; other columns are ignored.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(tokenizer, model)
        for slab in slabs(batches, size=TEXT_BYTES):
            measures, groups, links = both.align(slab.column("text").to_pylist())
            a, b = np.divmod(links.columns, len(both.bytes_b))
            pairs = pa.StructArray.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(links.values)], ["a", "b", "n"])
            columns = [slab.column("doc_id"), *map(pa.array, measures.T), pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(links.starts, pa.int32()), pairs)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(aligned, f"doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links {LINKS}")


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Aligned documents with what the corpus says of their links, in place of ``links``.

    A pair of ids counts as many documents as hold it linked. ``n_best``: links whose pair
    counts most for its id of A, ties included. ``count_sum``: the sum over all links.
    """
    numbered = keep(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = numbered.select("row", F.explode("links").alias("link")).select("row", "link.*")
    counts = links.groupBy("a", "b").agg(F.count("*").alias("docs"))
    best = F.col("docs") == F.max("docs").over(Window.partitionBy("a"))
    pairs = sized(counts.select("a", "b", "docs", best.cast("int").alias("best")), "linked_ids")
    sums = links.join(pairs, ["a", "b"]).groupBy("row").agg(F.sum(F.col("n") * F.col("best")).alias("n_best"), F.sum(F.col("n") * F.col("docs")).alias("count_sum"))
    return numbered.drop("links").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).drop("row")


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` aligned between the two tokenizers in TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align(documents(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
