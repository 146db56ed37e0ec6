"""Token files: ids of a corpus back to back, with Elias-Fano document ends.

Documents are put in the order of their ids and encoded; the ids of each document,
with an end id after them, follow one another in one long array. The array is cut
into blocks of whole documents. A block is one row of a Parquet table: the ids as
16- or 32-bit little-endian integers, and where the documents end as an
Elias-Fano code, which takes about two bits plus the logarithm of the mean length
for each document and still gives any end directly. A small second table
says how many ids lie before each block. Spark writes and commits both, so
they can lie in any store it reaches, and a lost executor costs its tasks only.
"""

from __future__ import annotations

import functools
import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.words import documents
from marquee.sources.tables import read_table, scratch_dir

BLOCK_IDS = 1 << 21
KEPT_WORDS = 1_000_000
CHUNK = re.compile(r"[\t-\r ]*(?:[A-Za-z]++(?![^\x00-\x7f])|[^\t-\r ]+)|[\t-\r ]+")
OTHER_BLANKS = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


class EliasFano:
    """A rising sequence of numbers in near-minimal space.

    The low bits of each number are stored as they are; the high bits as a row of
    bits in which the one for number ``i`` stands at ``high + i``. The places of
    every 256th one are kept, so a lookup scans a short stretch.
    """

    EVERY = 256

    def __init__(self, data: bytes):
        self.n, self.low_bits, n_low, n_high = struct.unpack_from("<QBQQ", data)
        at = struct.calcsize("<QBQQ")
        self.low = np.frombuffer(data, np.uint8, n_low, at)
        self.high = np.frombuffer(data, np.uint8, n_high, at + n_low)
        self.samples = np.frombuffer(data, "<u4", -1, at + n_low + n_high)

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        low = np.packbits((values[:, None] >> np.arange(low_bits)) & 1, bitorder="little")
        ones = (values >> low_bits) + np.arange(n)
        row = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        row[ones] = 1
        high = np.packbits(row, bitorder="little")
        return struct.pack("<QBQQ", n, low_bits, len(low), len(high)) + low.tobytes() + high.tobytes() + ones[:: cls.EVERY].astype("<u4").tobytes()

    def _low(self, first: int, count: int) -> np.ndarray:
        start = first * self.low_bits
        end = start + count * self.low_bits
        bits = np.unpackbits(self.low[start // 8 : (end + 7) // 8], bitorder="little")[start % 8 :][: end - start]
        return bits.reshape(count, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))

    def __getitem__(self, i: int) -> int:
        """Number ``i`` of the sequence."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        place = int(self.samples[i // self.EVERY])
        left, byte = i % self.EVERY, place // 8
        skipped = place % 8
        while True:
            row = np.unpackbits(self.high[byte : byte + 64], bitorder="little")
            ones = np.flatnonzero(row[skipped:]) + skipped
            if left < len(ones):
                return ((byte * 8 + int(ones[left]) - i) << self.low_bits) + int(self._low(i, 1)[0])
            left, byte, skipped = left - len(ones), byte + 64, 0

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.n]
        return ((ones - np.arange(self.n)) << self.low_bits) + self._low(0, self.n)


class WordEncoder:
    """Ids of texts by a byte-level BPE tokenizer file.

    Such a tokenizer never merges over the start of white space or over the end of
    a run of letters, so a text is encoded in words with the white space before
    them, without the punctuation after them, and the ids of words met before are
    looked up. Texts that hold special tokens or white space beyond ASCII
    are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.kept: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if OTHER_BLANKS.search(text) or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        chunks = CHUNK.findall(text)
        kept = self.kept
        new = list({c for c in chunks if c not in kept})
        if new and len(kept) + len(new) > KEPT_WORDS:
            kept.clear()
            new = list(set(chunks))
        for c, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            kept[c] = np.array(found.ids, self.dtype).tobytes()
        return b"".join(map(kept.__getitem__, chunks))


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


BLOCKS = "part int, block int, n_ids long, width int, doc_ids array<long>, ends binary, ids binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write ``blocks`` and ``starts`` under ``path``, a new folder.

    A null text has the end id only; null ids come first; documents with the same id
    follow one another, ordered by text.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        width = np.dtype(encoder.dtype).itemsize
        end = np.array([end_id], encoder.dtype).tobytes()
        part, number, doc_ids, ids, size = 0, 0, [], [], 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // width for x in ids])
            row = [part, number, int(ends[-1]), width, doc_ids, EliasFano.encode(ends), b"".join(ids)]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], [f.split()[0] for f in BLOCKS.split(", ")])

        for batch in batches:
            for p, i, t in zip(*batch.columns):
                part = p.as_py()
                doc_ids.append(i.as_py())
                ids.append(encoder.encode(t.as_py() or "") + end)
                size += len(ids[-1])
                if size >= BLOCK_IDS * width:
                    yield block()
                    number, doc_ids, ids, size = number + 1, [], [], 0
        if ids:
            yield block()

    ordered = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).repartitionByRange("id").sortWithinPartitions("id", "text")
    rows = ordered.select(F.spark_partition_id().alias("part"), "id", "text").mapInArrow(blocks, BLOCKS)
    rows.write.parquet(f"{path}/blocks")
    order = Window.orderBy("part", "block")
    counts = read_table(docs.sparkSession, f"{path}/blocks", BLOCKS).select("part", "block", "n_ids")
    counts.select("part", "block", (F.sum("n_ids").over(order) - F.col("n_ids")).alias("start")).write.parquet(f"{path}/starts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents in token files: ``doc_id``, ``start`` (ids before it), ``n_tokens``
    (with the end id) and ``ids`` as binary, 32-bit little-endian."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, width, doc_ids, ends, ids = (c[row].as_py() for c in batch.columns)
                ends = EliasFano(ends).all()
                starts = np.concatenate(([0], ends[:-1]))
                ids = np.frombuffer(ids, f"<u{width}").astype("<u4")
                cut = [ids[a:b].tobytes() for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + starts), pa.array(ends - starts), pa.array(cut, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    blocks = read_table(spark, f"{path}/blocks", BLOCKS)
    starts = read_table(spark, f"{path}/starts", "part int, block int, start long")
    joined = blocks.join(starts, ["part", "block"]).select("start", "width", "doc_ids", "ends", "ids")
    return joined.mapInArrow(split, "doc_id long, start long, n_tokens long, ids binary")


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE tokenizer in ``folder``, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all ``documents`` as token files and read back where each one lies,
    with a checksum of its ids."""
    path = scratch_dir(spark, "token_files")
    write_token_files(documents(spark, tables_dir), path, tokenizer_path())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
