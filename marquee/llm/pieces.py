"""SentencePiece encoding with seeded merge-dropout, and decoding.

A byte-pair model splits a word by merging neighbouring symbols, best pair first.
With merge-dropout, each merge that comes up is skipped with a set probability, so
the same word is split in various ways, all of which decode to it. Here the skips
come from a keyed hash and not from a random state: a document is split the same
way on every run and on every executor.

Every occurrence of a word draws its own skips, from the document's key and its place in
it. The library splits words in which nothing is skipped, and a task keeps these splits,
with a bound on how many. Merging with skips is done here, since the library offers
dropout only from its own random state: thousands of words make their next merge
together, in arrays. The model file
(``.model``) must be of type BPE with byte fallback.
Spaces, line breaks and the space mark itself all survive the round trip.
"""

from __future__ import annotations

import functools
import heapq
import math
import os
import re
from collections.abc import Container
from itertools import chain, pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import documents

MARK = "▁"
CHUNK = re.compile(r"\n| *[^ \n]+| +")
KEPT_WORDS = 800_000
#: Words up to this many characters are merged by scanning, longer ones with a heap.
SCANNED = 40
NEVER = math.inf
#: Characters of text that are encoded at a time, and words that are merged together.
STRETCH = 1 << 20
BLOCK = 1 << 12


class PieceModel:
    """A byte-pair vocabulary with merge-dropout at ``rate``, keyed by ``seed``."""

    def __init__(self, path: str, rate: float, seed: int):
        model = self.library = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([model.is_byte(i) for i in range(model.get_piece_size())])
        self.starts_word = np.array([model.id_to_piece(i).startswith(MARK) for i in range(model.get_piece_size())])
        self.packed: dict[str, bytes] = {}
        self.ranks: dict[str, float] = {}
        bytes_of: list[bytes] = []
        self.packed_bytes = [b""] * 256
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.packed_bytes[int(piece[3:5], 16)] = pack("<i", i)
                bytes_of.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                bytes_of.append(b"")
            else:
                self.packed[piece] = pack("<i", i)
                self.ranks[piece] = -model.get_score(i)
                bytes_of.append(piece.replace(MARK, " ").encode())
        if any("\n" in p or MARK in p.lstrip(MARK) for p in self.packed):
            raise ValueError(f"{path}: pieces that reach over a space or line break cannot be encoded word by word")
        self.piece_bytes = np.array(bytes_of, object)
        self.log_kept = math.log1p(-min(rate, 1 - 1e-12))
        self.seed = seed
        # By word: the ids, and how many merges came up.
        self.kept: dict[str, bytes] = {}
        self.offers: dict[str, int] = {}
        self._number_symbols()

    def _number_symbols(self) -> None:
        """Numbers for all symbols, so that many words can be merged in arrays: pieces have
        their ids, then come other characters of pieces, any other character, and no symbol."""
        numbers = {piece: int.from_bytes(i, "little") for piece, i in self.packed.items()}
        self.n_pieces = len(self.piece_bytes)
        for c in sorted(set("".join(self.packed)) - set(numbers)):
            numbers[c] = self.n_pieces + len(numbers)
        other = self.n_pieces + len(numbers)
        self.nothing = other + 1
        self.symbol_of = np.full(0x110000, other, np.int32)
        for symbol, i in numbers.items():
            if len(symbol) == 1:
                self.symbol_of[ord(symbol)] = i
        self.symbol_of[ord(" ")], self.symbol_of[ord(MARK)] = numbers.get(MARK, other), other
        pairs = {
            numbers[piece[:cut]] * (self.nothing + 1) + numbers[piece[cut:]]: numbers[piece]
            for piece in self.packed
            for cut in range(1, len(piece))
            if piece[:cut] in numbers and piece[cut:] in numbers
        }
        self.pairs = np.array([*sorted(pairs), np.iinfo(np.int64).max])
        self.pair_makes = np.array([*(pairs[k] for k in sorted(pairs)), self.nothing], np.int32)
        # The best piece has order 0; equal ranks have one order.
        self.order = np.full(self.nothing + 1, np.iinfo(np.int32).max, np.int32)
        self.order[[numbers[piece] for piece in self.ranks]] = np.unique(list(self.ranks.values()), return_inverse=True)[1]

    def split(self, chunk: str, skipped: Container[int] = ()) -> tuple[bytes, int]:
        """Ids of one word with the spaces before it, as 32-bit integers, and how many
        merges came up. Those numbered in ``skipped`` are not made."""
        # A space mark in the text itself becomes a character no piece has.
        written = chunk.replace(MARK, "\n").replace(" ", MARK)
        symbols, offers = (self._scan if len(written) <= SCANNED else self._agenda)(written, skipped)
        packed = self.packed
        try:
            return b"".join([packed[s] for s in symbols]), offers
        except KeyError:
            own = "\n" if chunk == "\n" else MARK
            spelt = [[packed[s]] if s in packed else [self.packed_bytes[b] for b in s.replace("\n", own).encode()] for s in symbols]
            return b"".join([i for ids in spelt for i in ids]), offers

    def _scan(self, written: str, skipped: Container[int]) -> tuple[list[str], int]:
        """Symbols of a short word: looking through all waiting merges for the best one
        is faster than keeping them in a heap."""
        rank = self.ranks.get
        symbols = list(written)
        waiting = [rank(pair, NEVER) for pair in map(str.__add__, written, written[1:])]
        offers = 0
        while waiting and (best := min(waiting)) != NEVER:
            i = waiting.index(best)
            offers += 1
            if offers - 1 in skipped:
                waiting[i] = NEVER
                continue
            pair = symbols[i] = symbols[i] + symbols.pop(i + 1)
            del waiting[i]
            if i < len(waiting):
                waiting[i] = rank(pair + symbols[i + 1], NEVER)
            if i:
                waiting[i - 1] = rank(symbols[i - 1] + pair, NEVER)
        return symbols, offers

    def _agenda(self, written: str, skipped: Container[int]) -> tuple[list[str], int]:
        """Symbols of a word of any length."""
        symbols: list[str | None] = list(written)
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self.ranks
        pairs = map(str.__add__, written, written[1:])
        agenda = [(ranks[pair], i, pair) for i, pair in enumerate(pairs) if pair in ranks]
        heapq.heapify(agenda)
        offers = 0
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            if symbols[i] is None or j >= n or symbols[i] + symbols[j] != pair:
                continue
            offers += 1
            if offers - 1 in skipped:
                continue
            symbols[i], symbols[j] = pair, None
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (joined := pair + symbols[k]) in ranks:
                    heapq.heappush(agenda, (ranks[joined], i, joined))
            h = before[i]
            if h >= 0 and (joined := symbols[h] + pair) in ranks:
                heapq.heappush(agenda, (ranks[joined], h, joined))
        return [s for s in symbols if s is not None], offers

    def keep_words(self, words: list[str]) -> None:
        """Splits new words without skips. The library does those that begin with one space,
        all in one text, and that need no single bytes."""
        known = [w for w in words if len(w) > 1 and w[0] == " " and w[1] != " " and MARK not in w]
        # The library puts a space before the text, and no piece reaches over the start of a word.
        ids = np.array(self.library.encode("".join(known)[1:], num_threads=1), "<i4")
        starts = np.flatnonzero(self.starts_word[ids])
        spelt = np.cumsum(np.concatenate(([0], self.is_byte[ids])))
        packed = ids.tobytes()
        for word, (i, j), (x, y) in zip(known, pairwise([*starts.tolist(), len(ids)]), pairwise(spelt[[*starts, len(ids)]].tolist()), strict=True):
            if x == y:
                # Every merge that came up was made, and took one symbol away.
                self.kept[word], self.offers[word] = packed[4 * i : 4 * j], len(word) - (j - i)
        for word in words:
            if word not in self.kept:
                self.kept[word], self.offers[word] = self.split(word)

    def gaps(self, start: int | np.ndarray, places: np.ndarray, turn: int | np.ndarray) -> np.ndarray:
        """How many merges are made before the next skip, for words at ``places`` that
        have had ``turn`` skips."""
        z = np.asarray(start, np.uint64) + places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.asarray([turn], np.uint64).ravel() * np.uint64(0xD1342543DE82EF95)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        drawn = (((z ^ (z >> np.uint64(31))) >> np.uint64(12)) + 0.5) / (1 << 52)
        return np.minimum(np.log(drawn) / self.log_kept, 1 << 40).astype(np.int64)

    def split_alone(self, word: str, start: int, place: int) -> bytes:
        """Ids of one word with the skips of its place."""
        # No word has more merges come up than three for each character.
        skips = np.cumsum(self.gaps(start, np.array([place]), np.arange(3 * len(word))) + 1) - 1
        return self.split(word, set(skips.tolist()))[0]

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The pieces that pairs of symbols make, or nothing."""
        pairs = left.astype(np.int64) * (self.nothing + 1) + right
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.pair_makes[at], self.nothing)

    def split_together(self, words: list[str], start: np.ndarray, places: np.ndarray, skip: np.ndarray) -> list[bytes]:
        """Ids of short words with the skips of their places; ``skip`` has the first one of each.
        In every round each word has its next merge come up, and makes or skips it."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = int(lengths.max()) + 2
        # A row per word, with nothing at both ends. A symbol stands where its first character stood.
        table = np.full((len(words), width), self.nothing, np.int32)
        table[:, 1:-1][np.arange(width - 2) < lengths[:, None]] = self.symbol_of[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        symbols = table.reshape(-1)
        before, after = np.arange(-1, len(symbols) - 1), np.arange(1, len(symbols) + 1)
        makes = np.append(self.merged(symbols[:-1], symbols[1:]), self.nothing)
        waiting = self.order[makes]
        by_word = waiting.reshape(-1, width)
        rows, turn, skip, offers = np.arange(len(words)), np.zeros(len(words), np.int64), skip.copy(), 0
        while len(rows):
            i = rows * width + by_word[rows].argmin(axis=1)
            more = makes[i] != self.nothing
            rows, i = rows[more], i[more]
            skips = skip[rows] == offers
            now = rows[skips]
            turn[now] += 1
            skip[now] += 1 + self.gaps(start[now], places[now], turn[now])
            made = i[~skips]
            gone = after[made]
            following, previous = after[gone], before[made]
            symbols[made], symbols[gone] = makes[made], self.nothing
            after[made], before[following] = following, made
            changed = np.concatenate((i[skips], gone, made, previous))
            makes[i[skips]] = makes[gone] = self.nothing
            makes[made] = self.merged(symbols[made], symbols[following])
            makes[previous] = self.merged(symbols[previous], symbols[made])
            waiting[changed] = self.order[makes[changed]]
            offers += 1
        left = table != self.nothing
        packed, ends = table[left].astype("<i4").tobytes(), 4 * np.cumsum(left.sum(axis=1))
        found = [packed[a:b] for a, b in pairwise([0, *ends.tolist()])]
        for r in np.flatnonzero((left & (table >= self.n_pieces)).any(axis=1)).tolist():
            # Characters without a piece are still alone, and are spelt in bytes.
            written = words[r].replace(" ", MARK)
            at = np.flatnonzero(left[r]).tolist()
            found[r] = b"".join([pack("<i", s) if s < self.n_pieces else b"".join([self.packed_bytes[b] for b in written[c - 1].encode()]) for c, s in zip(at, table[r, at].tolist())])
        return found

    def encode(self, text: str, key: int = 0) -> np.ndarray:
        """Ids of a text; with ``key``, a number per document, its words' skips vary."""
        return self.encode_all([text], [key])[0]

    def encode_all(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """Ids of each text, with its key."""
        found, first, size = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text)
            if size >= STRETCH or end == len(texts):
                found += self._encode_some(texts[first:end], keys[first:end])
                first, size = end, 0
        return found

    def _encode_some(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        if len(self.kept) > KEPT_WORDS:
            self.kept.clear()
            self.offers.clear()
        chunks = [CHUNK.findall(" " + text) if text else [] for text in texts]
        counts = np.array([len(c) for c in chunks])
        ends = np.cumsum(counts)
        words = list(chain.from_iterable(chunks))
        found = list(map(self.kept.get, words))
        new = [i for i, ids in enumerate(found) if ids is None]
        self.keep_words(list({words[i] for i in new}))
        for i in new:
            found[i] = self.kept[words[i]]
        if self.log_kept:
            start = np.repeat(np.array([xxhash.xxh64_intdigest(pack("<q", k), self.seed & (1 << 64) - 1) for k in keys], np.uint64), counts)
            places = np.arange(len(words)) - np.repeat(ends - counts, counts)
            skip = self.gaps(start, places, 0)
            # Before the first skip, fewer merges come up than a word has characters.
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            varied = np.flatnonzero(skip < lengths)
            varied = varied[skip[varied] < np.array([self.offers[words[i]] for i in varied.tolist()], np.int64)]
            lengths = lengths[varied]
            for i in varied[lengths > SCANNED].tolist():
                found[i] = self.split_alone(words[i], int(start[i]), int(places[i]))
            # Words of like length merge together.
            short = varied[np.argsort(lengths, kind="stable")][: int((lengths <= SCANNED).sum())]
            for at in range(0, len(short), BLOCK):
                some = short[at : at + BLOCK]
                names = some.tolist()
                for i, ids in zip(names, self.split_together([words[i] for i in names], start[some], places[some], skip[some])):
                    found[i] = ids
        return [np.frombuffer(b"".join(found[a:b]), "<i4") for a, b in pairwise([0, *ends.tolist()])]

    def decode(self, ids) -> str:
        """The text of a sequence of ids."""
        return b"".join(self.piece_bytes[np.asarray(ids, np.int64)].tolist()).decode("utf-8", "replace")[1:]


@functools.lru_cache(maxsize=2)
def piece_model(path: str, rate: float, seed: int) -> PieceModel:
    return PieceModel(path, rate, seed)


def encode_text(text: Column, key: Column, model: str, rate: float = 0.1, seed: int = 0) -> Column:
    """Struct of the text's ``ids`` and whether they were decoded to the same text
    (``lossless``). A null text has no ids. ``key`` is a number per document that
    varies the splits."""

    @F.arrow_udf("ids array<int>, lossless boolean")
    def encoded(texts: pa.Array, keys: pa.Array) -> pa.Array:
        pieces = piece_model(model, rate, seed)
        written = [t or "" for t in texts.to_pylist()]
        found = pieces.encode_all(written, [k or 0 for k in keys.to_pylist()])
        same = [pieces.decode(ids) == text for ids, text in zip(found, written)]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        values = pa.array(np.concatenate(found) if found else np.zeros(0, np.int32), pa.int32())
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), values), pa.array(same, pa.bool_())], ["ids", "lossless"])

    return encoded(text, key)


def decode_ids(ids: Column, model: str) -> Column:
    """The text of an array of ids; null for null."""

    @F.arrow_udf("string")
    def decoded(rows: pa.Array) -> pa.Array:
        pieces = piece_model(model, 0.0, 0)
        return pa.array([None if r.as_py() is None else pieces.decode(r.as_py()) for r in rows], pa.string())

    return decoded(ids)


def encode(docs: DataFrame, model: str, rate: float = 0.1, seed: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents as ids. Columns: ``doc`` (the whole input row), ``ids``,
    ``n_ids`` and ``lossless``."""
    key = F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 30))
    return docs.select(F.struct("*").alias("doc"), encode_text(F.col(text), key, model, rate, seed).alias("encoded")).select(
        "doc", "encoded.ids", F.size("encoded.ids").cast("long").alias("n_ids"), "encoded.lossless"
    )


def model_path(folder: str | None = None) -> str:
    """The BPE model in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` as SentencePiece ids, one merge in ten skipped."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return encode(docs, model_path()).select("doc.doc_id", "ids", "n_ids", "lossless")
