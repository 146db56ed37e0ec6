"""Merging against the SentencePiece library, and exact round trips."""

from __future__ import annotations

from struct import pack

import numpy as np
import sentencepiece
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm.pieces import MARK, decode_ids, encode, encoded_pieces, model_path, piece_model

ODD = ["", " ", "  a", "a  b ", "a\nb\n\n c", "x\ty", "▁", "a▁ b", "é ß 漢字 🙂", "<s> </s> <0x0A>", "\x00\x1f"]


def test_same_as_library_without_dropout(spark, small_dir):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path())
    pieces = piece_model(model_path(), 0.0, 0)
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect() if r.text]
    for text in texts + [t for t in ODD if "▁" not in t]:
        assert pieces.encode(text).tolist() == library.encode(text)


@settings(max_examples=200, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]), max_size=60), st.integers(0, 9))
def test_round_trip(text, key):
    pieces = piece_model(model_path(), 0.5, 7)
    assert pieces.decode(pieces.encode(text, key).tolist()) == text


def test_dropout_varies_and_repeats(spark, small_dir):
    rows = encoded_pieces(spark, small_dir).orderBy("doc_id").collect()
    assert all(r.lossless and r.n_ids == len(r.ids) for r in rows)
    assert rows == encoded_pieces(spark, small_dir).repartition(3).orderBy("doc_id").collect()
    pieces = piece_model(model_path(), 0.3, 0)
    assert len({pieces.encode("internationalisation", k).tobytes() for k in range(4)}) > 1


def test_odd_rows(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ODD)] + [(None, None, None), (None, "a b", 2)], "doc_id long, text string, ids int")
    out = encode(docs, model_path())
    back = out.select("doc.text", decode_ids(out.ids, model_path()).alias("back"), "lossless").collect()
    assert all(r.back == (r.text or "") and r.lossless for r in back)
    assert encode(docs.limit(0), model_path()).count() == 0


def test_every_occurrence_draws_its_own_skips():
    """A word repeated in one document is split in many ways, long words too."""
    pieces = piece_model(model_path(), 0.1, 0)
    line_break = f" {pieces.encode(chr(10))[-1]} "
    for word in ("international", "internationalisation" * 4):
        text = "\n".join([word] * 500)
        ids = pieces.encode(text, 3).tolist()
        assert pieces.decode(ids) == text
        splits = " ".join(map(str, ids)).split(line_break)
        assert len(splits) == 500 and len(set(splits)) > 10


def test_skips_come_at_the_rate():
    pieces = piece_model(model_path(), 0.1, 0)
    gaps = pieces.gaps(5, np.arange(100_000), 0)
    assert all(abs((gaps >= k).mean() - 0.9**k) < 0.01 for k in range(20))


def split_plainly(pieces, word, skipped):
    """All waiting merges are looked through for each one made."""
    symbols, dropped, offers = [(c, i) for i, c in enumerate(word.replace(" ", MARK))], set(), 0
    while True:
        pairs = [(pieces.ranks.get(a + b), i, (i, j, a + b)) for (a, i), (b, j) in zip(symbols, symbols[1:])]
        pairs = [p for p in pairs if p[0] is not None and p[2] not in dropped]
        if not pairs:
            return b"".join(pieces.packed[s] for s, _ in symbols), offers
        _, i, found = min(pairs)
        if offers in skipped:
            dropped.add(found)
        else:
            at = [start for _, start in symbols].index(i)
            symbols[at : at + 2] = [(found[2], i)]
        offers += 1


@settings(max_examples=300, deadline=None)
@given(st.text("abdeinorst", min_size=1, max_size=14), st.sets(st.integers(0, 12), max_size=4))
def test_skips_against_a_plain_version(word, skipped):
    pieces = piece_model(model_path(), 0.1, 0)
    assert pieces.split(" " + word, skipped) == split_plainly(pieces, " " + word, skipped)


def test_short_and_long_words_merge_alike():
    pieces = piece_model(model_path(), 0.1, 0)
    for word in ("▁international", "▁a\nb", "▁", "▁▁▁x", "internationalisation" * 3):
        assert pieces._scan(word, ()) == pieces._agenda(word, ())


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("abdeinorst▁\té漢\U0001f642", min_size=1, max_size=45), min_size=1, max_size=8), st.integers(0, 99))
def test_words_merged_together_are_as_if_alone(words, key):
    pieces = piece_model(model_path(), 0.4, 0)
    start = xxhash.xxh64_intdigest(pack("<q", key), 0)
    alone = [pieces.split_alone(" " + w, start, i) for i, w in enumerate(words)]
    assert pieces.encode(" ".join(words), key).tobytes() == b"".join(alone)


def test_words_with_skips_are_not_merged_one_by_one(monkeypatch):
    pieces = piece_model(model_path(), 0.1, 0)
    calls, split = [], pieces.split
    monkeypatch.setattr(pieces, "split", lambda *word: calls.append(word) or split(*word))
    text = " ".join(f"international{a}{b}" for a in "abdeinorst" for b in "abdeinorst")
    assert pieces.decode(pieces.encode(text, 1).tolist()) == text
    assert len(calls) < 5
