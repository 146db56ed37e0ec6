"""Token files against the tokenizer's own ids; Elias-Fano against the numbers."""

from __future__ import annotations

import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marquee.llm.token_files import EliasFano, read_token_files, token_offsets, tokenizer_path, word_encoder, write_token_files


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 5000), max_size=900))
def test_elias_fano(steps):
    values = np.cumsum(steps, dtype=np.int64)
    code = EliasFano(EliasFano.encode(values))
    assert code.all().tolist() == values.tolist()
    assert [code[i] for i in range(len(values))] == values.tolist()


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from([" ", "  ", "\n", "\t", "\xa0", "\x1f", "a", "b", "'s", "é", "\u0301", ",", "7", "It's", "ß9", "...", "<|endoftext|>", "漢"]), max_size=12))
def test_words_encode_as_the_whole_text(parts):
    text = "".join(parts)
    encoder = word_encoder(tokenizer_path())
    found = np.frombuffer(encoder.encode(text), encoder.dtype).tolist()
    assert found == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_offsets(spark, mid_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = spark.read.parquet(f"{mid_dir}/documents.parquet").orderBy("doc_id").collect()
    start, expected = 0, []
    for r in rows:
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        expected.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in token_offsets(spark, mid_dir).orderBy("doc_id").collect()] == expected


def test_odd_rows(spark, tmp_folder):
    rows = [(5, "b"), (5, "a"), (None, "x y"), (7, None), (1, ""), (1, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as ids", "2 as part")
    write_token_files(docs, f"{tmp_folder}/some", tokenizer_path())
    found = read_token_files(spark, f"{tmp_folder}/some").orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, 1, 1, 5, 5, 7]
    assert [r.n_tokens for r in found] == [3, 1, 1, 2, 2, 1]
    write_token_files(docs.limit(0), f"{tmp_folder}/none", tokenizer_path())
    assert read_token_files(spark, f"{tmp_folder}/none").count() == 0
