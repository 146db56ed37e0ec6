"""Token alignment against a plain version that encodes whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from marquee.llm.alignment import Rows, align, aligner, tokenizer_alignment, with_link_counts

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
PARTS = [" ", "  ", "\n", "\t", "\r", "\r\n", "\xa0", "\x1f", "　", "a", "word", "It's", "é", "é", ",", "();", "77", "漢字", "▁", "<|endoftext|>", "<s>", "<0x41>", "\x00", "xyzzy"]


def groups_of(text, a, b):
    """Ids of both tokenizers, cut where tokens of both end; nothing if bytes are lost."""
    whole = (" " + (text or "")).encode()
    tokens_a = a.encode(" " + (text or ""), add_special_tokens=False)
    ids_b = b.encode(text or "")
    spelled_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b.id_to_piece(i)) for i in ids_b)]
    assert a.decoder.decode(tokens_a.tokens).encode() == whole
    if not text or b"".join(spelled_b) != whole:
        return []
    ends = [np.cumsum([len(t) for t in tokens]).tolist() for tokens in (tokens_a.tokens, spelled_b)]
    cuts = set(ends[0]) & set(ends[1])
    groups = [([], [])]
    for end, side, i in sorted((e, side, i) for side, ids in enumerate((tokens_a.ids, ids_b)) for e, i in zip(ends[side], ids)):
        groups[-1][side].append(i)
        if side and end in cuts:
            groups.append(([], []))
    return groups[:-1]


def plain(texts):
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    found = [groups_of(t, a, b) for t in texts]
    links = [Counter((i, j) for left, right in groups for i in left for j in right) for groups in found]
    counts = Counter(pair for linked in links for pair in linked)
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    for groups, linked in zip(found, links):
        spelled = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        yield (
            *(sum(len(g[side]) for g in groups) for side in (0, 1)), len(groups), sum(linked.values()),
            sum(n for (i, j), n in linked.items() if counts[i, j] == best[i]), sum(n * counts[pair] for pair, n in linked.items()),
            sha256(spelled.encode()).hexdigest() if groups else "",
        )


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def test_whole_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        found = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in tokenizer_alignment(spark, folder).collect()}
        assert found == {r.doc_id: e for r, e in zip(rows, plain([r.text for r in rows]))}


def test_words_align_as_the_whole_text():
    """Made-up texts full of white space, control strings and characters without a piece."""
    draw = random.Random(1)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 14))) for _ in range(4000)] + [None, "x" * 50_000]
    measures, groups, _ = aligner(*FILES).align(texts)
    expected = list(plain(texts))
    assert [tuple(m) for m in measures.tolist()] == [e[:4] for e in expected]
    assert [sha256(g.encode()).hexdigest() if g else "" for g in groups] == [e[6] for e in expected]


def test_odd_rows(spark):
    rows = [(None, "one two"), (1, None), (1, ""), (2, "one two"), (2, "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS links", "2 AS row")
    found = with_link_counts(align(docs, *FILES)).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.count_sum) for r in found) == [(0, 2, 6), (1, 0, 0), (1, 0, 0), (2, 2, 6), (2, 2, 6)]
    assert with_link_counts(align(docs.limit(0), *FILES)).count() == 0


def test_products():
    draw = np.random.default_rng(1)
    for _ in range(50):
        n, m, k = draw.integers(1, 9, 3)
        left, right = draw.integers(0, 3, (n, m)), draw.integers(0, 3, (m, k))
        sparse = [Rows.of(*np.nonzero(x), x[np.nonzero(x)], *x.shape) for x in (left, right)]
        found = sparse[0].times(sparse[1])
        dense = np.zeros((n, k), int)
        dense[found.row_of(), found.columns] = found.values
        assert (dense == left @ right).all()
