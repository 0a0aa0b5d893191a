"""Packing: every id is placed once, sequences are full, odd rows have defined pieces."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlens.llm.packing import VOCABULARY, lay_out, pack_documents


@given(st.dictionaries(st.integers(1, 60), st.integers(0, 40)))
def test_layout_places_every_piece_once_without_overlap(counts):
    filled, seen = {}, {}
    for length, first, end, sequence, each, offset in lay_out(counts, 60):
        assert seen.get(length, 0) == first
        seen[length] = end
        for i in range(end - first):
            filled.setdefault(sequence + i // each, []).append((offset + i % each * length, length))
    assert seen == {n: c for n, c in counts.items() if c}
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 60


def test_documents_are_cut_and_packed(spark):
    # Made-up texts: long, with special tokens and odd white space, repeated, null and empty.
    rows = [(1, "Rain, in spring. " * 40, "x"), (2, "It's <|endoftext|> 42 <|ENDOFTEXT|> É.", "x"), (3, None, "x"), (4, "", "x"),
            (None, "a b", "x"), (5, "twice", "x"), (5, "twice", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    packed = pack_documents(docs, capacity=64, keep_ids=True).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    expected = []
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [(doc_id or 0, p // 64, p, ids[p:p + 64]) for p in range(0, len(ids), 64)]
    found = [(0 if d != d else int(d), p, s, list(t)) for d, p, s, t in zip(packed.doc_id, packed.piece, packed.start, packed.token_ids)]
    assert sorted(found) == sorted(expected)
    assert all(crc32(np.array(t, "<u4")) == c for t, c in zip(packed.token_ids, packed.ids_crc32))
    assert packed.groupby("sequence_id").length.sum().max() <= 64
    assert packed.sequence_id.nunique() == -(-packed.length.sum() // 64)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
