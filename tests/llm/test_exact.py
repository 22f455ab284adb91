"""Exact dedup, packing and byte-level BPE against plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from editscope.llm.byte_bpe import TextCodec, encode_documents
from editscope.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from editscope.llm.packing import pack_documents, sum_of_squares
from editscope.llm.tokens import encoding, load_ranks, ranks_file

ODD = [(3, "a b"), (1, "a \t\n b"), (2, "a  b "), (5, None), (4, ""), (6, "c"), (7, " c"), (8, "c"), (9, "é" * 50)]


@pytest.mark.parametrize("weak", [False, True])
def test_equal_texts_form_groups_even_if_all_hashes_collide(docs, weak):
    # The weak hash is made up so that every text lands in one hash group.
    options = {"content_hash": lambda digest: F.lit(b"same")} if weak else {}
    got = {r.doc_id: r for r in exact_duplicates(docs(ODD), **options).collect()}
    assert {i: r.keep_id for i, r in got.items()} == {1: 1, 3: 1, 2: 2, 4: 4, 5: 4, 6: 6, 8: 6, 7: 7, 9: 9}
    assert got[1].group_size == 2 and got[2].group_size == 1 and not got[8].kept
    text = re.sub(r"[\x20\x09-\x0D]+", " ", ODD[1][1])
    assert got[1].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_rows_null_ids_and_empty_tables(docs):
    got = exact_duplicates(docs([(1, "x"), (1, "x"), (None, "x"), (None, "y")])).collect()
    assert sorted((r.doc_id or 0, r.kept, r.group_size) for r in got) == [
        (0, False, 3), (0, True, 1), (1, True, 3), (1, True, 3)]
    assert exact_duplicates(docs([])).count() == 0
    kept = drop_exact_duplicates(docs([(2, "x"), (1, "x")]))
    assert [r.doc_id for r in kept.collect()] == [1] and kept.columns[0] == "doc_id"


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=200))
def test_pieces_never_overlap_and_few_sequences_stay_open(lengths):
    lengths = np.array(lengths, np.int64)
    sequence, offset = sum_of_squares(lengths, 64)
    for number in set(sequence.tolist()):
        some = sorted((o, n) for s, o, n in zip(sequence, offset, lengths) if s == number)
        assert all(a + n == b for (a, n), (b, _) in zip(some, some[1:])) and some[0][0] == 0
        assert sum(n for _, n in some) <= 64
    fill = np.bincount(sequence, lengths) if len(lengths) else []
    assert sum(f <= 32 for f in fill) <= 1


def test_packed_pieces_hold_the_documents_tokens(docs):
    texts = {1: "word " * 90, 2: None, 3: "", 4: "a b c", None: "x"}
    encoder = encoding(load_ranks(ranks_file()))
    rows = pack_documents(docs(list(texts.items())), length=16).collect()
    for doc_id, text in texts.items():
        ids = np.array([*encoder.encode_ordinary(text or ""), 2], "<u4")
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == len(ids)
        for r in own:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
            assert r.length == 16 or r.piece == 0
    assert pack_documents(docs([])).count() == 0


@pytest.fixture(scope="module")
def codec():
    ranks = load_ranks(ranks_file())
    return TextCodec(ranks), encoding(ranks)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(max_size=40) | st.text(" \n\tthe'sandé1.", max_size=60), max_size=5))
def test_matrix_merges_give_the_library_ids_and_decode_to_the_text(codec, texts):
    own, library = codec
    texts = [t.encode("utf-8", "ignore").decode() for t in texts]
    ids = list(own.encode(texts))
    assert ids == [library.encode_ordinary(t) for t in texts]
    assert [own.decode(i) for i in ids] == [t.encode() for t in texts]


def test_encoding_a_table(docs, codec):
    got = {r.doc_id: r for r in encode_documents(docs([(1, "the the"), (2, None), (3, "b" * 9000)])).collect()}
    assert got[2].ids == [] and bytes(got[3].decoded) == b"b" * 9000
    assert got[1].ids == codec[1].encode_ordinary("the the")


def test_long_words_merge_like_the_library(codec):
    own, library = codec
    rng = np.random.default_rng(1)
    for letters in ("a", "ab", "etaoin", "abcdefghijklmnopqrstuvwxyzé"):
        word = "".join(rng.choice(list(letters), 60_000))
        assert next(own.encode([word])) == library.encode_ordinary(word)
    # What merging all pairs of a rank at once rests on.
    assert all(library.encode_single_token(t) == i and library._encode_single_piece(t) == [i] for i, t in enumerate(own._bpe.tokens))
