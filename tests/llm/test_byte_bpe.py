import random
import re

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import SCHEMA, documents, odd_documents
from wattframe.llm import byte_bpe
from wattframe.llm.byte_bpe import PerfectHash, RankCodec, digest_ids, encode_texts, merge_bytes, read_ranks

#: How the vocabulary's own library splits a text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = read_ranks()
CODEC = RankCodec(RANKS)
WHOLE = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})
PIECES = ["a", "ab", " ", "  ", "\n", "'", "'s", "'ll", "ß", "é", "日本", "😀", "𝒜", "𝟙", "1", "²", "!!", "the", " the", " ",
          "\x1c", "힣", "\U0001e5d0", "<|endoftext|>"]


def ids(text):
    return np.frombuffer(CODEC.encode(text), "<u4").tolist()


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.lists(st.sampled_from(PIECES), max_size=60).map("".join), st.text(max_size=60)))
def test_ids_equal_those_of_the_library_and_decode_to_the_text(text):
    assert ids(text) == WHOLE.encode_ordinary(text)
    assert CODEC.decode(CODEC.encode(text)).decode() == text


def test_passages_and_forgotten_pieces_change_nothing(monkeypatch):
    monkeypatch.setattr(byte_bpe, "PASSAGE_CHARS", 50)
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 3)
    for row in [*documents(), *odd_documents()]:
        assert ids(row[1] or "") == WHOLE.encode_ordinary(row[1] or "")


def test_long_unsplit_runs():
    rng = random.Random(4)
    for letters in ("a", "ab", "abcdefghijklmnop", "日本語", "!?", " "):
        text = "".join(rng.choices(letters, k=20_000))
        assert ids(text) == WHOLE.encode_ordinary(text), letters


@pytest.mark.parametrize("n", [0, 1, 2, 7, 3000])
def test_perfect_hash_has_one_slot_for_each_key(n):
    keys = [f"key {k}".encode() for k in range(n)]
    table = PerfectHash(keys)
    assert table.find(keys) == list(range(n)) and sorted(table.key_at) == list(range(n))
    assert table.find([b"stranger", b""]) == [-1, -1]


def test_lowest_rank_merges_first_and_leftmost():
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"bc": 3, b"ab": 4, b"aa": 5, b"aab": 6}
    assert merge_bytes(b"abc", ranks) == [b"a", b"bc"]
    assert merge_bytes(b"aaa", ranks) == [b"aa", b"a"]
    assert merge_bytes(b"aab", ranks) == [b"aab"]  # after a and ab


def test_documents_round_trip(spark):
    rows = [*documents(), *odd_documents()]
    docs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("n_chars", "ids")
    found = digest_ids(encode_texts(docs, CODEC), CODEC).collect()
    expected = [(r[0], len(WHOLE.encode_ordinary(r[1] or ""))) for r in rows]
    assert sorted((r.doc_id, r.n_tokens) for r in found) == sorted(expected)
    assert all(re.fullmatch("[0-9a-f]{64}", r.ids_sha256) for r in found)
    assert digest_ids(encode_texts(docs.limit(0), CODEC), CODEC).collect() == []
