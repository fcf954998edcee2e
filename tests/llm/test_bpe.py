import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import SCHEMA, documents, odd_documents
from wattframe.llm.bpe import BpeCodec, encode_documents, read_tokenizer

SPEC = read_tokenizer()
WHOLE, PARTS = Tokenizer.from_str(SPEC), BpeCodec(SPEC)
PIECES = ["a", "ab", " ", "  ", "\n", "'", "'s", "'ll", "ß", "é", "日本", "😀", "1", "!!", "the", " the", " ", "<|endoftext|>"]


def ids(text):
    return WHOLE.encode(text, add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=80).map("".join), st.integers(1, 9))
def test_text_encoded_in_parts_equals_text_encoded_whole(text, most):
    parts = [PARTS.encode(p) for p in PARTS.halve(text, most)]
    assert PARTS.concatenate(parts).tolist() == ids(text)


def test_unsplit_runs_are_joined_exactly():
    rng = random.Random(4)
    for letters in ("a", "ab", "abcdefghijklmnop", "日本語", "!?", "0123456789", " "):
        text = "".join(rng.choices(letters, k=5000))
        parts = [PARTS.encode(p) for p in PARTS.halve(text, 300)]
        assert PARTS.concatenate(parts).tolist() == ids(text), letters


def test_documents_round_trip(spark):
    rows = [*documents(), *[(r[0] + 1000, *r[1:]) for r in odd_documents()[:14]]]
    found = encode_documents(spark.createDataFrame(rows, SCHEMA), SPEC, leaf_chars=50).collect()
    text = {r[0]: r[1] or "" for r in rows}
    assert len(found) == len(rows)
    for r in found:
        got = np.frombuffer(r.ids, "<u4")
        assert got.tolist() == ids(text[r.doc_id])
        assert PARTS.decode(got) == text[r.doc_id]
