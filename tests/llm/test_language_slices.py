"""Languages of long texts, worked through in slices; the texts are made up for the test."""

import numpy as np

from tests.llm.corpus import odd_documents
from wattframe.llm import language
from wattframe.llm.language import GRAM_BITS, LanguageModel, grams


def whole(text):
    return np.concatenate([np.zeros(0, np.int64), *grams(text)]).tolist()


def test_slices_change_neither_trigrams_nor_shares(monkeypatch):
    counts = np.random.default_rng(2).integers(0, 50, (1 << GRAM_BITS, 3)).astype(float)
    model = LanguageModel(["a", "b", "c"], counts)
    texts = [r[1] for r in odd_documents() if r[1]]
    before = [(whole(t), model.shares(t)) for t in texts]
    monkeypatch.setattr(language, "SLICE", 1000)
    monkeypatch.setattr(language, "STRETCHES", 10)
    for text, (found, shares) in zip(texts, before):
        assert whole(text) == found
        again = model.shares(text)
        assert list(again) == list(shares) and np.allclose(list(again.values()), list(shares.values()))
