import random

import numpy as np
import pytest

from tests.llm.corpus import SCHEMA, documents, row, words
from wattframe.llm import jaccard


def brute_force(rows, size, percent):
    """Smallest reachable id of every document, comparing each pair."""
    sets, group = {}, {}
    for doc, text, *_ in rows:
        w = text.encode().lower().split()
        sets[doc] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
        group[doc] = doc
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a], changed = group[b], True
    return {d: (len(sets[d]), group[d]) for d in sets}


def near_copies(seed):
    """One text with each word in turn changed, and chains of growing texts."""
    rng = random.Random(seed)
    base = words(rng, count=70)
    out = [" ".join(base)]
    for _ in range(40):
        w = list(base)
        for _ in range(rng.randint(1, 3)):
            w[rng.randrange(len(w))] = "x" + str(rng.randrange(10 ** 6))
        out.append(" ".join(w))
    out += [" ".join(base[:k]) for k in range(1, 70, 2)]
    return [row(len(out) - k, t) for k, t in enumerate(out)]


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (1, 60)])
@pytest.mark.parametrize("rows", [documents(90, seed=3), near_copies(5)], ids=["mixed", "near copies"])
def test_groups_equal_those_of_all_pairs(spark, rows, size, percent):
    found = jaccard.near_duplicates(spark.createDataFrame(rows, SCHEMA), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, size, percent)


def test_any_boundary_finds_the_same_groups(spark, monkeypatch):
    rows = documents(60, seed=9)
    for boundary in (1, 6, 14):
        monkeypatch.setattr(jaccard, "choose_boundary", lambda *_: boundary)
        found = jaccard.near_duplicates(spark.createDataFrame(rows, SCHEMA), 2, 80).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows, 2, 80)


def test_parities_never_claim_more_than_the_difference():
    rng = np.random.default_rng(4)
    pool = rng.integers(0, 2 ** 63, 3000).astype(np.uint64)
    for _ in range(200):
        a, b = (np.unique(rng.choice(pool, rng.integers(0, 1500))) for _ in range(2))
        least = jaccard.least_difference(jaccard.parities(a), jaccard.parities(b))
        assert least <= len(np.setxor1d(a, b))
    assert jaccard.least_difference(jaccard.parities(pool[:900]), jaccard.parities(pool[1000:1900])) > 400


def test_picked_documents_hold_all_that_are_wanted(spark):
    docs = spark.range(-3000, 3000).selectExpr("id as doc_id", "'x' as text")
    picked = {r.doc_id for r in jaccard._picked(docs, docs.filter("doc_id % 7 = 0").select("doc_id")).collect()}
    assert {k for k in range(-3000, 3000) if k % 7 == 0} <= picked and len(picked) < 900
