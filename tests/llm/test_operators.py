import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import SCHEMA, documents, row, words
from wattframe.llm.bpe import read_tokenizer
from wattframe.llm.components import connected_components
from wattframe.llm.fingerprints import Fingerprint, compare_fingerprints, edited, fingerprint
from wattframe.llm.language import fit_languages, identify_languages
from wattframe.llm.licenses import PHRASES, scan_licenses
from wattframe.llm.neighbours import nearest
from wattframe.llm.packing import hilbert_key, pack_documents
from wattframe.llm.quality import fit_quality, score_quality
from wattframe.llm.sharding import shard_documents
from wattframe.llm.toxicity import fit_toxicity, score_toxicity


@pytest.mark.parametrize("limit", [500, 3_000, 10 ** 9])
def test_shards_fit_their_limit_and_prefixes_cover_each_row_once(spark, limit):
    rows = documents(300, seed=2)
    found = shard_documents(spark.createDataFrame(rows, SCHEMA), limit).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    shards = {}
    for r in found:
        shards.setdefault(r.shard_id, []).append(r)
    for members in shards.values():
        size = sum(len(r.text.encode()) for r in members)
        assert size == members[0].shard_bytes and len(members) == members[0].shard_rows
        assert size <= limit or len(members) == 1
    names = sorted(shards)
    assert names == ["all"] if limit == 10 ** 9 else not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_fingerprints_ignore_order_and_follow_insertions():
    a, b, c = "one two three", "four five", "six"
    assert str(Fingerprint.of([a, b, c])) == str(Fingerprint.of([c, a, b])) != str(Fingerprint.of([a, b, b]))
    assert str(Fingerprint.of([a, b]) + Fingerprint.of([c]) - Fingerprint.of([b])) == str(Fingerprint.of([a, c]))
    assert str(Fingerprint.parse(str(Fingerprint.of([a])))) == str(Fingerprint.of([a]))


def test_likeness_of_a_text_that_repeats_one_word_pair():
    whole, half = (fingerprint("again " * n) for n in (40_000, 20_000))
    assert whole.likeness(half) == pytest.approx(0.8, abs=0.01)
    assert Fingerprint.parse(str(whole)).likeness(half) == whole.likeness(half)


def test_fingerprints_compare_with_the_next_document(spark):
    rows = documents(80)
    found = {r.doc_id: r for r in compare_fingerprints(spark.createDataFrame(rows, SCHEMA)).collect()}
    order = sorted(rows, reverse=True)
    for (doc, text, *_), (_, after, *_) in zip(order, order[1:] + order[:1]):
        assert found[doc].fingerprint == str(fingerprint(text))
        assert found[doc].edited_fingerprint == str(fingerprint(edited(text, after)))
        assert found[doc].near_next == fingerprint(text).likeness(fingerprint(after))


def test_hilbert_curve_visits_every_cell_by_unit_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_key(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packed_pieces_hold_every_token_once(spark):
    rows, tokenizer = documents(50), Tokenizer.from_str(read_tokenizer())
    found = pack_documents(spark.createDataFrame(rows, SCHEMA), read_tokenizer(), 64).collect()
    ids = {r[0]: [*tokenizer.encode(r[1], add_special_tokens=False).ids, 1] for r in rows}
    place = 0
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.sequence_id * 64 + r.offset == place and r.offset + r.length <= 64
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes()
        assert (r.ids, r.ids_crc32, r.doc_tokens) == (part, zlib.crc32(part), len(ids[r.doc_id]))
        place += r.length
    assert place == sum(map(len, ids.values()))


def test_licenses_equal_a_search_word_by_word(spark):
    rng = random.Random(6)
    bits = [*PHRASES, "GNU", "Licensed under the Apache v2 License, Version 2.0", "license", "CC-BY", "cc bye", "é"]
    rows = [row(k, " ".join(rng.choice(bits) if rng.random() < 0.3 else w for w in words(rng, count=30)))
            for k in range(60)]
    for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect():
        w = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", rows[r.doc_id][1].lower())
        at = [(k, label) for p, label in PHRASES.items() for k in range(len(w))
              if w[k:k + len(p.split())] == p.split()]
        assert (r.n_words, r.n_base, r.base_labels) == (len(w), len(at), ",".join(sorted({x for _, x in at})))
        assert (r.first_word, r.last_word) == ((min(at)[0], max(at)[0]) if at else (None, None))


def test_reworded_notice_is_found_without_its_phrase(spark):
    text = ("Permission is hereby granted, free of charge, to any person who obtains a copy of this software and "
            "associated files")
    found = scan_licenses(spark.createDataFrame([row(1, text), row(2, "free of charge to any person")], SCHEMA))
    assert {r.doc_id: (r.base_labels, r.labels, r.score > 0.9) for r in found.collect()} == {
        1: ("", "mit", True), 2: ("", "", False)}


def test_nearest_reaches_recall_and_breaks_ties_by_id(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((30, 16))
    data = centres[rng.integers(30, size=5000)] + rng.standard_normal((5000, 16)) / 3
    data[100:900] = data[100]  # copies
    rows = [(k, v.tolist()) for k, v in enumerate(data)]
    rows += [(6001, None), (6002, [0.0] * 16), (6003, [float("nan")] * 16), (6004, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest(table, table.filter("vec_id % 50 = 0"), 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r)
    hits = 0
    for q, got in found.items():
        scores = np.round(data @ data[q], 12)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(5000), -scores))[:10]
        assert [r["rank"] for r in got] == list(range(1, 11))
        assert np.allclose([r.score for r in got], [data[q] @ data[r.vec_id] for r in got], atol=1e-12)
        hits += len({*best.tolist()} & {r.vec_id for r in got})
        if 100 <= q < 900:
            assert [r.vec_id for r in got] == best.tolist()
    assert len(found) == 100 and hits >= 0.9 * 1000


def test_nearest_where_the_first_rows_are_unlike_the_rest(spark):
    rng = np.random.default_rng(2)
    data = rng.standard_normal((6000, 12))
    data[:1500] = 9 + rng.standard_normal((1500, 12)) / 1000
    data[1500:, 0] -= 9
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(data)], "vec_id long, embedding array<double>")
    hits, asked = 0, range(1500, 6000, 50)
    found = nearest(table, table.filter("vec_id >= 1500 and vec_id % 50 = 0"), 10).collect()
    for q in asked:
        scores = data @ data[q]
        scores[q] = -np.inf
        hits += len({*np.argsort(-scores)[:10].tolist()} & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 0.9 * 10 * len(asked)


def test_nearest_finds_k_rows_beyond_a_small_leaf(spark):
    rng = np.random.default_rng(3)
    data = rng.standard_normal((3000, 8)) / 100 + np.eye(8)[0]
    data[:6] = -np.eye(8)[0] + rng.standard_normal((6, 8)) / 100  # few rows far from all others
    rows = [(k, v.tolist()) for k, v in enumerate(data)] + [(0, data[0].tolist())] * 30
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest(table, table.filter("vec_id < 6"), 20).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(6), 20)


def test_nearest_on_few_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [9.0, 1.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in nearest(table, table.filter("vec_id = 0")).collect()] == [
        (0, 1, 2, 9.0), (0, 2, 1, 0.5)]
    assert nearest(table.limit(0), table.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    order = random.Random(3).sample(range(200), 200)
    links = [*zip(order, order[1:]), (500, 501), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500}


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(8)
    spoken = {"aa": "abcdef", "bb": "defghi", "cc": "éßxyz"}
    make = lambda lang: " ".join(words(rng, spoken[lang], 80))
    rows = [row(k, make(lang), lang) for k in range(40) for lang in spoken]
    test = [row(k, make(lang), None, lang) for k, lang in enumerate([*spoken] * 10)]
    model = fit_languages(spark.createDataFrame(rows, SCHEMA))
    found = identify_languages(spark.createDataFrame(test, SCHEMA), model).collect()
    assert all(r.lang_pred == test[r.doc_id][3] for r in found)
    mixed = model.shares(make("aa") + " " + make("cc"))
    assert set(mixed) == {"aa", "cc"} and all(0.3 < v < 0.7 for v in mixed.values())


def test_quality_learned_from_good_and_unlabelled_texts(spark):
    rng = random.Random(10)
    good = lambda: ". ".join(" ".join(words(rng, count=9)).capitalize() for _ in range(6)) + "."
    bad = lambda: rng.choice([" ".join(words(rng, count=3) * 20), " | ".join(words(rng, count=50)), good().upper() + "!!!"])
    rows = [row(k, good() if k % 4 else bad()) for k in range(800)]
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(0, 400)], "doc_id long, quality int")
    docs = spark.createDataFrame(rows, SCHEMA)
    found = score_quality(docs, fit_quality(docs, labels)).filter("doc_id >= 400").collect()
    assert sum(r.predicted == (r.doc_id % 4 > 0) for r in found) >= 0.97 * len(found)


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(12)
    rude = ["grumpf", "blarg", "snorkel"]  # stand-ins for insults
    rows = [row(k, " ".join([*words(rng, count=40), *([rng.choice(rude) + rng.choice(["", "s", "est"])] if k % 5 == 0 else [])]))
            for k in range(2000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(1500)], "doc_id long, toxic int")
    found = score_toxicity(docs, fit_toxicity(docs, labels)).filter("doc_id >= 1500").collect()
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in found) >= 0.97 * len(found)


@pytest.mark.parametrize("scale", [1e-7, 1.0, 1e7])
def test_neighbours_do_not_depend_on_the_scale_of_vectors(spark, scale):
    rng = np.random.default_rng(8)
    points = rng.normal(size=(500, 8))
    points[7] = points[5]  # equal vectors tie, and the smaller id comes first
    df = spark.createDataFrame([(k, [float(x) * scale for x in p]) for k, p in enumerate(points)],
                               "vec_id long, embedding array<double>")
    found = nearest(df, df.filter("vec_id = 1"), k=499, recall=1.0).orderBy("rank").collect()
    exact = (points * points[1]).sum(axis=1)
    assert [r.vec_id for r in found] == [k for k in np.lexsort((range(500), -exact)).tolist() if k != 1]
