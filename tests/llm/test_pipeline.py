"""Stages of the corpus pipeline on rows whose ids or languages are missing."""

import random

import pytest

from corpus_pipeline import keep_known_languages, keep_one_of_near_copies
from tests.llm.corpus import SCHEMA, odd_documents, row, words


@pytest.mark.parametrize("from_files", [False, True])
def test_one_row_of_each_group_stays_whatever_its_id(spark, scratch, from_files):
    rng = random.Random(4)
    alone, other, copied, near = (" ".join(words(rng)) for _ in range(4))
    rows = [row(None, alone), row(None, other), row(5, copied), row(5, copied), row(5, near),
            row(None, near + " more"), row(3, near + " again"), row(8, None), row(8, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    if from_files:
        docs.write.parquet(f"{scratch}/docs")
        docs = spark.read.parquet(f"{scratch}/docs")
    kept = keep_one_of_near_copies(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(map(str, spark.createDataFrame(
        [(None, alone), (None, other), (5, copied), (3, near + " again"), (8, None), (8, None)],
        "doc_id long, text string").collect()))


@pytest.mark.parametrize("labelled", [False, True])
def test_only_texts_without_letters_go_also_where_no_language_is_named(spark, scratch, labelled):
    rows = [(*r[:2], r[2] if labelled else None, *r[3:]) for r in odd_documents()]
    kept = keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), scratch).collect()
    assert sorted(r.doc_id for r in kept) == sorted(r[0] for r in rows if r[0] not in {0, 1, 2, 4, 5})
