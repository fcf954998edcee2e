"""Every corpus operator on odd rows, on an empty table and with clashing column names."""

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import SCHEMA, odd_documents
from wattframe.llm.bpe import digest_encodings, encode_documents, read_tokenizer
from wattframe.llm.fingerprints import compare_fingerprints
from wattframe.llm.jaccard import near_duplicates
from wattframe.llm.language import LanguageModel, fit_languages, identify_languages
from wattframe.llm.licenses import scan_licenses
from wattframe.llm.packing import pack_documents
from wattframe.llm.quality import fit_quality, score_quality
from wattframe.llm.sharding import shard_documents
from wattframe.llm.toxicity import fit_toxicity, score_toxicity

LABELS = "doc_id long, quality int, toxic int"


def labels(docs):
    rows = [(0, 1, 0), (3, 1, None), (5, None, 1), (7, 0, 1), (7, 0, 1), (1000, 1, 0)]
    return docs.sparkSession.createDataFrame(rows, LABELS)


OPERATORS = {
    "shards": shard_documents,
    "fingerprints": compare_fingerprints,
    "packing": lambda d: pack_documents(d, read_tokenizer()),
    "licenses": scan_licenses,
    "encoding": lambda d: digest_encodings(encode_documents(d, read_tokenizer()), read_tokenizer()),
    "near copies": near_duplicates,
    "quality": lambda d: score_quality(d, fit_quality(d, labels(d))),
    "language": lambda d: identify_languages(d, fit_languages(d)),
    "toxicity": lambda d: score_toxicity(d, fit_toxicity(d, labels(d))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_for_every_odd_row(spark, name):
    rows = odd_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    clashing = ("ids", "place", "score", "shard_id", "component_id", "text_hash", "n", "part", "cell", "row")
    docs = docs.withColumns({c: F.lit("kept") for c in clashing})
    found = OPERATORS[name](docs).select("doc_id").collect()
    assert {r.doc_id for r in found} == {r[0] for r in rows}
    if name != "packing":  # several pieces for long texts
        assert len(found) == len(rows)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_no_rows(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).collect() == []


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, fit_languages(docs)).collect()}
    assert {k for k, v in found.items() if v == ("und", 0.0)} == {0, 1, 2, 4, 5}
    assert isinstance(fit_languages(docs), LanguageModel)
