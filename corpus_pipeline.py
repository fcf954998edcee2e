"""Prepare a text corpus for training: four stages, each reading what the last one kept.

Documents without a recognised language go, then those of poor quality, then all but one of
each group of near copies. What is left is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.bpe import read_tokenizer
from wattframe.llm.jaccard import near_duplicates
from wattframe.llm.language import NO_LANGUAGE, fit_languages, has_letters, language_of
from wattframe.llm.packing import pack_documents
from wattframe.llm.quality import fit_quality, quality_of
from wattframe.llm.staging import numbered, picked, staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is recognised: null texts and those without letters.

    Where no document names its language there is none to learn, and the same documents go.
    """
    model = fit_languages(docs)
    if not model.names:
        return docs.filter(has_letters())
    found = language_of(model, spark)
    return docs.filter(found["lang_pred"] != NO_LANGUAGE)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is more likely poor than good, as the `labels` table marks it."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(quality_of(model, spark) >= 0.5)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies (five-word shingles, 80 % alike) keep one row.

    It is the one with the smallest `doc_id`, of several the first row; a row without `doc_id`
    stays only if all of its group lack one. Ids need not be unique: groups are of rows.
    """
    rows = numbered(docs, "row_number")
    groups = near_duplicates(rows.select(F.col("row_number").alias("doc_id"), "text"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_number"))
    kept = (rows.select("row_number", "doc_id")
            .join(groups.select(F.col("doc_id").alias("row_number"), "component_id"), "row_number")
            .groupBy("component_id").agg(first.alias("first")).select("first.row_number"))
    return picked(rows, F.col("row_number"), kept).select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into sequences of 2048 tokens, similar ones side by side."""
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near copies", keep_one_of_near_copies),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
