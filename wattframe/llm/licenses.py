"""License notices in documents: named licenses, and text close to known notices.

Named licenses are places where a phrase's words stand consecutively. Known notices are
found by an exact set-similarity join between blocks of text and notice templates: a block
matches when it holds enough of the template's distinct words. Words are ordered from rare
to common over all documents, so a block has to share one of a template's rarest words to
be looked at, and its number and order of known words rule out most others.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening words of each paragraph of well-known public license notices, and the label each gives.
TEMPLATES = {
    "licensed under the apache license version 2 0": "apache",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and": "mit",
    "released under the mit license": "mit",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
    "you may not use this file except in compliance with the license you may obtain a copy of": "apache",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on": "apache",
    "this program is distributed in the hope that it will be useful but without any warranty without even": "gpl",
    "you should have received a copy of the gnu general public license along with this program": "gpl",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions": "mit",
    "the software is provided as is without warranty of any kind express or implied including but not limited": "mit",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following": "bsd",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following": "bsd",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse": "bsd",
    "this software is provided by the copyright holders and contributors as is and any express or implied": "bsd",
    "if a copy of the mpl was not distributed with this file you can obtain one at": "mpl",
}
#: Share of a template's distinct words that a block must hold.
CONTAINMENT = 0.9
#: What stands between words, in text whose A to Z are in lower case.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(docs: DataFrame) -> DataFrame:
    """`doc_id`, a hash that tells rows of one id apart, the words spaced out, and as an array."""
    # Lower case changes no ASCII letter but A to Z, and makes none but k, of the Kelvin sign.
    text = F.lower(F.replace(F.coalesce("text", F.lit("")), F.lit("K"), F.lit("å")))
    spaced = F.trim(F.regexp_replace(text, BETWEEN, " "))
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), spaced.alias("spaced"))
            .withColumn("words", F.when(F.col("spaced") == "", F.array().cast("array<string>"))
                        .otherwise(F.split("spaced", " "))))


def _places(phrase: str) -> Column:
    """Positions where the phrase's words stand; nothing is searched where it does not occur."""
    wanted = phrase.split(" ")
    starts = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.slice(
        "words", i + 1, F.lit(len(wanted))) == F.array(*map(F.lit, wanted)))
    held = F.concat(F.lit(" "), "spaced", F.lit(" ")).contains(f" {phrase} ")
    return F.when(held, starts).otherwise(F.array().cast("array<int>"))


def _rare_first(words: DataFrame, known: list[str]) -> list[str]:
    """The templates' words, from the one in the fewest documents to the most common."""
    found = words.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, known)))).alias("word"))
    counts = {r.word: r["count"] for r in found.groupBy("word").count().collect()}  # template words only
    return sorted(known, key=lambda w: (counts.get(w, 0), w))


def notices(docs: DataFrame, templates: dict[str, str] = TEMPLATES,
            containment: float = CONTAINMENT) -> DataFrame:
    """Every block of text that holds `containment` of a template's distinct words.

    Blocks are runs of words, twice the longest template and overlapping by half. One row per
    block and template: `doc_id`, `text_hash`, `first` word of the block, `label`, `share`.
    """
    words = _words(docs)
    order = _rare_first(words, sorted({w for t in templates for w in t.split()}))
    rank = {w: k for k, w in enumerate(order)}
    index, rare = [], set()
    for text, label in templates.items():
        ranks = sorted({rank[w] for w in text.split()})
        need = ceil(containment * len(ranks) - 1e-9)
        for at, r in enumerate(ranks[:len(ranks) - need + 1]):
            index.append((r, at, ranks, need, label))
            rare.add(order[r])
    index = docs.sparkSession.createDataFrame(
        index, "rank int, at int, template array<int>, need int, label string")
    step = max(len(t.split()) for t in templates)
    known = F.array(*map(F.lit, order))
    blocks = (words.filter(F.arrays_overlap("words", F.array(*map(F.lit, sorted(rare)))))
              .select("doc_id", "text_hash", "words",
                      F.explode(F.sequence(F.lit(0), F.size("words") - 1, F.lit(step))).alias("first"))
              .select("doc_id", "text_hash", "first", F.array_sort(F.transform(
                  F.array_intersect(F.slice("words", F.col("first") + 1, F.lit(2 * step)), known),
                  lambda w: (F.array_position(known, w) - 1).cast("int"))).alias("block")))
    before = F.least("at", "block_at")
    after = F.least(F.size("template") - F.col("at"), F.size("block") - F.col("block_at"))
    held = F.size(F.array_intersect("block", "template"))
    return (blocks.select("*", F.posexplode("block").alias("block_at", "rank"))
            .join(F.broadcast(index), "rank")
            .filter((F.size("block") >= F.col("need")) & (before + after >= F.col("need")))
            .filter(held >= F.col("need"))
            .select("doc_id", "text_hash", "first", "label", (held / F.size("template")).alias("share"))
            .distinct())


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licenses named in each whole text, and notices close to known ones.

    Returns `doc_id`, `n_words`, `n_base` (places of phrases), `first_word` and `last_word` (the
    smallest and largest of them, null without any), `base_labels`, `labels` (with those of
    notices; comma-joined) and `score`, 1 for a named license, else the largest share of a
    template found, or 0. Null and empty texts have no words. Only `doc_id` and `text` are read.
    """
    found = notices(docs).groupBy("doc_id", "text_hash").agg(
        F.collect_set("label").alias("more"), F.max("share").alias("share"))
    found = found.toDF("found_id", "found_hash", "more", "share")
    named = [F.when(F.size(f"at_{label}") > 0, F.lit(label)) for label in PHRASES.values()]
    base = (_words(docs).select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"),
                                *[_places(p).alias(f"at_{label}") for p, label in PHRASES.items()])
            .select("doc_id", "text_hash", "n_words", F.array_compact(F.array(*named)).alias("base"),
                    F.concat(*[f"at_{label}" for label in PHRASES.values()]).alias("places")))
    joined = base.join(found, F.col("doc_id").eqNullSafe(F.col("found_id"))
                       & F.col("text_hash").eqNullSafe(F.col("found_hash")), "left")
    both = F.array_union("base", F.coalesce("more", F.array().cast("array<string>")))
    return joined.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(both), ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def scan_licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses in the `documents` table."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
