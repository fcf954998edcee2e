"""Toxic documents, by logistic regression over hashed word n-grams and skip-grams.

The weights are learned by FTRL-Proximal: every coordinate has its own rate, and an L1
penalty keeps all but the telling ones at zero, so few weights travel to the executors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.words import WordHashes, mix, plain_words, windows

#: Most labelled documents (about) that the weights are fitted on.
SAMPLE_DOCUMENTS = 20_000
FEATURE_BITS, EPOCHS = 22, 6
ALPHA, BETA, L1, L2 = 1.0, 1.0, 8.0, 0.1
#: Bytes of a word's start that count as its stem, for languages that inflect or compound.
STEMS = (5, 6, 7, 8)
TOXIC_FROM = 0.3


def features(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Distinct hashed words and their stems, word pairs and pairs with one word skipped."""
    words = plain_words(text)
    h, distinct = hashes.of(words), set(words)
    stems = [hashes.of([w[:n] + b"*" for w in distinct if len(w) > n]) for n in STEMS]
    found = [mix(h), *stems, windows(h, 2) if len(h) > 1 else h[:0],
             mix(h[2:] * np.uint64(3) ^ mix(h[:-2])) if len(h) > 2 else h[:0]]
    return np.unique(np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def ftrl(rows: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Coordinates with a weight, their weights, and the bias."""
    size = 1 << FEATURE_BITS
    z, n, bias, bias_n = np.zeros(size), np.zeros(size), 0.0, 1.0
    rng = np.random.default_rng(7)

    def weights(at):
        return np.where(np.abs(z[at]) <= L1, 0.0,
                        -(z[at] - np.sign(z[at]) * L1) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(EPOCHS):
        for k in rng.permutation(len(rows)):
            at = rows[k]
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -30, 30))) - labels[k]
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope * slope
            bias_n += slope * slope
            bias -= ALPHA * slope / np.sqrt(bias_n)
    kept = np.flatnonzero(np.abs(z) > L1)
    return kept, weights(kept), float(bias)


class ToxicityModel:
    """Sparse weights of hashed features."""

    def __init__(self, at: np.ndarray, weights: np.ndarray, bias: float) -> None:
        self.at, self.weights, self.bias = at, weights, bias

    def score(self, text: str | None, hashes: WordHashes) -> float:
        found = features(text, hashes)
        total = self.bias
        if len(self.at) and len(found):
            place = np.minimum(np.searchsorted(self.at, found), len(self.at) - 1)
            total += self.weights[place[self.at[place] == found]].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Fit on about `sample` labelled documents (`toxic` 0 or 1), drawn by a hash of their id.

    The fit runs in one task over that bounded sample. Without labels every text scores 0.
    """
    known = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    count = known.count()
    share = int((1 << 30) * min(1, sample / max(1, count)))
    drawn = F.broadcast(known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share))

    @F.pandas_udf("binary")
    def as_features(texts: pd.Series) -> pd.Series:
        hashes = WordHashes()
        return texts.map(lambda t: features(t, hashes).astype("<u4").tobytes())

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "x"])
        rows = [np.frombuffer(x, "<u4").astype(np.int64) for x in frame["x"]]
        at, weights, bias = ftrl(rows, frame["toxic"].to_numpy(float))
        return pd.DataFrame({"at": [at], "weights": [weights], "bias": [bias]})

    text = F.coalesce("text", F.lit("")).alias("text")
    found = (docs.select("doc_id", text).join(drawn, "doc_id").select("doc_id", "toxic", as_features("text").alias("x"))
             .withColumn("all", F.lit(0)).groupBy("all").applyInPandas(fit, "at array<long>, weights array<double>, bias double").first())
    if found is None:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -30.0)
    return ToxicityModel(np.array(found["at"], np.int64), np.array(found["weights"]), found["bias"])


def toxicity_of(model: ToxicityModel, spark: SparkSession, text: str = "text") -> Column:
    """Chance from 0 to 1 that a text is toxic."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        hashes = WordHashes()
        return pd.Series([shared.value.score(t, hashes) for t in texts], dtype=float)

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """`doc_id`, `score` and `predicted` (1 from a score of `toxic_from`) of every whole text.

    A null text counts as empty. Repeated rows give repeated results. Only `doc_id` and `text`
    are read.
    """
    return (docs.select("doc_id", toxicity_of(model, docs.sparkSession).alias("score"))
            .withColumn("predicted", (F.col("score") >= toxic_from).cast("int")))


def score_toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the `documents` table, learned from the labels of three quarters of it.

    A quarter of the documents, by a checksum of their id, is held out from learning.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_toxicity(docs.filter(~held_out), labels.filter(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
