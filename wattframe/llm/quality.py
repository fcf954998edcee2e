"""Text quality, learned from trusted good documents and unlabelled ones.

Bad text comes in ever new forms, so none is taken as an example of it. The classifier
minimises the non-negative unbiased risk of positive-unlabelled learning: what unlabelled
text costs as negative, less the share of it that the class prior says is good.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.words import windows

#: Most rows (about) of each kind that the classifier is fitted on.
SAMPLE_POSITIVES, SAMPLE_UNLABELLED = 15_000, 30_000
HIDDEN, STEPS, RATE = 24, 1_500, 0.01

_BYTES = np.arange(256)
_SPACE = np.isin(_BYTES, list(b" \t\n\r\x0b\f"))
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_HIGH = _BYTES >= 128
_END = np.isin(_BYTES, list(b".,;:!?"))
_SIGN = (_BYTES > 32) & ~(_UPPER | _LOWER | _DIGIT | _HIGH | _END)
_KINDS = np.stack([_UPPER, _LOWER, _DIGIT, _HIGH, _END, _SIGN, _BYTES == 33, _BYTES == 10], axis=1).astype(float)
N_FEATURES = len(_KINDS.T) + 11


def features(text: str | None) -> np.ndarray:
    """Shares of kinds of characters and of repeated words, runs and lines."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return np.zeros(N_FEATURES, np.float32)
    codes = np.frombuffer(data, np.uint8)
    kinds = np.bincount(codes, minlength=256) @ _KINDS / len(data)
    # Only equality of the hashes counts, so they may differ from process to process.
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    edges = np.flatnonzero(np.diff(_SPACE[codes], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    sizes, first, last = ends - starts, codes[starts], codes[ends - 1]
    n, lines = len(words), data.split(b"\n")
    more = [np.log1p(n), sizes.mean() / 10, sizes.std() / 10, len(set(words)) / n,
            (h[1:] == h[:-1]).mean() if n > 1 else 0, len(np.unique(windows(h, 3))) / max(1, n - 2),
            len(set(lines)) / len(lines), _UPPER[first].mean(), _UPPER[last].mean(), _SIGN[last].mean(),
            _END[last].mean()]
    return np.array([*np.sqrt(kinds), *more], np.float32)


class QualityModel:
    """One hidden layer over scaled features; the output is the chance that a text is good."""

    def __init__(self, good: np.ndarray, unlabelled: np.ndarray, prior: float) -> None:
        """Fit with `prior`, the share of good texts among the unlabelled."""
        rng = np.random.default_rng(3)
        self.mean, self.scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
        self.weights = [rng.standard_normal((unlabelled.shape[1], HIDDEN)) / 4, np.zeros(HIDDEN),
                        rng.standard_normal(HIDDEN) / 4, np.zeros(1)]
        moved = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        for step in range(1, STEPS + 1):
            p = good[rng.integers(len(good), size=1024)]
            u = unlabelled[rng.integers(len(unlabelled), size=2048)]
            hidden, out = self._forward(np.concatenate([p, u]))
            chance = 1 / (1 + np.exp(-out))
            cost = np.logaddexp(0, out)  # of calling a text bad that is scored so
            negative = cost[len(p):].mean() - prior * cost[:len(p)].mean()
            as_negative = np.concatenate([-prior * chance[:len(p)] / len(p), chance[len(p):] / len(u)])
            as_positive = np.concatenate([prior * (chance[:len(p)] - 1) / len(p), np.zeros(len(u))])
            # A negative risk below zero is overfitting: step back from it.
            slope = as_positive + as_negative if negative >= 0 else -as_negative
            back = np.outer(slope, self.weights[2]) * (1 - hidden ** 2)
            x = self._scaled(np.concatenate([p, u]))
            slopes = [x.T @ back + 1e-4 * self.weights[0], back.sum(axis=0), hidden.T @ slope, slope.sum(keepdims=True)]
            for w, g, m in zip(self.weights, slopes, moved):
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.999 * m[1] + 0.001 * g * g
                w -= RATE * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.999 ** step)) + 1e-8)

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -6, 6)

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(self._scaled(x) @ self.weights[0] + self.weights[1])
        return hidden, np.clip(hidden @ self.weights[2] + self.weights[3], -30, 30)

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._forward(x)[1]))


def _features_of(text: str = "text") -> Column:
    @F.pandas_udf("array<float>")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(features)
    return run(text)


def fit_quality(docs: DataFrame, labels: DataFrame, positives: int = SAMPLE_POSITIVES,
                unlabelled: int = SAMPLE_UNLABELLED) -> QualityModel | None:
    """Fit on about so many good documents (`quality` 1 in `labels`) and others, drawn by hash.

    The class prior is the share of good documents among the labelled. None without any.
    """
    known = labels.filter(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = docs.select("doc_id", "text")
    count = rows.count()
    n_known, n_good = known.agg(F.count(F.lit(1)), F.sum("quality")).first()
    if not n_good or not count:
        return None
    draw = lambda most, of, seed: (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30))
                                   < int((1 << 30) * min(1, most / of)))
    good = F.broadcast(known.filter((F.col("quality") == 1) & draw(positives, n_good, 1)).select("doc_id"))
    collect = lambda df: np.stack([np.zeros(N_FEATURES, np.float32), *df.select(_features_of().alias("x")).toPandas()["x"]])[1:]
    good, other = collect(rows.join(good, "doc_id", "left_semi")), collect(rows.filter(draw(unlabelled, count, 2)))
    return QualityModel(good, other, n_good / n_known) if len(good) and len(other) else None


def quality_of(model: QualityModel | None, spark: SparkSession, text: str = "text") -> Column:
    """Chance from 0 to 1 that a text is good; 0.5 for all without a model."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if shared.value is None or not len(texts):
            return pd.Series(0.5, index=texts.index)
        return pd.Series(shared.value.scores(np.stack([features(t) for t in texts])))

    return score(text)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """`doc_id`, `score` and `predicted` (1 from a score of 0.5) of every whole text.

    A null text counts as empty. Repeated rows give repeated results. Only `doc_id` and `text`
    are read.
    """
    return (docs.select("doc_id", quality_of(model, docs.sparkSession).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def score_quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the `documents` table, learned from the labels of two thirds of it.

    A third of the documents, by a checksum of their id, is held out from learning.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_quality(docs.filter(~held_out), labels.filter(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
