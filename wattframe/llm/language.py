"""Languages of documents, also of those that mix several.

A text is a mixture: each short stretch is written in one language, and letter trigrams say
how likely each language makes it. Expectation-maximisation estimates the shares. A further
language is taken into the set only if the likelihood gains more than a penalty for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most documents (about) that each language's model is fitted on.
SAMPLE_DOCUMENTS = 2_000
GRAM_BITS = 16
#: Trigrams in a stretch, and the rounds of estimation.
STRETCH, ROUNDS = 32, 12
#: Characters of a text, and stretches, that are worked on at a time.
SLICE, STRETCHES = 1 << 18, 1 << 16
#: Tasks that count the trigrams of the sample.
SAMPLE_TASKS = 16
NO_LANGUAGE = "und"

_LETTER = np.array([chr(c).isalpha() for c in range(1 << 16)])


def grams(text: str) -> Iterator[np.ndarray]:
    """Hashed letter trigrams of the words of a text, a slice at a time; none without a letter."""
    text = text.lower()
    ahead, was_letter = np.array([32], np.uint32), text[-1:].isalpha()
    for start in range(0, len(text), SLICE):
        codes = np.frombuffer(text[start:start + SLICE].encode("utf-32-le", "replace"), "<u4")
        letter = np.ones(len(codes), bool)
        low = codes < len(_LETTER)
        letter[low] = _LETTER[codes[low]]
        if not low.all():
            letter[~low] = [chr(c).isalpha() for c in codes[~low]]
        kept = letter | np.concatenate([[was_letter], letter[:-1]])  # one sign after each word stands for all
        was_letter = letter[-1]
        end = [32] if start + SLICE >= len(text) else []
        codes = np.concatenate([ahead, np.where(letter, codes, 32)[kept], end]).astype(np.uint32)
        ahead = codes[-2:]
        if len(codes) > 2:
            mixed = (codes[:-2] * np.uint32(2654435761) + codes[1:-1] * np.uint32(2246822519)
                     + codes[2:] * np.uint32(3266489917))
            yield ((mixed ^ (mixed >> np.uint32(15))) * np.uint32(668265263) >> np.uint32(32 - GRAM_BITS)).astype(np.int64)


class LanguageModel:
    """Log-likelihoods of trigrams by language."""

    def __init__(self, names: list[str], counts: np.ndarray) -> None:
        self.names = names
        smooth = counts + 0.1
        self.logs = np.log(smooth / smooth.sum(axis=0)).astype(np.float32)

    def _likelihoods(self, text: str) -> list[np.ndarray]:
        """How likely each language makes each stretch of a text, the likeliest one being 1."""
        out, left = [], np.zeros(0, np.int64)

        def add(found: np.ndarray) -> None:
            fit = np.add.reduceat(self.logs[found], np.arange(0, len(found), STRETCH), axis=0)
            out.append(np.exp(fit - fit.max(axis=1, keepdims=True)))

        for found in grams(text):
            left = np.concatenate([left, found])
            whole = len(left) - len(left) % STRETCH
            if whole:
                add(left[:whole])
            left = left[whole:]
        if len(left):
            add(left)
        return [part for block in out for part in np.split(block, range(STRETCHES, len(block), STRETCHES))]

    def shares(self, text: str | None) -> dict[str, float]:
        """Languages of a text and their shares, the largest first."""
        likely = self._likelihoods(text) if text and self.names else []
        if not likely:
            return {}
        stretches = sum(map(len, likely))
        shares = np.full(len(self.names), 1 / len(self.names))
        for _ in range(ROUNDS):
            weights = (part * shares for part in likely)
            shares = sum((w / w.sum(axis=1, keepdims=True)).sum(axis=0) for w in weights) / stretches
        order = np.argsort(-shares, kind="stable")
        penalty, best, chosen = log(stretches + 1) + 3, -np.inf, 1
        for size in range(1, len(order) + 1):
            some = order[:size]
            mixtures = (part[:, some] @ (shares[some] / shares[some].sum()) for part in likely)
            gain = sum(np.log(np.maximum(m, 1e-300)).sum() for m in mixtures) - penalty * size
            if gain <= best:
                break
            best, chosen = gain, size
        kept = order[:chosen]
        return {self.names[k]: float(shares[k] / shares[kept].sum()) for k in kept}


def fit_languages(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Fit on about `sample` documents of each value of `lang`; null values are left out."""
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text", "doc_id")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}  # a row per language
    if not sizes:
        return LanguageModel([], np.zeros((1 << GRAM_BITS, 0)))
    shares = docs.sparkSession.createDataFrame([(k, min(1.0, sample / n)) for k, n in sizes.items()],
                                               "lang string, share double")
    drawn = (known.join(F.broadcast(shares), "lang")
             .filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < F.col("share") * (1 << 30)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                total = totals.setdefault(lang, np.zeros(1 << GRAM_BITS, np.int64))
                for found in grams(text):
                    total += np.bincount(found, minlength=len(total))
        yield pd.DataFrame([(k, v.astype("<i8").tobytes()) for k, v in totals.items()], columns=["lang", "counts"])

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, "<i8") for c in frame["counts"])
        return pd.DataFrame({"lang": frame["lang"][:1], "counts": [total.tobytes()]})

    kind = "lang string, counts binary"
    found = (drawn.select("lang", "text").repartition(SAMPLE_TASKS).mapInPandas(count, kind)
             .groupBy("lang").applyInPandas(add, kind).orderBy("lang").collect())
    counts = [np.frombuffer(r.counts, "<i8") for r in found]
    return LanguageModel([r.lang for r in found], np.stack(counts, axis=1).astype(float))


def language_of(model: LanguageModel, spark: SparkSession, text: str = "text") -> Column:
    """Struct of `lang_pred`, its share as `score`, and all `languages` found with their shares."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, languages array<string>, shares array<double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            found = shared.value.shares(t) or {NO_LANGUAGE: 0.0}
            rows.append((*next(iter(found.items())), list(found), list(found.values())))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "languages", "shares"])

    return predict(text)


def has_letters(text: str = "text") -> Column:
    """Whether a text has a letter of any script, which recognising a language takes."""
    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([t is not None and any(map(str.isalpha, t)) for t in texts], dtype=bool)

    return found(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`doc_id`, `lang_pred`, `score`, `languages` and `shares` of every whole text.

    A null text or one without a letter is `und` with score 0. Repeated rows give repeated
    results. Only `doc_id` and `text` are read.
    """
    return (docs.select("doc_id", language_of(model, docs.sparkSession).alias("found"))
            .select("doc_id", "found.*"))


def identify_languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the `documents` table, learned from three quarters of it.

    A quarter of the documents, by a checksum of their id, is held out from learning.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.filter(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score",
                                                  "languages", "shares")
