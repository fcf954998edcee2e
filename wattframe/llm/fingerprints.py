"""Fingerprints that follow a document through edits, without its text being hashed again.

A text is a multiset of paragraphs. Each paragraph is hashed to a wide vector, and the
fingerprint is the sum of these vectors, lane by lane, modulo powers of two. So the order
of paragraphs does not matter, and a paragraph is inserted or deleted by adding or
subtracting its vector. The vector has two parts: lanes of 64 bits, hashed from the whole
paragraph, tell different texts apart; lanes of 32 bits, hashed from its word pairs,
show how alike two texts are.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.words import WordHashes, mix, spaced_words, windows

EXACT_LANES, ALIKE_LANES = 16, 256
_SEEDS = np.arange(1, EXACT_LANES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_HASHES = WordHashes()


class Fingerprint:
    """Sum of paragraph vectors. Fingerprints can be added and subtracted."""

    def __init__(self, exact: np.ndarray | None = None, alike: np.ndarray | None = None) -> None:
        self.exact = np.zeros(EXACT_LANES, np.uint64) if exact is None else exact
        self.alike = np.zeros(ALIKE_LANES, np.int32) if alike is None else alike

    def __add__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact + other.exact, self.alike + other.alike)

    def __sub__(self, other: Fingerprint) -> Fingerprint:
        return Fingerprint(self.exact - other.exact, self.alike - other.alike)

    def __str__(self) -> str:
        lanes = self.exact.astype("<u8").tobytes() + self.alike.astype("<i4").tobytes()
        return base64.b64encode(lanes).decode()

    @classmethod
    def of(cls, paragraphs: list[str]) -> Fingerprint:
        """Fingerprint of a multiset of paragraphs."""
        if not paragraphs:
            return cls()
        keys = np.fromiter((xxhash.xxh3_64_intdigest(p.encode("utf-8", "replace")) for p in paragraphs),
                           np.uint64, len(paragraphs))
        exact = mix(keys[:, None] ^ _SEEDS).sum(axis=0, dtype=np.uint64)
        pairs = mix(np.concatenate([windows(_HASHES.of(spaced_words(p)), 2) for p in paragraphs]))
        lanes = (pairs >> np.uint64(1)) % np.uint64(ALIKE_LANES)
        signs = 1.0 - 2.0 * (pairs & np.uint64(1)).astype(float)
        alike = np.bincount(lanes.astype(np.int64), signs, ALIKE_LANES)
        return cls(exact, alike.astype(np.int64).astype(np.int32))

    @classmethod
    def parse(cls, text: str) -> Fingerprint:
        lanes = base64.b64decode(text)
        return cls(np.frombuffer(lanes, "<u8", EXACT_LANES), np.frombuffer(lanes, "<i4", offset=8 * EXACT_LANES))

    def likeness(self, other: Fingerprint) -> float:
        """Estimated share of word pairs in common: 1 for equal texts, near 0 for unrelated ones."""
        if np.array_equal(self.exact, other.exact):
            return 1.0
        a, b = self.alike.astype(float), other.alike.astype(float)
        size = a @ a + b @ b
        return float(min(1.0, max(0.0, 2 * (a @ b) / size))) if size else 0.0


def fingerprint(text: str | None) -> Fingerprint:
    return Fingerprint.of((text or "").split("\n"))


def replaced(mark: Fingerprint, old: str, new: str) -> Fingerprint:
    """The fingerprint of `new`, given that of `old`: only paragraphs that differ are hashed."""
    before, after = old.split("\n"), new.split("\n")
    same = next((k for k, (a, b) in enumerate(zip(before, after)) if a != b), min(len(before), len(after)))
    return mark - Fingerprint.of(before[same:]) + Fingerprint.of(after[same:])


def with_next(docs: DataFrame, partitions: int) -> DataFrame:
    """Deal documents out by ranges of `doc_id`, each range followed by the first row after it.

    Columns `part`, `extra`, `doc_id`, `text`, sorted so that within a part every row that is
    not extra is followed by the next document in descending order of id. After the last
    document comes the first. Every text is moved once.
    """
    spark = docs.sparkSession
    kind = dict(docs.dtypes)["doc_id"]
    rows = docs.select(F.coalesce("doc_id", F.lit(-2 ** 63)).cast("long").alias("at"),
                       F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    shares = [k / partitions for k in range(1, partitions)]
    bounds = np.unique(rows.approxQuantile("at", shares, 0.2 / partitions) if shares else []).astype(np.int64)
    shared = spark.sparkContext.broadcast(bounds)

    @F.pandas_udf("int")
    def part_of(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(shared.value, at.to_numpy(np.int64), side="right"))

    tops = (rows.select("at", part_of("at").alias("part")).groupBy("part").agg(F.max("at").alias("top"))
            .orderBy("part").collect())  # one row per range
    follows = {r.top: tops[(k + 1) % len(tops)].part for k, r in enumerate(tops)}
    follows = spark.sparkContext.broadcast(follows)

    @F.pandas_udf("array<int>")
    def parts_of(at: pd.Series) -> pd.Series:
        own = np.searchsorted(shared.value, at.to_numpy(np.int64), side="right")
        return pd.Series([[p, follows.value[a]] if a in follows.value else [p] for a, p in zip(at, own)])

    return (rows.withColumn("parts", parts_of("at"))
            .select("at", "doc_id", "text", F.posexplode("parts").alias("extra", "part"))
            .repartition(partitions, "part")
            .sortWithinPartitions("part", "extra", F.desc("at"), "text")
            .select("part", "extra", F.col("doc_id").cast(kind).alias("doc_id"), "text"))


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the start of the following one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    last = None
    for batch in batches:
        done = []
        for part, extra, doc, text in zip(batch["part"], batch["extra"], batch["doc_id"], batch["text"]):
            mark = fingerprint(text)
            if last and last[0] == part:
                _, old_doc, old, old_mark = last
                new = edited(old, text)
                new_mark = replaced(old_mark, old, new)
                done.append((old_doc, len(old), hashlib.sha256(new.encode("utf-8", "replace")).hexdigest(),
                             str(old_mark), str(new_mark), old_mark.likeness(new_mark), old_mark.likeness(mark)))
            last = None if extra else (part, doc, text, mark)
        yield pd.DataFrame(done, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint",
                                          "edited_fingerprint", "near_edited", "near_next"])


def compare_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edit of it, and compare them with the next document.

    The edit replaces the text's last half by the start of the next document, in descending
    order of `doc_id`. Returns `doc_id`, `n_chars`, `edited_sha256`, `fingerprint`,
    `edited_fingerprint`, and the likeness of the text's fingerprint to the edit's
    (`near_edited`) and to the next document's (`near_next`). A null text counts as empty,
    a null id as the smallest, rows with one id stand in order of their text, and a single
    document is its own next one. `doc_id` is an integer; other columns are not read.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = dict(docs.dtypes)["doc_id"]
    if docs.isEmpty():
        partitions = 1
    return with_next(docs, partitions).mapInPandas(
        _compare, f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double")


def compare_fingerprints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the `documents` table and of an edit of each text."""
    return compare_fingerprints(spark.read.parquet(f"{folder}/documents.parquet"))
