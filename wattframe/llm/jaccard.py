"""Near-duplicate documents by the Jaccard similarity of their word shingles.

A size-aware join. Small sets enumerate fixed-size subsets: two linked sets share one.
Large sets are looked up in inverted lists of their rarest shingles: two linked sets meet
in one. The size that parts small from large is the one with the least estimated cost.

Documents with equal sets are one class and take part once. Within a list, every set is
first held against one lead; sets that this already connects need no further comparison,
so a group of near copies costs about as many comparisons as it has members. The pairs
that are still open are then compared, so no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.components import connected_components
from wattframe.llm.staging import picked, staged
from wattframe.llm.words import WordHashes, mix, slices, spaced_words, windows

#: Counters that estimate how common a shingle is. They only order shingles: collisions
#: cost comparisons, never links.
CELLS, BLOCKS = 1 << 18, 16
#: Cost of a posting in an inverted list, in subset keys.
POSTING_COST = 4
#: Sizes for which enumerating subsets is considered.
SUBSET_SIZES = 40
#: Cells for each document that is picked before sets are moved, one bit each, and most cells.
#: A document picked in error only costs its move and comparisons.
CELLS_EACH, MOST_CELLS = 16, 1 << 31


def shingle_set(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; a shorter text is one shingle."""
    return np.unique(windows(hashes.of(spaced_words(text)), size))


def parities(shingles: np.ndarray) -> bytes:
    """One bit per cell, at least as many cells as shingles: whether it holds an odd number."""
    cells = 1 << max(6, int(len(shingles)).bit_length())
    held = np.bincount((shingles % np.uint64(cells)).astype(np.int64), minlength=cells)
    return np.packbits((held & 1).astype(np.uint8), bitorder="little").tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """A number of shingles that the sets behind two parities differ in at least.

    A shingle that both sets hold changes the same bit in both, so every unequal bit needs a
    shingle of its own. The wider parities are folded to the width of the narrower.
    """
    a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    width = min(len(a), len(b))
    a, b = (np.bitwise_xor.reduce(x.reshape(-1, width), axis=0) for x in (a, b))
    return int(np.bitwise_count(a ^ b).sum())


def least_overlap(percent: int, a: int, b: int) -> int:
    """Smallest common size at which sets of sizes a and b reach the similarity."""
    return -(-percent * (a + b) // (100 + percent))


def rarest(percent: int, n: int) -> int:
    """How many of a set's rarest shingles hold at least one that every partner has."""
    return n - -(-percent * n // 100) + 1


def subset_sizes(percent: int, n: int, boundary: int) -> list[int]:
    """Sizes of the subsets that a set of n enumerates to meet partners below the boundary."""
    smallest = -(-percent * n // 100)
    return sorted({least_overlap(percent, m, m) for m in range(smallest, min(n, boundary - 1) + 1)})


def choose_boundary(percent: int, sets_by_size: dict[int, int]) -> int:
    """The size below which subsets are enumerated: the one with the least estimated keys."""
    def cost(boundary: int) -> int:
        total = 0
        for n, count in sets_by_size.items():
            total += count * sum(comb(n, c) for c in subset_sizes(percent, n, boundary))
            if n >= boundary:
                total += count * POSTING_COST * rarest(percent, n)
        return total
    return min(range(1, SUBSET_SIZES), key=cost)


def _profile(size: int):
    """Size and digest of each set, and how often each cell of shingles occurs."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, counts = WordHashes(), np.zeros(CELLS, np.int64)
        for batch in slices(batches):
            sets = [shingle_set(t, size, hashes) for t in batch["text"]]
            cells = (np.concatenate([*sets, np.zeros(0, np.uint64)]) % np.uint64(CELLS)).astype(np.int64)
            counts += np.bincount(cells, minlength=CELLS)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                                "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                                "block": -1, "counts": None})
        if counts.any():
            yield pd.DataFrame({"doc_id": None, "n_shingles": 0, "digest": None, "block": range(BLOCKS),
                                "counts": [c.astype("<i8").tobytes() for c in np.split(counts, BLOCKS)]})
    return run


def _summed(frame: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros(CELLS // BLOCKS, np.int64)
    for c in frame["counts"]:
        total += np.frombuffer(c, "<i8")
    return frame.head(1).assign(counts=[total.astype("<i8").tobytes()])


def _keys(size: int, percent: int, boundary: int, counts):
    """Keys under which a set can meet its partners: rare shingles first, then subsets."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, common = WordHashes(), counts.value
        for batch in slices(batches):
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                s = shingle_set(text, size, hashes)
                n, lists, subsets = len(s), s[:0], []
                if n >= boundary:
                    order = np.lexsort((s, common[(s % np.uint64(CELLS)).astype(np.int64)]))
                    lists = s[order[:rarest(percent, n)]]
                if n and n * percent <= 100 * (boundary - 1):
                    parts = mix(s)
                    for c in subset_sizes(percent, n, boundary):
                        left_out = np.array([parts[list(x)].sum(dtype=np.uint64)
                                             for x in combinations(range(n), n - c)], np.uint64)
                        subsets.append(mix(parts.sum(dtype=np.uint64) - left_out + np.uint64(c)))
                keys = np.concatenate([lists, *subsets]).view(np.int64)
                rows.append((doc, n, len(lists), keys, parities(s)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "n_lists", "keys", "parities"])
    return run


def _fits(percent: int, n_a: str, at_a: str, n_b: str, at_b: str) -> Column:
    """Length and position filter: whether what follows the common key can suffice."""
    n_a, at_a, n_b, at_b = map(F.col, (n_a, at_a, n_b, at_b))
    possible = F.least(n_a - at_a, n_b - at_b)
    return possible * (100 + percent) >= (n_a + n_b) * percent


def _alike(pairs: DataFrame, keyed: DataFrame, percent: int) -> DataFrame:
    """The pairs `a`, `b` that may reach the similarity by the parities of their sets."""
    @F.pandas_udf("boolean")
    def possible(n: pd.Series, a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([least_difference(x, y) * (100 + percent) <= both * (100 - percent)
                          for both, x, y in zip(n, a, b)], dtype=bool)

    sketches = _picked(keyed.select("doc_id", "n", "parities"), pairs.select(F.explode(F.array("a", "b"))))
    return (pairs.join(sketches.toDF("a", "n_a", "parities_a"), "a")
            .join(sketches.toDF("b", "n_b", "parities_b"), "b")
            .filter(possible(F.col("n_a") + F.col("n_b"), "parities_a", "parities_b")).select("a", "b"))


def _picked(df: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of documents whose id is in `ids`, and few others, without moving any text."""
    cells = min(MOST_CELLS, CELLS_EACH * max(1 << 16, ids.count()))
    cell = lambda c: F.pmod(F.xxhash64(c), F.lit(cells))
    return picked(df, cell("doc_id"), ids.select(cell(ids.columns[0]).alias("cell")))


def _linked(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs `a`, `b` whose sets reach the similarity, by comparing the whole sets."""
    @F.pandas_udf("binary")
    def as_set(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for batch in texts:
            yield batch.map(lambda t: shingle_set(t, size, hashes).tobytes())

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pd.Series(out, dtype=bool)

    ids = pairs.select(F.explode(F.array("a", "b")))
    sets = staged(_picked(docs, ids).select("doc_id", as_set("text").alias("shingles")), "sets")
    return (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .filter(similar("set_a", "set_b")).select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of `percent` or more.

    Returns `doc_id`, `n_shingles` and `component_id`, the smallest `doc_id` reachable over
    links, the document's own included. A null, empty or blank text has no shingles and no
    links. A row without `doc_id` keeps null ids. Only `doc_id` and `text` are read.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    kind = dict(docs.dtypes)["doc_id"]
    profile = staged(docs.mapInPandas(_profile(shingle_words), f"doc_id {kind}, n_shingles long, "
                                      "digest binary, block int, counts binary")
                     .withColumn("part", F.floor(F.spark_partition_id() / 256)), "profile")
    blocks = profile.filter("block >= 0").select("block", "part", "counts")
    for keys in (["block", "part"], ["block"]):  # two steps, so that no task gathers all parts
        blocks = blocks.groupBy(*keys).applyInPandas(_summed, blocks.schema)
    counts = np.zeros((BLOCKS, CELLS // BLOCKS), np.int64)
    for row in blocks.toLocalIterator():
        counts[row.block] = np.frombuffer(row.counts, "<i8")
    shared = spark.sparkContext.broadcast(counts.ravel())

    sets = profile.filter("block < 0").select("doc_id", "n_shingles", "digest")
    classes = sets.filter("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"))
    classes = staged(classes, "classes")
    small = classes.filter(F.col("n") <= SUBSET_SIZES).groupBy("n").count().collect()  # a row per size
    boundary = choose_boundary(percent, {r.n: r["count"] for r in small})

    # A copy that is picked with its class only joins the group that it belongs to.
    firsts = _picked(docs, classes.select("first_id"))
    keyed = firsts.mapInPandas(_keys(shingle_words, percent, boundary, shared),
                             f"doc_id {kind}, n int, n_lists int, keys array<long>, parities binary")
    keyed = staged(keyed.filter("n > 0"), "keys")
    lists = (keyed.select("doc_id", "n", "n_lists", F.posexplode("keys").alias("at", "key"))
             .select("doc_id", "n", "key", F.when(F.col("at") < F.col("n_lists"), F.col("at"))
                     .otherwise(0).alias("at")))
    leads = (lists.groupBy("key").agg(F.count(F.lit(1)).alias("sets"),
                                      F.min(F.struct("at", "doc_id", "n")).alias("lead"))
             .filter("sets > 1").select("key", F.col("lead.doc_id").alias("lead"),
                                        F.col("lead.n").alias("lead_n"), F.col("lead.at").alias("lead_at")))
    shared_lists = staged(lists.join(leads, "key"), "lists")
    first = staged(shared_lists.filter((F.col("doc_id") != F.col("lead"))
                                       & _fits(percent, "n", "at", "lead_n", "lead_at"))
                   .select(F.least("doc_id", "lead").alias("a"), F.greatest("doc_id", "lead").alias("b"))
                   .distinct(), "pairs")
    alike = staged(_alike(first, keyed, percent), "alike")
    links = staged(_linked(alike, docs, shingle_words, percent), "links")
    labels = connected_components(links)

    # Lists whose sets are not all connected yet: compare what may still link two groups.
    member = (shared_lists.select("key", "doc_id", "n", "at")
              .join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    member = staged(member, "members")
    open_lists = (member.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                  .filter("low < high").select("key"))
    rest = member.join(open_lists, "key", "left_semi")
    other = rest.toDF(*[f"{c}_b" for c in rest.columns])
    pairs = (rest.join(other, (F.col("key") == F.col("key_b")) & (F.col("component") < F.col("component_b"))
                       & _fits(percent, "n", "at", "n_b", "at_b"))
             .select(F.least("doc_id", "doc_id_b").alias("a"), F.greatest("doc_id", "doc_id_b").alias("b"))
             .distinct().join(first, ["a", "b"], "left_anti"))
    pairs = staged(pairs, "pairs")
    alike = staged(_alike(pairs, keyed, percent), "alike")
    more = staged(_linked(alike, docs, shingle_words, percent), "links")
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    groups = (classes.join(labels.withColumnRenamed("node", "first_id"), "first_id", "left")
              .select("digest", F.coalesce("component", "first_id").alias("component_id")))
    return (sets.join(groups, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies in the `documents` table: three-word shingles, 90 % alike."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), 3, 90)
