"""Packing documents into training sequences, similar documents side by side.

Each document's tokens give a hashed vector, projected to a few dimensions. A Hilbert
curve through that space puts similar documents near each other in one order, and the
sequences are cut from that order without gaps. Only the last one can need padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattframe.llm.bpe import codec, read_tokenizer
from wattframe.llm.staging import staged
from wattframe.llm.words import mix, slices

END_ID = 1
SEQUENCE = 2048
#: Buckets of the hashed vector, dimensions it is projected to, bits of each on the curve.
BUCKETS, DIMENSIONS, BITS = 512, 3, 10


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of integer points, one row each, `bits` per dimension.

    Undoes the curve's rotations from the coarsest bit down, then interleaves the Gray code.
    """
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            turned = (axis >> level) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] = np.where(turned, x[0] ^ low, x[0] ^ swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level) & 1
    return key


def _directions(seed: int = 11) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((BUCKETS, DIMENSIONS))


def _tokens(spec):
    """Ids of each document with the end id, and its hashed vector's projection."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, directions = codec(spec.value), _directions()
        bucket = (mix(np.arange(len(bpe.pieces), dtype=np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)
        pack = zstandard.ZstdCompressor(level=1)
        for batch in slices(batches):
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(bpe.encode(text) if text else np.zeros(0, "<u4"), END_ID).astype("<u4")
                vector = np.sqrt(np.bincount(bucket[ids], minlength=BUCKETS))
                at = vector @ directions / np.linalg.norm(vector)
                rows.append((doc, len(ids), pack.compress(ids.tobytes()), *at))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "ids", "x", "y", "z"])
    return run


def in_curve_order(tokens: DataFrame) -> DataFrame:
    """`row` and `begin` of each document: how many tokens stand before it on the curve."""
    n = int(tokens.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    axes = ("x", "y", "z")
    spread = tokens.agg(*[f(c).alias(f"{c}_{f.__name__}") for c in axes for f in (F.avg, F.stddev_pop)]).first()

    @F.pandas_udf("long")
    def key(x: pd.Series, y: pd.Series, z: pd.Series) -> pd.Series:
        cells = []
        for name, values in zip(axes, (x, y, z)):
            scaled = (values - spread[f"{name}_avg"]) / (spread[f"{name}_stddev_pop"] or 1)
            cells.append(((1 + np.tanh(scaled)) / 2 * (1 << BITS)).clip(0, (1 << BITS) - 1))
        return pd.Series(hilbert_key(np.stack(cells, axis=1), BITS))

    placed = (staged(tokens.select("row", "doc_id", "n", key(*axes).alias("key")), "keys")
              .repartitionByRange(n, "key", "doc_id", "row").sortWithinPartitions("key", "doc_id", "row")
              .select("row", "n", F.spark_partition_id().alias("part"),
                      F.monotonically_increasing_id().alias("place")))
    placed = staged(placed, "places")
    # One row per partition, so this window and broadcast stay small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.sum("n").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("inner", F.coalesce(F.sum("n").over(within), F.lit(0)))
            .join(F.broadcast(parts), "part").select("row", (F.col("base") + F.col("inner")).alias("begin")))


def _pieces(length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor()
        for batch in slices(batches):
            rows = []
            for doc, n, packed, begin in zip(batch["doc_id"], batch["n"], batch["ids"], batch["begin"]):
                ids, start = unpack.decompress(packed), 0
                while start < n:
                    sequence, offset = divmod(begin + start, length)
                    size = min(length - offset, n - start)
                    rows.append((doc, start, size, zlib.crc32(ids[4 * start:4 * (start + size)]), n,
                                 sequence, offset, ids[4 * start:4 * (start + size)]))
                    start += size
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                              "sequence_id", "offset", "ids"])
    return run


def pack_documents(docs: DataFrame, tokenizer_json: str, length: int = SEQUENCE) -> DataFrame:
    """Cut all documents, in curve order, into sequences of `length` tokens.

    One row per piece: `doc_id`, `start` and `length` within the document's ids, their
    `ids_crc32`, `doc_tokens`, `sequence_id`, `offset` and the `ids` themselves
    (little-endian 32-bit). A document is its ids and an end id; a null or empty text is
    the end id alone. Repeated rows are packed each. Other columns are not read.
    """
    spark = docs.sparkSession
    kind = dict(docs.dtypes)["doc_id"]
    spec = spark.sparkContext.broadcast(tokenizer_json)
    tokens = docs.select("doc_id", "text").mapInPandas(
        _tokens(spec), f"doc_id {kind}, n long, ids binary, x double, y double, z double")
    tokens = staged(tokens.withColumn("row", F.monotonically_increasing_id()), "tokens")
    return (tokens.select("row", "doc_id", "n", "ids").join(in_curve_order(tokens), "row")
            .select("doc_id", "n", "ids", "begin")
            .mapInPandas(_pieces(length), f"doc_id {kind}, start long, length long, ids_crc32 long, "
                         "doc_tokens long, sequence_id long, offset long, ids binary"))


def pack_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the `documents` table into sequences of 2048 tokens and describe every piece."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs, read_tokenizer()).drop("ids")
