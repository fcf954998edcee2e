"""Shards of bounded size by extendible hashing.

Documents are placed by the leading bits of a hash of their id. A bucket whose bytes
exceed the limit splits on one more bit; the others stay as they are. So a shard's place
depends on the ids alone, and a larger table splits only the buckets that outgrew the limit.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.staging import staged

SHARD_BYTES = 128 << 20
#: Bits looked at in one pass beyond those an even spread would need.
SPARE_BITS = 6
BITS = 62


def _prefix(place: str | Column, bits: int | Column) -> Column:
    """The first `bits` of a place of BITS bits."""
    return F.call_function("shiftright", F.col(place) if isinstance(place, str) else place,
                           (F.lit(BITS) - bits).cast("int"))


def directory(sizes: DataFrame, limit: int) -> DataFrame:
    """The buckets that cover all places: `depth`, `prefix`, `shard_bytes`, `shard_rows`.

    `sizes` has `place`, `bytes` and `rows`. A bucket that holds one place only cannot split
    and may exceed the limit.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    top, deep = 0, min(BITS, max(0, ceil(log2(max(1, total / limit)))) + SPARE_BITS)
    shards, rows = None, sizes
    while True:
        cells = rows.groupBy(_prefix("place", F.lit(deep)).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"),
            F.min("place").alias("low"), F.max("place").alias("high"))
        depth = F.explode(F.sequence(F.lit(top), F.lit(deep))).alias("depth")
        buckets = (cells.select("*", depth)
                   .groupBy("depth", F.expr(f"shiftright(cell, {deep} - depth)").alias("prefix"))
                   .agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"),
                        (F.min("low") == F.max("high")).alias("single")))
        buckets = staged(buckets.withColumn("fits", (F.col("shard_bytes") <= limit) | F.col("single")), "buckets")
        split = buckets.filter(~F.col("fits"))
        children = split.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        fitting = buckets.filter("fits").withColumn("parent", F.expr("shiftright(prefix, 1)"))
        found = (fitting.filter(F.col("depth") == top)
                 .unionByName(fitting.filter(F.col("depth") > top).join(children, ["depth", "parent"], "left_semi"))
                 .select("depth", "prefix", "shard_bytes", "shard_rows"))
        shards = found if shards is None else shards.unionByName(found)
        left = split.filter(F.col("depth") == deep).select("prefix")
        if deep == BITS or left.isEmpty():
            return shards
        rows = rows.withColumn("prefix", _prefix("place", F.lit(deep))).join(left, "prefix", "left_semi")
        top, deep = deep + 1, min(BITS, deep + SPARE_BITS)


def shard_documents(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Every row of `docs` with its `shard_id`, `shard_bytes` and `shard_rows`.

    Rows come out dealt by shard, so a write puts each shard into one file. `shard_id` is the
    bucket's leading bits as text (`all` for a table that fits one shard). A null text has no
    bytes. Rows with one `doc_id`, null included, stay together, even beyond the limit, as does
    one longer text. Columns of `docs` named like the three are replaced.
    """
    place = F.call_function("shiftrightunsigned", F.xxhash64("doc_id"), F.lit(64 - BITS))
    rows = docs.select(F.struct("*").alias("doc"), place.alias("place"))
    size = F.coalesce(F.octet_length("doc.text"), F.lit(0)).cast("long")
    sizes = staged(rows.groupBy("place").agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("rows")), "sizes")
    shards = staged(directory(sizes, limit), "directory")
    shallow = shards.agg(F.min("depth")).first()[0] or 0
    # Shards under one short prefix travel as one row, found by equality.
    under = (shards.groupBy(F.expr(f"shiftright(prefix, depth - {shallow})").alias("short"))
             .agg(F.collect_list(F.struct("*")).alias("shards")))
    own = F.filter("shards", lambda s: s["prefix"] == F.call_function(
        "shiftright", F.col("place"), (F.lit(BITS) - s["depth"]).cast("int")))[0]
    bits = F.when(F.col("shard.depth") == 0, "all").otherwise(
        F.expr("lpad(bin(shard.prefix), shard.depth, '0')"))
    placed = (rows.withColumn("short", _prefix("place", F.lit(shallow))).join(under, "short")
              .select("doc", own.alias("shard"))
              .select("doc", bits.alias("id"), "shard").repartition("id"))
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("shard_id", "shard_bytes", "shard_rows")]
    return placed.select(*kept, F.col("id").alias("shard_id"), "shard.shard_bytes", "shard.shard_rows")


def shard_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The `documents` table dealt into shards of at most 128 MiB of text."""
    return shard_documents(spark.read.parquet(f"{folder}/documents.parquet"))
