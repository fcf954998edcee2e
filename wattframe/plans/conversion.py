"""Format conversions of file trees and run databases, with row-count checks.

Each file of a tree keeps its own schema, so each is converted by its own Spark
job; jobs for different files are submitted concurrently from a small thread pool,
and each job is itself parallel over the file's splits. Outputs are written as
part-file folders at the input's relative path; inputs are never modified or
deleted. A conversion is ``ok`` only when the rows written equal the rows read.
"""

from __future__ import annotations

import logging
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.sources import fs
from wattframe.sources.files import csv_reader_options, utf8_validity
from wattframe.sources.sinks import csv_options, write_csv, write_parquet
from wattframe.sources.sqlite import catalog, scan_sqlite

log = logging.getLogger("wattframe")

STATUS_SCHEMA = "path string, status string, rows_in bigint, rows_out bigint"
DEFAULT_WORKERS = 4


def _swap_extension(rel: str, new_ext: str) -> str:
    return os.path.splitext(rel)[0] + new_ext


def _convert_tree(spark: SparkSession, in_root: str, out_root: str, pattern: str,
                  convert, workers: int) -> DataFrame:
    files = fs.walk_files(spark, in_root, pattern)

    def one(entry):
        rel = fs.relative_to(in_root, entry.path)
        try:
            rows_in, rows_out = convert(entry.path, rel)
        except Exception as exc:
            log.warning("conversion of %s failed: %s", rel, str(exc).splitlines()[0][:200])
            return (rel, "failed", None, None)
        status = "ok" if rows_in == rows_out else "failed"
        return (rel, status, rows_in, rows_out)

    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        results = list(pool.map(one, files))
    return spark.createDataFrame(results, STATUS_SCHEMA)


def csv_to_parquet(spark: SparkSession, in_root: str, out_root: str, codec: str = "zstd",
                   pattern: str = "*.csv", workers: int = DEFAULT_WORKERS,
                   multi_line: bool = False) -> DataFrame:
    """Convert every CSV under ``in_root`` to Parquet at the same relative path under
    ``out_root`` (``.csv`` becomes ``.parquet``), each file with its own inferred
    schema, read as Latin-1 when it is not valid UTF-8. Returns ``(path, status,
    rows_in, rows_out)`` per input file; a failed
    file does not stop the others. Set ``multi_line`` for files whose quoted fields hold
    line breaks."""
    def convert(path, rel):
        opts = {**csv_reader_options(multi_line=multi_line), "mode": "FAILFAST", "inferSchema": "true"}
        if not all(utf8_validity(spark, [path]).values()):
            opts["encoding"] = "ISO-8859-1"
        df = spark.read.options(**opts).csv(path)
        out = f"{out_root.rstrip('/')}/{_swap_extension(rel, '.parquet')}"
        rows_in = write_parquet(df, out, codec)
        return rows_in, spark.read.parquet(out).count()
    return _convert_tree(spark, in_root, out_root, pattern, convert, workers)


def parquet_to_csv(spark: SparkSession, in_root: str, out_root: str,
                   pattern: str = "*.parquet", workers: int = DEFAULT_WORKERS) -> DataFrame:
    """Convert every Parquet file under ``in_root`` to CSV with a header at the same
    relative path under ``out_root`` (``.parquet`` becomes ``.csv``); nested values
    are written as JSON text."""
    def convert(path, rel):
        df = spark.read.parquet(path)
        rows_in = df.count()
        out = f"{out_root.rstrip('/')}/{_swap_extension(rel, '.csv')}"
        write_csv(df, out)
        opts = {k: v for k, v in csv_options().items() if k != "emptyValue"}
        written = spark.read.options(**opts).csv(out).count()
        return rows_in, written
    return _convert_tree(spark, in_root, out_root, pattern, convert, workers)


def sqlite_to_parquet(spark: SparkSession, paths, out_root: str, run_col: str = "SimulationId",
                      pattern: str = "*", codec: str = "zstd") -> DataFrame:
    """Consolidate every table of many run databases into one Parquet dataset per
    table under ``out_root``, partitioned by run. Returns ``(table_name, run, rows)``
    counted from the written datasets."""
    cat = catalog(spark, paths, pattern).cache()
    tables = sorted(r["table_name"] for r in cat.select("table_name").distinct().collect())
    counts = []
    for table in tables:
        df = scan_sqlite(spark, paths, table, run_col=run_col, tables=cat)
        out = f"{out_root.rstrip('/')}/{table}"
        write_parquet(df, out, codec, partition_by=[run_col])
        # The declared schema keeps run names such as 007 as text.
        written = (spark.read.schema(df.schema).parquet(out).groupBy(run_col).count()
                   .select(F.lit(table).alias("table_name"),
                           F.col(run_col).cast("string").alias("run"),
                           F.col("count").alias("rows")))
        counts.append(written)
    cat.unpersist()
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def reconcile_row_counts(inputs: DataFrame, outputs: DataFrame, key: str) -> DataFrame:
    """Per dataset ``key``: rows in the input, rows in the output (true counts), and
    whether they agree."""
    a = inputs.groupBy(key).agg(F.count(F.lit(1)).alias("rows_in"))
    b = outputs.groupBy(key).agg(F.count(F.lit(1)).alias("rows_out"))
    return (a.join(b, key, "full")
            .select(key, "rows_in", "rows_out",
                    F.coalesce(F.col("rows_in").eqNullSafe(F.col("rows_out")), F.lit(False))
                    .alias("ok")))
