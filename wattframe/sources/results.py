"""Result folders: the partitioned fact table with its two dimensions, a catalogue
of one view per subfolder, and run manifests listing several result folders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.sources import fs
from wattframe.sources.files import union_by_name

RESULT_PARTS = {"data": "fact table", "fullkeyinfo": "series dimension",
                "period": "period dimension"}


class MissingResultPartError(FileNotFoundError):
    """Raised when a result folder lacks one of its parts."""


@dataclass
class ResultFolder:
    """The fact table (``data_file_id`` from the partition folders) and its dimensions."""
    facts: DataFrame
    series: DataFrame
    periods: DataFrame


def scan_partitioned_parquet(spark: SparkSession, folder: str,
                             partition_column: str = "dataFileId") -> ResultFolder:
    """Read ``data/`` (partitioned by data file), ``fullkeyinfo/`` and ``period/``.

    Fails naming every part that is missing or holds no Parquet file.
    """
    root = folder.rstrip("/")
    missing = [f"{part}/ ({what})" for part, what in RESULT_PARTS.items()
               if not fs.walk_files(spark, f"{root}/{part}", "*.parquet")]
    if missing:
        raise MissingResultPartError(f"result folder {folder} lacks: {', '.join(missing)}")
    data = spark.read.option("basePath", f"{root}/data").parquet(f"{root}/data")
    facts = (data.withColumn("data_file_id", F.col(partition_column).cast("long"))
             .drop(partition_column))
    return ResultFolder(facts, spark.read.parquet(f"{root}/fullkeyinfo"),
                        spark.read.parquet(f"{root}/period"))


def register_result_views(spark: SparkSession, root: str) -> DataFrame:
    """Register one temporary view per subfolder holding Parquet beneath it.

    Views are named by the folder's path from ``root`` joined with ``__``; folders
    named ``key=value`` are partitions of their parent and get no view of their own.
    Columns are matched by name; one that is whole in some files and fractional in others
    becomes fractional.
    Returns ``(view_name, row_count)``; a root without subfolders gives no rows.
    """
    rows = []
    for rel, path in fs.walk_dirs(spark, root):
        parts = rel.split("/")
        if any("=" in p for p in parts):
            continue
        if not fs.walk_files(spark, path, "*.parquet"):
            continue
        name = "__".join(parts)
        view = union_by_name(spark, [path])
        view.createOrReplaceTempView(f"`{name}`")
        rows.append((name, view.count()))
    return spark.createDataFrame(rows, "view_name string, row_count bigint")


def read_manifest(spark: SparkSession, path: str) -> list[dict]:
    """Valid entries of a run manifest (a JSON array of ``{Id, Name, ParquetPath}``):
    entries need a ``ParquetPath`` and non-empty ``Id`` and ``Name``."""
    m = spark.read.option("multiLine", "true").json(path)
    for c in ("Id", "Name", "ParquetPath"):
        if c not in m.columns:
            m = m.withColumn(c, F.lit(None).cast("string"))
    ok = (F.col("ParquetPath").isNotNull() & (F.trim(F.col("ParquetPath")) != "")
          & F.col("Id").isNotNull() & (F.col("Id") != "")
          & F.col("Name").isNotNull() & (F.col("Name") != ""))
    m = m.withColumn("_pos", F.monotonically_increasing_id())
    return [r.asDict() for r in m.filter(ok).orderBy("_pos").select("Id", "Name", "ParquetPath")
            .collect()]


def scan_runs(spark: SparkSession, manifest: str, all_runs: bool = True) -> DataFrame:
    """Fact rows of the runs in a manifest (all, or the first valid one), tagged
    with ``run_id`` and ``run_name``."""
    entries = read_manifest(spark, manifest)
    if not entries:
        raise ValueError(f"manifest {manifest} lists no valid run")
    if not all_runs:
        entries = entries[:1]
    frames = [spark.read.parquet(e["ParquetPath"]).select(
        F.lit(e["Id"]).alias("run_id"), F.lit(e["Name"]).alias("run_name"), "*")
        for e in entries]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
