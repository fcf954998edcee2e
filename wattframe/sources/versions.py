"""Stored tables whose changes become visible at once, or not at all.

New rows are written to a folder of their own, beside the old ones. Then a small file that
names the folders in force is added; readers follow the newest one. A writer that stops
before that has changed nothing. Folders no longer in force stay until the owner of the
table removes them, so readers may finish.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from wattframe.sources import fs

#: Name of the only part of a table that is replaced as a whole.
WHOLE = ""


def _pointers(path: str) -> str:
    return f"{path.rstrip('/')}/_in_force"


def parts_in_force(spark: SparkSession, path: str) -> dict[str, str]:
    """The parts of the table and the folder of each; none if nothing is stored yet."""
    return _newest(spark, path)[1]


def _newest(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    names = [e for e in fs.list_dir(spark, _pointers(path)) if e.name.isdigit()]
    return (int(names[-1].name), json.loads(fs.read_text(spark, names[-1].path))) if names else (0, {})


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace all rows of the table."""
    folder = uuid.uuid4().hex
    df.write.partitionBy(*partition_by or []).parquet(f"{path.rstrip('/')}/{folder}")
    _put_in_force(df.sparkSession, path, {WHOLE: folder}, keep=False)


def replace_parts(df: DataFrame, path: str, part: str) -> None:
    """Replace the parts of the table that `df` has rows of, one for each value of its column `part`."""
    spark, folder = df.sparkSession, uuid.uuid4().hex
    df.withColumn("part", df[part]).repartition("part").write.partitionBy("part").parquet(f"{path.rstrip('/')}/{folder}")
    written = [e.name for e in fs.list_dir(spark, f"{path.rstrip('/')}/{folder}") if e.is_dir]
    _put_in_force(spark, path, {name: f"{folder}/{name}" for name in written}, keep=True)


def _put_in_force(spark: SparkSession, path: str, parts: dict[str, str], keep: bool) -> None:
    number, old = _newest(spark, path)
    target = f"{_pointers(path)}/{number + 1:012d}"
    if not fs.write_text(spark, target, json.dumps({**(old if keep else {}), **parts})):
        raise RuntimeError(f"{path} was changed by another writer in the meantime")


def read_table(spark: SparkSession, path: str, parts: list[str] | None = None,
               schema: str | None = None) -> DataFrame | None:
    """The rows in force, of all parts or of those named; None if there are no such parts.

    A partitioned table may be empty; to read it then takes its `schema`.
    """
    found = parts_in_force(spark, path)
    folders = [folder for part, folder in sorted(found.items()) if parts is None or part in parts]
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*[f"{path.rstrip('/')}/{folder}" for folder in folders]) if folders else None
