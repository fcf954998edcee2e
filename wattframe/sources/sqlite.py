"""Tables of many SQLite run databases read as Spark tables.

A first small job opens every database (read-only and immutable, so nothing is
locked) and reports each table's declared columns and rowid range. The ranges are
cut into slices of at most ``rows_per_task`` rows, and the slices are spread over
tasks, so one very large database is read by many tasks. Declared SQLite types
map to Spark types (integer to bigint, real to double, blob to binary, text to
string; anything else reads as string). Files that are no SQLite database are left
out with a warning; a database that cannot be read fails the job.
"""

from __future__ import annotations

import logging
import os
import sqlite3

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattframe.sources.fs import local_path, walk_files

DEFAULT_ROWS_PER_TASK = 500_000


def spark_type(declared: str | None) -> str:
    """Spark type for a declared SQLite column type, by SQLite's affinity rules."""
    d = (declared or "").upper()
    if "INT" in d:
        return "bigint"
    if any(k in d for k in ("REAL", "FLOA", "DOUB")):
        return "double"
    if "BLOB" in d:
        return "binary"
    return "string"


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{local_path(path)}?mode=ro&immutable=1", uri=True)


def run_name(path: str) -> str:
    """The run a database belongs to: its file name without extension."""
    return os.path.splitext(os.path.basename(local_path(path)))[0]


_CATALOG_SCHEMA = ("path string, table_name string, columns array<struct<name:string,"
                   "declared:string>>, min_rowid bigint, max_rowid bigint, row_count bigint")

log = logging.getLogger("wattframe")


def _is_database(path: str) -> bool:
    with open(local_path(path), "rb") as f:
        return f.read(16) in (b"SQLite format 3\x00", b"")


def _extent(con: sqlite3.Connection, table: str) -> tuple:
    """Smallest and largest rowid and the row count; a table without rowids has only a count."""
    rows = con.execute(f'SELECT count(*) FROM "{table}"').fetchone()[0]
    try:
        return (*con.execute(f'SELECT min(rowid), max(rowid) FROM "{table}"').fetchone(), rows)
    except sqlite3.OperationalError:
        return None, None, rows


def _catalog(batches):
    for pdf in batches:
        out = []
        for path in pdf["path"]:
            if not _is_database(path):
                log.warning("left out %s: not a SQLite database", path)
                continue
            con = _connect(path)
            try:
                tables = [r[0] for r in con.execute(
                    "SELECT name FROM sqlite_master WHERE type = 'table' "
                    "AND name NOT LIKE 'sqlite_%' ORDER BY name")]
                for t in tables:
                    cols = [{"name": r[1], "declared": r[2]}
                            for r in con.execute(f'PRAGMA table_info("{t}")')]
                    out.append((path, t, cols, *_extent(con, t)))
            except sqlite3.DatabaseError as exc:
                raise RuntimeError(f"cannot read database {path}: {exc}") from exc
            finally:
                con.close()
        frame = pd.DataFrame(out, columns=["path", "table_name", "columns", "min_rowid", "max_rowid", "row_count"])
        yield frame.astype({"min_rowid": "Int64", "max_rowid": "Int64", "row_count": "Int64"})


def database_files(spark: SparkSession, paths, pattern: str = "*") -> DataFrame:
    """Database file paths: the given files, and files matching ``pattern`` in folders."""
    files = []
    for p in ([paths] if isinstance(paths, str) else paths):
        found = walk_files(spark, p, pattern)
        files += [e.path for e in found] if found else [p]
    return spark.createDataFrame([(f,) for f in files], "path string")


def catalog(spark: SparkSession, paths, pattern: str = "*") -> DataFrame:
    """One row per (database, table): declared columns and rowid range."""
    files = database_files(spark, paths, pattern)
    n = max(1, min(files.count(), spark.sparkContext.defaultParallelism))
    return files.repartition(n).mapInPandas(_catalog, _CATALOG_SCHEMA)


def _slices(rows_per_task: int):
    def run(batches):
        for pdf in batches:
            out = []
            for path, lo, hi, rows in zip(pdf["path"], pdf["lo"], pdf["hi"], pdf["row_count"]):
                if not rows:
                    continue
                if lo is None:  # no rowids to cut by
                    out.append((path, None, None))
                    continue
                first, last = int(lo), int(hi)
                step = -(-(last - first + 1) // -(-int(rows) // rows_per_task))
                out += [(path, str(k), str(min(last, k + step - 1))) for k in range(first, last + 1, step)]
            yield pd.DataFrame(out, columns=["path", "lo", "hi"])
    return run


def _as_text(v) -> str | None:
    return v.decode("utf-8", "replace") if isinstance(v, bytes) else None if v is None else str(v)


def _as_hex(v) -> str | None:
    return None if v is None else (v if isinstance(v, bytes) else str(v).encode()).hex()


def _reader(table: str, columns: list[str], blobs: set[str]):
    """Rows of ``table`` in each slice, as text; columns a database's table lacks
    (other runs may have added them) read as null."""
    def run(batches):
        for pdf in batches:
            for path, lo, hi in zip(pdf["path"], pdf["lo"], pdf["hi"]):
                con = _connect(path)
                present = {r[1] for r in con.execute(f'PRAGMA table_info("{table}")')}
                select = ", ".join(f'"{c}"' if c in present else "NULL" for c in columns)
                where, ends = ("", ()) if lo is None else (" WHERE rowid BETWEEN ? AND ?", (int(lo), int(hi)))
                cur = con.execute(f'SELECT {select} FROM "{table}"{where}', ends)
                while True:
                    chunk = cur.fetchmany(50_000)
                    if not chunk:
                        break
                    frame = pd.DataFrame(chunk, columns=columns, dtype=object)
                    for c in columns:
                        frame[c] = frame[c].map(_as_hex if c in blobs else _as_text)
                    frame.insert(0, "_db", path)
                    yield frame
                con.close()
    return run


def scan_sqlite(spark: SparkSession, paths, table: str, run_col: str = "run",
                pattern: str = "*", rows_per_task: int = DEFAULT_ROWS_PER_TASK,
                tables: DataFrame | None = None) -> DataFrame:
    """One table read across many run databases, tagged with the run (file name
    without extension); databases without the table contribute nothing."""
    cat = (tables if tables is not None else catalog(spark, paths, pattern)).filter(
        F.col("table_name") == table).cache()
    decl = {}
    for r in cat.select(F.inline("columns")).distinct().collect():
        decl.setdefault(r["name"], spark_type(r["declared"]))
    if not decl:
        cat.unpersist()
        return spark.createDataFrame([], f"{run_col} string")
    first = cat.select("columns").first()["columns"]
    names = [c["name"] for c in first] + [n for n in decl if n not in {c["name"] for c in first}]
    # Rowids travel as text: pandas would round large ones beside a missing one.
    slices = cat.select("path", F.col("min_rowid").cast("string").alias("lo"),
                        F.col("max_rowid").cast("string").alias("hi"), "row_count").mapInPandas(
        _slices(rows_per_task), "path string, lo string, hi string")
    n = max(1, spark.sparkContext.defaultParallelism)
    blobs = {c for c in names if decl[c] == "binary"}
    text_schema = T.StructType([T.StructField("_db", T.StringType())]
                               + [T.StructField(c, T.StringType()) for c in names])
    raw = slices.repartition(n).mapInPandas(_reader(table, names, blobs), text_schema)
    run = F.regexp_extract(F.col("_db"), r"([^/]+?)(\.[^./]*)?$", 1)
    out = raw.select(run.alias(run_col), *[(F.unhex(f"`{c}`") if c in blobs else F.expr(f"try_cast(`{c}` AS {decl[c]})")).alias(c)
                                            for c in names])
    return out
