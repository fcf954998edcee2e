"""File listing through the cluster's Hadoop file system, so paths may be local,
HDFS or object stores alike. Only names and sizes are listed here; file contents
are always read by Spark tasks."""

from __future__ import annotations

import fnmatch
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Entry:
    path: str
    name: str
    is_dir: bool
    size: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[Entry]:
    """Direct children of ``path`` sorted by name; empty when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        sp = st.getPath()
        out.append(Entry(str(sp.toString()), str(sp.getName()), bool(st.isDirectory()),
                         int(st.getLen())))
    return sorted(out, key=lambda e: e.name)


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small new file that appears only when it is whole; false if there is one already."""
    fs, p = _fs(spark, path)
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    if not fs.exists(p) and fs.rename(draft, p):
        return True
    fs.delete(draft, False)
    return False


def _hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def walk_files(spark: SparkSession, root: str, pattern: str = "*") -> list[Entry]:
    """All files beneath ``root`` whose base name matches ``pattern``, sorted by path.

    Hidden entries (names starting with ``_`` or ``.``, such as commit markers) are
    skipped.
    """
    out, stack = [], [root]
    while stack:
        for e in list_dir(spark, stack.pop()):
            if _hidden(e.name):
                continue
            if e.is_dir:
                stack.append(e.path)
            elif fnmatch.fnmatch(e.name, pattern):
                out.append(e)
    return sorted(out, key=lambda e: e.path)


def walk_dirs(spark: SparkSession, root: str) -> list[tuple[str, str]]:
    """``(relative_path, path)`` of every folder beneath ``root``, parents first."""
    out, stack = [], [("", root)]
    while stack:
        rel, path = stack.pop(0)
        for e in list_dir(spark, path):
            if e.is_dir and not _hidden(e.name):
                r = f"{rel}/{e.name}" if rel else e.name
                out.append((r, e.path))
                stack.append((r, e.path))
    return out


def relative_to(root: str, path: str) -> str:
    """``path`` relative to ``root``, ignoring scheme prefixes such as ``file:``."""
    def strip(p: str) -> str:
        for prefix in ("file://", "file:"):
            if p.startswith(prefix):
                p = p[len(prefix):]
        return p.rstrip("/")
    r, p = strip(root), strip(path)
    return p[len(r) + 1:] if p.startswith(r + "/") else p


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path for libraries that open files themselves."""
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            return path[len(prefix):]
    return path
