"""Parquet, CSV and JSON sinks that report the rows they wrote.

Row counts come from ``DataFrame.observe`` during the write itself, so a sink never
runs its query twice and never reads a file footer to count.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger("wattframe")

PARQUET_CODECS = {"zstd": "zstd", "gzip": "gzip", "snappy": "snappy", "none": "none"}
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_parquet(df: DataFrame, path: str, codec: str = "zstd", mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> int:
    """Write ``df`` as Parquet with ``codec`` (zstd, gzip, snappy or none); returns rows written."""
    key = str(codec).lower()
    if key not in PARQUET_CODECS:
        raise ValueError(f"unsupported Parquet codec {codec!r}; use one of {sorted(PARQUET_CODECS)}")
    out, obs = _observed(df, "parquet_rows")
    writer = out.write.mode(mode).option("compression", PARQUET_CODECS[key])
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = int(obs.get["rows"])
    log.info("wrote %d rows as Parquet (%s) to %s", rows, key, path)
    return rows


def csv_ready(df: DataFrame) -> DataFrame:
    """Nested columns (struct, array, map) become JSON text; CSV cannot hold them."""
    nested = (T.StructType, T.ArrayType, T.MapType)
    return df.select([F.to_json(F.col(f"`{f.name}`")).alias(f.name)
                      if isinstance(f.dataType, nested) else F.col(f"`{f.name}`")
                      for f in df.schema.fields])


def csv_options() -> dict[str, str]:
    """Comma separated, header row, RFC 4180 quoting, null as an empty unquoted field."""
    return {"header": "true", "sep": ",", "quote": '"', "escape": '"',
            "nullValue": "", "emptyValue": '""',
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "timestampNTZFormat": CSV_TIMESTAMP_FORMAT, "timestampFormat": CSV_TIMESTAMP_FORMAT,
            "encoding": "UTF-8", "multiLine": "true"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` as CSV with a header; returns rows written."""
    out, obs = _observed(csv_ready(df), "csv_rows")
    out.write.mode(mode).options(**csv_options()).csv(path)
    rows = int(obs.get["rows"])
    log.info("wrote %d rows as CSV to %s", rows, path)
    return rows


# Stands in for a quoted empty field while reading, so that it is not taken for the
# null marker (an unquoted empty field); it is turned back into "" after the read.
_EMPTY_MARK = "\u0000"


def read_csv(spark, path: str, schema: T.StructType | str):
    """Read CSV written by :func:`write_csv` back with its original types: an
    unquoted empty field is null, a quoted empty field is the empty string."""
    schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    opts = {**csv_options(), "emptyValue": _EMPTY_MARK}
    df = spark.read.options(**opts).schema(schema).csv(path)
    return df.select([F.when(F.col(f"`{f.name}`") == _EMPTY_MARK, F.lit(""))
                      .otherwise(F.col(f"`{f.name}`")).alias(f.name)
                      if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
                      for f in schema.fields])


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` as JSON lines, keeping null fields; returns rows written."""
    out, obs = _observed(df, "json_rows")
    out.write.mode(mode).option("ignoreNullFields", "false").json(path)
    return int(obs.get["rows"])
