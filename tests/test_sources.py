"""File sources: CSV with an encoding fallback, JSON arrays, archives with unsafe
members, run databases, result folders and sinks that round-trip."""

from __future__ import annotations

import json
import os
import sqlite3
import zipfile

import pytest

from wattframe.sources import  results, sinks, sqlite as sqlite_source

LINES = "row_no bigint, time_text string, zone string, generation double"


def test_sqlite_table_across_run_databases(spark, tmp_path):
    for run, with_table in (("run_a", True), ("run_b", True), ("run_c", False)):
        con = sqlite3.connect(tmp_path / f"{run}.db")
        con.execute("CREATE TABLE t_other (x INTEGER)")
        if with_table:
            con.execute("CREATE TABLE t_category (category_id INTEGER, name TEXT)")
            con.executemany("INSERT INTO t_category VALUES (?, ?)", [(1, "Coal"), (2, "Gäs")])
        con.commit()
        con.close()
    df = sqlite_source.scan_sqlite(spark, str(tmp_path), "t_category", pattern="*.db")
    assert dict(df.dtypes) == {"run": "string", "category_id": "bigint", "name": "string"}
    assert sorted(tuple(r) for r in df.collect()) == [
        ("run_a", 1, "Coal"), ("run_a", 2, "Gäs"), ("run_b", 1, "Coal"), ("run_b", 2, "Gäs")]


def test_result_folder_names_every_missing_part(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "series_id bigint, n string").write.parquet(
        str(tmp_path / "fullkeyinfo"))
    with pytest.raises(results.MissingResultPartError) as err:
        results.scan_partitioned_parquet(spark, str(tmp_path))
    assert "data/" in str(err.value) and "period/" in str(err.value)
    assert "fullkeyinfo/" not in str(err.value)


def test_views_per_folder(spark, tmp_path):
    df = spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "v bigint, part bigint")
    df.write.partitionBy("part").parquet(str(tmp_path / "data"))
    df.write.parquet(str(tmp_path / "results" / "period"))
    got = {r["view_name"]: r["row_count"] for r in results.register_result_views(
        spark, str(tmp_path)).collect()}
    assert got == {"data": 3, "results": 3, "results__period": 3}
    assert spark.sql("SELECT sum(part) FROM data").first()[0] == 4
    empty = tmp_path / "empty"
    empty.mkdir()
    assert results.register_result_views(spark, str(empty)).count() == 0


def test_csv_sink_round_trip(spark, tmp_path):
    # Made-up text with quotes, commas, line breaks and trailing spaces.
    rows = [(1, 'a "quoted", name', None), (2, "line\nbreak ", ""), (3, "Ünïcödé", "x")]
    df = spark.createDataFrame(rows, "id bigint, name string, note string")
    path = str(tmp_path / "out")
    assert sinks.write_csv(df, path) == 3
    back = sinks.read_csv(spark, path, "id bigint, name string, note string")
    assert sorted(tuple(r) for r in back.collect()) == rows


@pytest.mark.parametrize("codec", ["zstd", "gzip", "snappy", "none"])
def test_parquet_sink_codecs(spark, tmp_path, codec):
    df = spark.createDataFrame([(1, "a "), (2, None)], "id bigint, s string")
    assert sinks.write_parquet(df, str(tmp_path / codec), codec) == 2
    assert sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / codec)).collect()) == \
        [(1, "a "), (2, None)]


def test_parquet_sink_rejects_unknown_codec(spark, tmp_path):
    with pytest.raises(ValueError):
        sinks.write_parquet(spark.range(1), str(tmp_path / "x"), "lz77")


def test_sqlite_runs_with_different_columns(spark, tmp_path):
    old = sqlite3.connect(tmp_path / "old.db")
    old.execute("CREATE TABLE t (id INTEGER, name TEXT)")
    old.execute("INSERT INTO t VALUES (1, 'a')")
    old.commit()
    old.close()
    new = sqlite3.connect(tmp_path / "new.db")
    new.execute("CREATE TABLE t (id INTEGER, name TEXT, price REAL)")
    new.execute("INSERT INTO t VALUES (2, 'b', 9.5)")
    new.commit()
    new.close()
    df = sqlite_source.scan_sqlite(spark, str(tmp_path), "t", pattern="*.db")
    assert sorted(tuple(r) for r in df.select("run", "id", "name", "price").collect()) == [
        ("new", 2, "b", 9.5), ("old", 1, "a", None)]


def test_run_manifest_skips_invalid_entries(spark, tmp_path):
    facts = "series_id bigint, period_id bigint, value double, data_file_id bigint"
    for k in range(2):
        spark.createDataFrame([(k, 10, float(k), k)], facts).write.parquet(str(tmp_path / f"run{k}"))
    manifest = [{"Id": "", "Name": "NoId", "ParquetPath": str(tmp_path / "run0")},
                {"Id": "r0", "Name": "Base", "ParquetPath": str(tmp_path / "run0")},
                {"Id": "rx", "Name": "NoPath"},
                {"Id": "r1", "Name": "High", "ParquetPath": str(tmp_path / "run1")}]
    (tmp_path / "manifest.json").write_text(json.dumps(manifest))
    path = str(tmp_path / "manifest.json")
    got = sorted((r["run_id"], r["run_name"], r["series_id"])
                 for r in results.scan_runs(spark, path).collect())
    assert got == [("r0", "Base", 0), ("r1", "High", 1)]
    first = [(r["run_id"], r["series_id"]) for r in results.scan_runs(spark, path, False).collect()]
    assert first == [("r0", 0)]


def test_views_widen_columns_of_other_types(spark, tmp_path):
    spark.createDataFrame([(1,)], "price bigint").write.parquet(str(tmp_path / "widened" / "a"))
    spark.createDataFrame([(2.5,)], "price double").write.parquet(str(tmp_path / "widened" / "b"))
    results.register_result_views(spark, str(tmp_path))
    assert sorted(r.price for r in spark.table("widened").collect()) == [1.0, 2.5]
