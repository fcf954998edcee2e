"""File-tree conversions keep relative paths and every row, report a broken file
without stopping, and never touch their inputs."""

from __future__ import annotations

import os
import sqlite3

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from wattframe.plans import conversion

HEADER = "id,name,amount\n"


@pytest.fixture
def csv_tree(tmp_path):
    root = tmp_path / "in"
    (root / "a").mkdir(parents=True)
    (root / "b" / "c").mkdir(parents=True)
    (root / "a" / "one.csv").write_text(HEADER + "1,x,1.5\n2,,\n")
    (root / "b" / "c" / "two.csv").write_text(HEADER + "3,\"y, z\",2.0\n")
    # Unbalanced quoting: made up to fail the strict read.
    (root / "b" / "broken.csv").write_text(HEADER + '4,"open,1\n5,x,2\n')
    return root


def _status(df):
    return {r["path"]: (r["status"], r["rows_in"], r["rows_out"]) for r in df.collect()}


def test_csv_tree_to_parquet(spark, csv_tree, tmp_path):
    out = tmp_path / "out"
    got = _status(conversion.csv_to_parquet(spark, str(csv_tree), str(out)))
    assert got == {"a/one.csv": ("ok", 2, 2), "b/c/two.csv": ("ok", 1, 1),
                   "b/broken.csv": ("failed", None, None)}
    one = spark.read.parquet(str(out / "a" / "one.parquet"))
    assert dict(one.dtypes)["id"] in ("int", "bigint")
    assert sorted(tuple(r) for r in one.collect()) == [(1, "x", 1.5), (2, None, None)]
    assert (csv_tree / "b" / "broken.csv").exists() and (csv_tree / "a" / "one.csv").exists()


def test_parquet_tree_to_csv(spark, tmp_path):
    src = tmp_path / "in"
    (src / "t").mkdir(parents=True)
    table = pa.table({"id": pa.array([1, 2], pa.int64()), "s": ["a", None],
                      "xs": pa.array([[1, 2], None], pa.list_(pa.int32()))})
    pq.write_table(table, src / "t" / "nested.parquet")
    (src / "bad.parquet").write_bytes(b"PAR1 not really parquet")
    out = tmp_path / "out"
    got = _status(conversion.parquet_to_csv(spark, str(src), str(out)))
    assert got["t/nested.parquet"] == ("ok", 2, 2)
    assert got["bad.parquet"][0] == "failed"
    text = "".join(open(os.path.join(dp, f)).read() for dp, _, fs in os.walk(out / "t" / "nested.csv")
                   for f in fs if f.endswith(".csv"))
    assert "[1,2]" in text and text.startswith("id,s,xs")


def test_sqlite_runs_to_parquet(spark, tmp_path):
    for run, rows in (("run_a", [(1, "coal")]), ("run_b", [(1, "coal"), (2, "gas")])):
        con = sqlite3.connect(tmp_path / f"{run}.db")
        con.execute("CREATE TABLE t_category (category_id INTEGER, name TEXT)")
        con.executemany("INSERT INTO t_category VALUES (?, ?)", rows)
        con.commit()
        con.close()
    out = tmp_path / "out"
    counts = {(r["table_name"], r["run"]): r["rows"] for r in conversion.sqlite_to_parquet(
        spark, str(tmp_path), str(out), pattern="*.db").collect()}
    assert counts == {("t_category", "run_a"): 1, ("t_category", "run_b"): 2}
    back = spark.read.parquet(str(out / "t_category"))
    assert sorted(tuple(r) for r in back.select("SimulationId", "category_id", "name").collect()) == [
        ("run_a", 1, "coal"), ("run_b", 1, "coal"), ("run_b", 2, "gas")]


def test_reconcile_flags_lost_rows(spark):
    inputs = spark.createDataFrame([("a",), ("a",), ("b",), ("c",)], "ds string")
    outputs = spark.createDataFrame([("a",), ("a",), ("b",), ("d",)], "ds string")
    got = {r["ds"]: (r["rows_in"], r["rows_out"], r["ok"])
           for r in conversion.reconcile_row_counts(inputs, outputs, "ds").collect()}
    assert got == {"a": (2, 2, True), "b": (1, 1, True), "c": (1, None, False), "d": (None, 1, False)}
