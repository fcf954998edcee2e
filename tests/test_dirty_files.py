"""Files as they are found: odd names, other encodings, damaged archives, unusual tables."""

import sqlite3
import zipfile

import pytest

from tests.helpers import write_tables
from tests.model_fixture import price_model
from wattframe.operators.quantiles import exact_quantiles
from wattframe.plans import comparison, extract, market
from wattframe.plans.conversion import csv_to_parquet, sqlite_to_parquet
from wattframe.sources.sqlite import scan_sqlite
from wattframe.sources.tables import TABLE_SCHEMAS, Tables


def test_sqlite_tables_without_rowid_blobs_and_far_apart_ids(spark, tmp_path):
    con = sqlite3.connect(tmp_path / "007.db")
    con.execute("CREATE TABLE k (name TEXT PRIMARY KEY, v INTEGER) WITHOUT ROWID")
    con.execute("CREATE TABLE b (id INTEGER PRIMARY KEY, data BLOB)")
    con.executemany("INSERT INTO k VALUES (?, ?)", [("a", 1), ("b", None)])
    con.executemany("INSERT INTO b VALUES (?, ?)", [(1, b"\x00\xff"), (2 ** 62, None)])
    con.commit()
    con.close()
    (tmp_path / "notes.txt").write_text("not a database at all")
    rows = lambda table: sorted(map(tuple, scan_sqlite(spark, str(tmp_path), table).collect()))
    assert rows("k") == [("007", "a", 1), ("007", "b", None)]
    assert rows("b") == [("007", 1, b"\x00\xff"), ("007", 2 ** 62, None)]
    status = sqlite_to_parquet(spark, str(tmp_path), str(tmp_path / "out"), pattern="*.db").collect()
    assert {(r.table_name, r.run, r.rows) for r in status} == {("k", "007", 2), ("b", "007", 2)}


def test_extract_names_every_missing_table_and_column(spark, scratch):
    tables = price_model()
    del tables["periods"]
    tables["result_values"] = ([(1, 100)], "series_id long, period_id long")
    with pytest.raises(ValueError, match="result_values lacks column value; missing input periods"):
        extract.extract_results_job(spark, write_tables(spark, scratch, tables))


def test_more_than_a_thousand_models_are_compared(spark, scratch):
    tables = price_model()
    first = tables["series_keys"][0][0]
    at = [f.split()[0] for f in TABLE_SCHEMAS["series_keys"].split(", ")].index("model_name")
    models = ["Base 2024", *(f"Model {k}" for k in range(1_100))]
    tables["series_keys"] = ([(k, *first[1:at], m, *first[at + 1:]) for k, m in enumerate(models)],
                             TABLE_SCHEMAS["series_keys"])
    tables["result_values"] = ([(k, 100, float(k), 1) for k in range(len(models))], TABLE_SCHEMAS["result_values"])
    got = market.compare_model_generation(Tables(spark, write_tables(spark, scratch, tables))).collect()
    assert len(got) == 1_100
    assert all(r.mae == int(r.model.split()[1]) + 1 for r in got)


def test_infinite_measures_are_not_missing_and_groups_become_columns(spark, scratch):
    inf = float("inf")
    lines = [(1, "a.csv", "2024-01-01", "N", inf, 1.0, 1.0), (2, "a.csv", "2024-01-01", "S", float("nan"), 2.0, 1.0),
             (3, "a.csv", "2024-01-dd", "N", 1.0, 1.0, 1.0)]
    t = Tables(spark, write_tables(spark, scratch, {"comparison_inputs": (lines, TABLE_SCHEMAS["comparison_inputs"])}))
    assert [r.row_no for r in comparison.drop_missing(t).collect()] == [1]
    wide = comparison.pivot_long_to_wide(t.comparison_inputs).collect()
    assert [(r.price_N, r.price_S, r.generation_S) for r in wide] == [(1.0, 2.0, None)]


def test_a_value_that_fills_half_of_a_series_is_found_by_its_count(spark):
    df = spark.range(20_000).selectExpr("'a' AS g", "IF(id % 2 = 0, 0.0, id) AS x")
    got = exact_quantiles(df, ["g"], "x", {"low": 0.25, "median": 0.5, "high": 0.75}, 1000).first()
    assert (got.low, got.median, got.high) == (0.0, 0.5, 9999.5)


def test_wide_columns_cost_nothing_per_line(spark):
    rows = [(k, "a.csv", "2024-01-01 00:00:00", f"Z`{k % 60}", float(k), None if k < 60 else 2.0, float("nan"))
            for k in range(180)]
    rows.append((180, "a.csv", "2024-01-01 01:00:00", None, 7.0, 7.0, 7.0))
    wide = comparison.pivot_long_to_wide(spark.createDataFrame(rows, TABLE_SCHEMAS["comparison_inputs"]))
    assert wide.columns[:6] == ["source_file", "ts", "generation_None", "price_None", "load_None", "generation_Z`0"]
    first, second = (r.asDict() for r in wide.orderBy("ts").collect())
    assert all(first[f"generation_Z`{k}"] == k and first[f"price_Z`{k}"] == 2.0 and first[f"load_Z`{k}"] is None
               for k in range(60))
    assert {v for k, v in second.items() if k not in ("source_file", "ts")} == {None}
    # The lines themselves are read once, for three values each, before they are spread.
    assert "min_by" not in wide._jdf.queryExecution().optimizedPlan().toString()
