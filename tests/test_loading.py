"""Loading a run: repeats dropped, orphans quarantined with a reason, reruns
idempotent; catalogue merges update, insert and keep."""

from __future__ import annotations

import pytest

from wattframe.plans.loading import (
    load_result_run, merge_into_table, quarantine_orphan_facts, read_clean_facts)
from wattframe.sources import fs, versions
from wattframe.sources.tables import TABLE_SCHEMAS


@pytest.fixture
def run(spark):
    facts = spark.createDataFrame(
        [(1, 10, 1.0, 1), (1, 10, 1.0, 1), (1, 10, 2.0, 1), (1, 11, None, 2),
         (1, 11, float("nan"), 2), (7, 10, 3.0, 1), (1, 99, 4.0, 1), (7, 99, 5.0, 2)],
        TABLE_SCHEMAS["result_values"])
    series = spark.createDataFrame([(1,)], "series_id bigint")
    periods = spark.createDataFrame([(10,), (11,)], "period_id bigint")
    return facts, series, periods


def test_quarantine_reasons(run):
    got = sorted((r["series_id"], r["period_id"], r["reason"])
                 for r in quarantine_orphan_facts(*run).collect())
    assert got == [(1, 99, "unknown_period"), (7, 10, "unknown_series"),
                   (7, 99, "unknown_series_and_period")]


def test_load_is_idempotent(spark, run, tmp_path):
    clean, bad = str(tmp_path / "clean"), str(tmp_path / "bad")
    counts = load_result_run(spark, *run, clean, bad)
    assert counts == {"read": 8, "quarantined": 3, "dropped_repeats": 2, "written": 3}
    first = sorted(tuple(r) for r in read_clean_facts(spark, clean).collect())
    assert first == [(1, 10, 1.0, 1), (1, 10, 2.0, 1), (1, 11, None, 2)]
    load_result_run(spark, *run, clean, bad)
    assert sorted(tuple(r) for r in read_clean_facts(spark, clean).collect()) == first


def test_a_rerun_replaces_the_run_at_once(spark, run, tmp_path, monkeypatch):
    facts, series, periods = run
    clean, bad = str(tmp_path / "clean"), str(tmp_path / "bad")
    load_result_run(spark, *run, clean, bad)
    first = sorted(tuple(r) for r in read_clean_facts(spark, clean).collect())

    def stopped(*args, **kwargs):
        raise KeyboardInterrupt
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(versions, "_put_in_force", stopped)  # after the new rows are written
        versions.replace_table(facts.filter("data_file_id = 1"), clean, ["data_file_id"])
    assert sorted(tuple(r) for r in read_clean_facts(spark, clean).collect()) == first
    load_result_run(spark, facts.filter("data_file_id = 1"), series, periods, clean, bad)
    assert {r.data_file_id for r in read_clean_facts(spark, clean).collect()} == {1}
    load_result_run(spark, facts.filter("series_id = 7"), series, periods, clean, bad)  # all are rejected
    assert read_clean_facts(spark, clean).collect() == []


def test_parts_are_replaced_one_by_one(spark, tmp_path):
    path, schema = str(tmp_path / "parts"), "day string, n long"
    versions.replace_parts(spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], schema), path, "day")
    versions.replace_parts(spark.createDataFrame([("b", 4), ("b", 5)], schema), path, "day")
    assert sorted(r.n for r in versions.read_table(spark, path).collect()) == [1, 3, 4, 5]
    assert versions.read_table(spark, path, ["part=c"]) is None
    newest = versions._newest(spark, path)[0]
    assert not fs.write_text(spark, f"{path}/_in_force/{newest:012d}", "{}")  # another writer was first


def test_merge_updates_inserts_and_keeps(spark, tmp_path):
    path = str(tmp_path / "catalog")
    merge_into_table(spark, path, spark.createDataFrame([(1, "old"), (2, "old"), (5, "keep")],
                                                        "series_id bigint, unit string"), "series_id")
    source = spark.createDataFrame([(1, "MW"), (2, "GWh"), (3, "MW")], "series_id bigint, unit string")
    assert merge_into_table(spark, path, source, "series_id") == 4
    assert merge_into_table(spark, path, source, "series_id") == 4
    got = sorted(tuple(r) for r in versions.read_table(spark, path).collect())
    assert got == [(1, "MW"), (2, "GWh"), (3, "MW"), (5, "keep")]
