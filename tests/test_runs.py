"""Comparing runs, choosing representative days, finding date parts and reading result folders."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from tests.helpers import write_tables
from tests.model_fixture import price_model
from wattframe.plans import market, result_folder, runs
from wattframe.plans.representatives import choose_days, representative_days
from wattframe.plans.results import MEMBERSHIP_SCHEMA, named_edges
from wattframe.sources.results import MissingResultPartError
from wattframe.sources.sinks import read_csv, write_csv
from wattframe.sources.tables import Tables

IDENTITY_SCHEMA = ("series_id bigint, child_object_id bigint, property_name string, phase_name string, "
                   "period_type_name string, timeslice_name string, sample_name string, model_name string")
FACTS = "series_id bigint, period_id bigint, value double"


def _key(series_id, unit):
    return (series_id, unit, "Generation", "ST", "Interval", "All Periods", "Mean", None)


def test_runs_are_compared_by_what_a_series_is(spark):
    keys_a = spark.createDataFrame([_key(1, 10), _key(2, 20)], IDENTITY_SCHEMA)
    keys_b = spark.createDataFrame([_key(2, 10), _key(1, 30)], IDENTITY_SCHEMA)
    facts_a = spark.createDataFrame([(1, 100, 5.0), (1, 100, 3.0), (1, 101, 7.0), (1, 102, float("nan")),
                                     (9, 100, 1.0)], FACTS)
    facts_b = spark.createDataFrame([(2, 100, 5.0), (2, 101, 4.0), (2, 102, 1.0)], FACTS)
    columns = ("child_object_id", "status", "points_a", "points_b", "points_both", "points_changed",
               "max_abs_diff", "mean_diff")
    got = runs.diff_result_runs(keys_a, facts_a, keys_b, facts_b).select(*columns)
    assert sorted(map(tuple, got.collect())) == [
        (10, "common", 2, 3, 2, 1, 3.0, -1.5), (20, "removed", 0, 0, 0, 0, None, None),
        (30, "added", 0, 0, 0, 0, None, None)]


def test_no_exchange_of_a_chosen_day_helps():
    rng = np.random.default_rng(5)
    for days, k in itertools.product((1, 2, 9, 30), (1, 3, 40)):
        points = rng.normal(size=(days, 4)).round(1)
        distances = np.linalg.norm(points[:, None] - points[None], axis=2)
        chosen = choose_days(distances, k)
        assert len(set(chosen)) == min(k, days)
        total = distances[:, chosen].min(axis=1).sum()
        for place, day in itertools.product(range(len(chosen)), set(range(days)) - set(chosen)):
            other = [*chosen[:place], day, *chosen[place + 1:]]
            assert distances[:, other].min(axis=1).sum() >= total * (1 - 1e-6)


def test_days_missing_an_hour_take_the_average_of_the_others(spark):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    rows = [("Z", at(1, 0), 1.0), ("Z", at(1, 1), 4.0), ("Z", at(2, 0), 1.0), ("Z", at(2, 1), 6.0),
            ("Z", at(3, 0), 1.0), ("Z", at(4, 0), None)]
    lines = spark.createDataFrame(rows, "zone string, ts timestamp_ntz, load double")
    day = lambda n: dt.date(2024, 1, n)
    got = [tuple(r) for r in representative_days(lines, 1).orderBy("day").collect()]
    assert got == [(day(1), day(3), 1.0), (day(2), day(3), 1.0), (day(3), day(3), 0.0)]
    assert representative_days(lines.filter("load < 0")).count() == 0


def test_prices_from_a_result_folder(spark, scratch):
    model = price_model()
    frame = lambda name: spark.createDataFrame(*model[name])
    named = lambda df: df.toDF(*[c.title().replace("_", "") for c in df.columns])
    edges = [("Generator", "Node", "Nodes", "GenCoal1", "Node1"), ("Node", "Region", "Region", "Node1", "ZoneA")]
    write_csv(spark.createDataFrame(edges, MEMBERSHIP_SCHEMA), f"{scratch}/edges.csv")
    named(frame("series_keys")).write.parquet(f"{scratch}/run/fullkeyinfo")
    named(frame("periods")).drop("StartDate").write.parquet(f"{scratch}/run/period")
    with pytest.raises(MissingResultPartError, match="data/ is missing; period/ lacks column start_date"):
        result_folder.open_result_folder(spark, f"{scratch}/run", f"{scratch}/edges.csv")
    named(frame("periods")).write.mode("overwrite").parquet(f"{scratch}/run/period")
    named(frame("result_values")).write.partitionBy("DataFileId").parquet(f"{scratch}/run/data")
    got = result_folder.report_from_result_folder(spark, f"{scratch}/run", f"{scratch}/edges.csv",
                                                  output=f"{scratch}/out")
    assert [tuple(r)[1:] for r in got.orderBy("date").collect()] == [
        ("ZoneA", 100.0, 5000.0, 50.0), ("ZoneA", 120.0, 6600.0, 55.0)]
    assert spark.read.csv(f"{scratch}/out/generation", header=True).count() == 4


def test_both_report_files_come_from_the_same_unit_hours(spark, scratch, monkeypatch):
    tables = price_model()
    facts, schema = tables["result_values"]
    # One unit has a price but no generation in the second hour.
    tables["result_values"] = ([r for r in facts if r[:2] != (1, 101)], schema)
    t = Tables(spark, write_tables(spark, f"{scratch}/model", tables))
    opened = result_folder.ResultTables(t.result_values, t.series_keys, t.periods, named_edges(t))
    monkeypatch.setattr(result_folder, "open_result_folder", lambda *_: opened)
    plans, write = [], result_folder.write_csv

    def noted(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, path)

    monkeypatch.setattr(result_folder, "write_csv", noted)
    got = result_folder.report_from_result_folder(spark, "run", "edges", output=f"{scratch}/out")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, market.zonal_price_report(t).collect()))
    written = read_csv(spark, f"{scratch}/out/generation", market.UNIT_GENERATION_SCHEMA)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, market.generation_by_unit(t).collect()))
    assert len(plans) == 2 and all("InMemoryTableScan" in plan for plan in plans)
