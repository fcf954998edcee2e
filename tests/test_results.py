"""Filtered extracts over a two-series star schema, and the filter rules."""

from __future__ import annotations

import datetime as dt

import pytest

from wattframe.operators.filters import filter_date_range, filter_values, filter_wildcard
from wattframe.plans.extract import EmptyResultError, extract_results, extract_results_job
from wattframe.plans.results import UnknownNameError, resolve_names
from wattframe.sources.tables import TABLE_SCHEMAS
from tests.helpers import write_tables

D1, D2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)


def _key(sid, prop, obj, unit):
    return (sid, 1, sid, 1, "Gas Zones", "Hub", "System", prop, "ST", "Interval", "All Periods",
            "S1", unit, "TestModel", obj, "Hub")


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    s = TABLE_SCHEMAS
    tables = {
        "series_keys": ([_key(1, "Price", "Alberta", "$/GJ"), _key(2, "Demand", "Texas", "GJ")],
                        s["series_keys"]),
        "periods": ([(10, D1, D1), (11, D2, D2 + dt.timedelta(hours=12))], s["periods"]),
        "result_values": ([(1, 10, 10.0, 1), (1, 11, 20.0, 1), (2, 10, 30.0, 1), (2, 11, 40.0, 1)],
                          s["result_values"]),
    }
    root = str(tmp_path_factory.mktemp("star"))
    write_tables(spark, root, tables)
    return root


def _frames(spark, root):
    from wattframe.sources.tables import Tables
    t = Tables(spark, root)
    return t.result_values, t.series_keys, t.periods


def test_collection_and_property_filter(spark, star):
    df = extract_results(*_frames(spark, star), ["gas zones"], ["PRICE"])
    assert df.count() == 2
    assert df.columns == ["phase_name", "period_type_name", "category_name", "object_name",
                          "property_name", "sample_name", "start_date", "value", "measure",
                          "model_name"]


def test_start_date_bound(spark, star):
    df = extract_results(*_frames(spark, star), ["Gas Zones"], ["Price"], start_date="2024-01-02")
    assert [r["value"] for r in df.collect()] == [20.0]


def test_end_date_includes_a_period_ending_at_noon(spark, star):
    df = extract_results(*_frames(spark, star), ["Gas Zones"], ["Price"], end_date="2024-01-02")
    assert df.count() == 2


def test_no_match_fails(spark, star):
    with pytest.raises(EmptyResultError):
        extract_results_job(spark, star, collection_names=["Nope"], property_names=["Price"])


def test_collection_and_property_lists_are_required(spark, star):
    with pytest.raises(ValueError):
        extract_results(*_frames(spark, star), [], ["Price"])


def test_wildcards_take_underscore_and_percent_literally(spark):
    names = spark.createDataFrame([("a_b1",), ("axb1",), ("A_B22",), ("50%_x",), ("50ab_x",),
                                   (None,)], "child_object_name string")
    got = sorted(r[0] for r in filter_wildcard(names, ["a_b*"]).collect())
    assert got == ["A_B22", "a_b1"]
    got = [r[0] for r in filter_wildcard(names, ["50%?x"]).collect()]
    assert got == ["50%_x"]


def test_value_lists_ignore_case_and_match_null(spark):
    df = spark.createDataFrame([("Gen", 1), ("gen ", 2), (None, 3), ("Load", 4)],
                               "property_name string, n int")
    got = sorted(r["n"] for r in filter_values(df, {"property_name": ["GEN", None]}).collect())
    assert got == [1, 3]
    assert filter_values(df, {"property_name": []}).count() == 4


def test_date_range_on_two_columns(spark, star):
    from wattframe.sources.tables import Tables
    periods = Tables(spark, star).periods
    assert filter_date_range(periods, "2024-01-02", None).count() == 1
    assert filter_date_range(periods, None, "2024-01-01").count() == 1


def test_resolve_names_lowest_id_wins_and_unknown_fails(spark):
    catalogue = spark.createDataFrame(
        [(7, 1, "Generation"), (3, 2, "generation "), (5, 1, "GENERATION"), (9, 1, "Load")],
        "property_id bigint, lang_id bigint, name string")
    got = {r["request"]: r["property_id"]
           for r in resolve_names(spark, catalogue, ["Generation", "generation", "Load"]).collect()}
    assert got == {"Generation": 5, "Load": 9}
    with pytest.raises(UnknownNameError):
        resolve_names(spark, catalogue, ["Generation", "Nope"]).collect()
