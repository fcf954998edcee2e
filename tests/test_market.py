"""Market reports on a hand-sized model whose prices are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import write_tables
from tests.model_fixture import H0, H1, SATURDAY_NOON, price_model
from wattframe.functions.calendar import day_of_week, peak_class, weekend_flag
from wattframe.plans import market
from wattframe.sources.tables import Tables


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("price_model"))
    return Tables(spark, write_tables(spark, root, price_model()))


def test_generation_weighted_price(model):
    rows = sorted(market.zonal_price_report(model).collect(), key=lambda r: r["date"])
    assert [(r["date"], r["zone"]) for r in rows] == [(H0, "ZoneA"), (H1, "ZoneA")]
    # Generation without a price still counts in the denominator.
    assert rows[0]["generation"] == 180 and rows[0]["revenue_est"] == 5000
    assert rows[0]["lmp_dollar_per_mwh"] == pytest.approx(27.777778, abs=1e-6)
    assert rows[1]["generation"] == 210 and rows[1]["revenue_est"] == 6600
    assert rows[1]["lmp_dollar_per_mwh"] == pytest.approx(31.428571, abs=1e-6)


def test_other_phase_selects_nothing(model):
    assert market.zonal_price_report(model, phase="LT").count() == 0


def test_unit_on_two_nodes_counts_once_per_node(spark, tmp_path):
    tables = price_model()
    rows, schema = tables["memberships"]
    # GenGas1 also sits on Node1; both nodes feed ZoneA, so its generation counts twice.
    tables["memberships"] = (rows + [(7, 2, 4, 11, 20, 30)], schema)
    t = Tables(spark, write_tables(spark, str(tmp_path), tables))
    first = min(market.zonal_price_report(t).collect(), key=lambda r: r["date"])
    assert first["generation"] == 260


def test_unlisted_category_is_unknown(model):
    techs = {r["object_id"]: r["technology"] for r in market.unit_technologies(model).collect()}
    assert techs[10] == "Coal" and techs[20] == "Gas"
    # The system object's category is in no category row; RenCat-less nodes fall back too.
    assert techs[1] == "Unknown" and techs[30] == "Unknown"


def test_saturday_is_offpeak_and_sunday_is_day_zero(spark):
    df = spark.createDataFrame([(SATURDAY_NOON,), (dt.datetime(2024, 1, 14, 9),),
                                (dt.datetime(2024, 1, 15, 8),), (dt.datetime(2024, 1, 15, 7),)],
                               "ts timestamp_ntz")
    got = df.select(day_of_week(F.col("ts")).alias("d"), weekend_flag(F.col("ts")).alias("w"),
                    peak_class(F.col("ts")).alias("p")).collect()
    assert [(r["d"], r["w"], r["p"]) for r in got] == [
        (6, "yes", "offpeak"), (0, "yes", "offpeak"), (1, "no", "peak"), (1, "no", "offpeak")]


def test_report_plan_has_no_python_and_broadcasts_dimensions(model):
    plan = market.zonal_price_report(model)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_start_ups(spark, tmp_path):
    tables = price_model()
    rows, schema = tables["result_values"]
    periods, pschema = tables["periods"]
    # GenGas1 stops at 02:00 and starts again at 03:00; GenCoal1 has a gap at 02:00.
    extra_periods = [(102, H1 + dt.timedelta(hours=1), H1 + dt.timedelta(hours=2)),
                     (103, H1 + dt.timedelta(hours=2), H1 + dt.timedelta(hours=3))]
    tables["periods"] = (periods + extra_periods, pschema)
    tables["result_values"] = (rows + [(2, 102, 0.0, 1), (2, 103, 5.0, 1), (1, 103, 7.0, 1)],
                               schema)
    t = Tables(spark, write_tables(spark, str(tmp_path), tables))
    got = {r["name"]: (r["hours_reported"], r["starts"])
           for r in market.unit_start_count(t).collect()}
    assert got == {"GenCoal1": (3, 2), "GenGas1": (4, 2)}


def test_sample_spread_moves_facts_once(spark, tmp_path):
    tables = price_model()
    rows, schema = tables["series_keys"]
    at = {f.split()[0]: k for k, f in enumerate(schema.split(", "))}

    def series(key, unit, sample):
        row = list(rows[0])
        row[at["series_id"]], row[at["child_object_name"]], row[at["sample_name"]] = key, unit, sample
        return tuple(row)

    tables["series_keys"] = ([series(1, "A", "Mean"), series(2, "A", "1"), series(3, "B", "Mean"), series(4, "B", "Mean"),
                              series(5, "C", None), series(6, "C", "Mean")], schema)
    tables["result_values"] = ([(k, 100, 10.0 * k, 1) for k in range(1, 7)] + [(1, 101, 1.0, 1)],
                               tables["result_values"][1])
    report = market.sample_spread_report(Tables(spark, write_tables(spark, str(tmp_path), tables)))
    got = sorted(tuple(r)[:1] + tuple(r)[3:] for r in report.collect())
    assert got == [("A", 2, 10.0, 20.0, 10.0, 10.0), ("C", 2, 50.0, 60.0, 10.0, 60.0)]
    plan = report._jdf.queryExecution().executedPlan().toString()
    moves = {line.split("Exchange")[1].split("[plan_id")[0] for line in plan.splitlines()
             if "Exchange" in line and "start_date" in line}
    assert len(moves) == 1
