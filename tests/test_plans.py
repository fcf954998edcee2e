"""Plan shape: fact-table jobs keep Python out of the hot path, never funnel fact rows
through a single partition, and give the same rows however the facts are split."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from tests.helpers import assert_same_rows
from wattframe.plans import comparison, extract, market
from wattframe.sources.tables import TABLE_SCHEMAS, Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")

JOBS = {
    "zonal_price_report": lambda t: market.zonal_price_report(t),
    "unit_revenue_report": lambda t: market.unit_revenue_report(t),
    "compare_model_generation": lambda t: market.compare_model_generation(t),
    "extract_results": lambda t: extract.extract_results(
        t.result_values, t.series_keys, t.periods, ["Generators"], ["Generation", "price*"]),
    "compare_all_pairs": lambda t: comparison.compare_all_pairs(t),
    "forward_fill": lambda t: comparison.forward_fill(t),
}


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, os.path.join(data_root(), "sf0.001"))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_single_partition(tables, name):
    plan = _plan(JOBS[name](tables))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert "SinglePartition" not in plan, plan


def test_fact_filters_reach_the_scan(tables):
    plan = _plan(market.zonal_price_report(tables))
    assert "PushedFilters: [IsNotNull(series_id), IsNotNull(period_id)]" in plan
    # Only the three fact columns the report needs are read.
    assert "ReadSchema: struct<series_id:bigint,period_id:bigint,value:double>" in plan


@pytest.mark.parametrize("name", ["zonal_price_report", "compare_model_generation",
                                  "extract_results"])
def test_same_rows_after_repartitioning_facts(spark, tables, tmp_path, name):
    root = str(tmp_path)
    for table in TABLE_SCHEMAS:
        df = getattr(tables, table)
        if table == "result_values":
            df = df.repartition(7)
        df.write.parquet(os.path.join(root, f"{table}.parquet"))
    assert_same_rows(JOBS[name](Tables(spark, root)), JOBS[name](tables).toPandas(),
                     rel=1e-9, abs_tol=1e-9)


def test_data_file_pruning_on_a_partitioned_fact_folder(spark, tables, tmp_path):
    from wattframe.sources.results import scan_partitioned_parquet
    root = str(tmp_path)
    (tables.result_values.withColumnRenamed("data_file_id", "dataFileId")
     .write.partitionBy("dataFileId").parquet(f"{root}/data"))
    tables.series_keys.write.parquet(f"{root}/fullkeyinfo")
    tables.periods.write.parquet(f"{root}/period")
    folder = scan_partitioned_parquet(spark, root)
    args = (folder.facts, folder.series, folder.periods, ["Generators"], ["Generation"])
    pruned = extract.extract_results(*args, prune_data_files=True)
    assert "dynamicpruning" in _plan(pruned).lower()
    assert_same_rows(pruned, extract.extract_results(*args).toPandas())


@pytest.mark.parametrize("name", ["zonal_price_report", "compare_model_generation",
                                  "unit_revenue_report", "extract_results"])
def test_fact_table_is_scanned_once(tables, name):
    plan = _plan(JOBS[name](tables))
    assert plan.count("result_values.parquet") == 1, plan
