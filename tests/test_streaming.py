"""Both streams end equal to their batch counterparts after a stop, a restart and a
file landing twice."""

from __future__ import annotations

import os

import pytest

from tests.helpers import write_tables
from tests.model_fixture import price_model
from wattframe.plans.loading import valid_distinct_facts
from wattframe.sources.tables import TABLE_SCHEMAS, Tables
from wattframe.streaming.ingest import (
    IngestPaths, append_new, read_accepted, read_quarantine, run_ingest_once)

FACTS = TABLE_SCHEMAS["result_values"]


def _land(spark, landing, name, rows):
    spark.createDataFrame(rows, FACTS).coalesce(1).write.parquet(os.path.join(landing, name))


def _rows(df):
    rows = df.select("series_id", "period_id", "value", "data_file_id").collect()
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is None, v or 0) for v in r))


@pytest.fixture
def model(spark, tmp_path):
    return Tables(spark, write_tables(spark, str(tmp_path / "model"), price_model()))


def test_ingest_survives_restart_and_repeats(spark, model, tmp_path):
    landing = str(tmp_path / "landing")
    paths = IngestPaths(str(tmp_path / "ok"), str(tmp_path / "bad"), str(tmp_path / "ckpt"))
    first = [(1, 100, 100.0, 1), (1, 100, 100.0, 1), (2, 100, float("nan"), 1), (9, 100, 1.0, 2)]
    _land(spark, landing, "a", first)
    run_ingest_once(spark, landing, model.series_keys, model.periods, paths)
    later = [(1, 101, 120.0, 1), (2, 100, None, 1), (3, 999, 5.0, 1), (1, 100, 100.0, 1),
             (2, 101, 90.0, 3)]
    _land(spark, landing, "b", later)
    _land(spark, landing, "c", first)
    run_ingest_once(spark, landing, model.series_keys, model.periods, paths)
    run_ingest_once(spark, landing, model.series_keys, model.periods, paths)
    everything = spark.createDataFrame(first + later + first, FACTS)
    expected = valid_distinct_facts(everything, model.series_keys, model.periods)
    assert _rows(read_accepted(spark, paths)) == _rows(expected)
    # NaN and null are the same missing value, so (2, 100) lands once.
    assert sum(1 for r in _rows(read_accepted(spark, paths)) if r[:2] == (2, 100)) == 1
    reasons = sorted(r["reason"] for r in read_quarantine(spark, paths).collect())
    assert reasons == ["unknown_period", "unknown_series", "unknown_series"]


def test_a_batch_that_is_run_again_adds_only_missing_facts(spark, tmp_path):
    paths = IngestPaths(str(tmp_path / "ok"), str(tmp_path / "bad"), str(tmp_path / "ckpt"))
    written = [(1, 100, 1.0, 1), (1, 100, 1.0, 1), (2, 100, None, 2)]
    whole = written + [(3, 100, 3.0, 1), (2, 100, None, 2), (1, 100, 1.0, 3)]
    for rows in (written, whole, whole):
        append_new(spark, spark.createDataFrame(rows, FACTS), paths.accepted)
    assert _rows(read_accepted(spark, paths)) == _rows(spark.createDataFrame(whole, FACTS).distinct())


def test_ingest_holds_no_state_of_past_rows(spark, model, tmp_path):
    landing = str(tmp_path / "landing")
    paths = IngestPaths(str(tmp_path / "ok"), str(tmp_path / "bad"), str(tmp_path / "ckpt"))
    _land(spark, landing, "a", [(1, 100, 100.0, 1), (2, 100, 90.0, 1)])
    run_ingest_once(spark, landing, model.series_keys, model.periods, paths)
    assert len(_rows(read_accepted(spark, paths))) == 2
    assert not os.path.exists(os.path.join(paths.accepted_checkpoint, "state"))
