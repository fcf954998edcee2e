"""Fills, positions, steps and gaps agree with plain pandas on random series,
including series that span many time buckets."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from wattframe.operators import ordered

START = dt.datetime(2024, 1, 1)


def _series(seed: int, n: int = 120, keys=("A", "B", "C")) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    frames = []
    for k in keys:
        hours = np.sort(rng.choice(np.arange(n * 2), size=n, replace=False))
        v = rng.normal(50, 10, n)
        v[rng.random(n) < 0.3] = np.nan
        frames.append(pd.DataFrame({"zone": k, "ts": [START + dt.timedelta(hours=int(h)) for h in hours],
                                    "v": v}))
    # One series with only nulls, one with a single row.
    frames.append(pd.DataFrame({"zone": "N", "ts": [START, START + dt.timedelta(hours=5)],
                                "v": [np.nan, np.nan]}))
    frames.append(pd.DataFrame({"zone": "S", "ts": [START], "v": [1.5]}))
    return pd.concat(frames, ignore_index=True)


def _spark(spark, pdf):
    rows = [(z, t.to_pydatetime(), None if np.isnan(v) else float(v))
            for z, t, v in pdf[["zone", "ts", "v"]].itertuples(index=False)]
    return spark.createDataFrame(rows, "zone string, ts timestamp_ntz, v double")


def _collect(df):
    return sorted((r["zone"], r["ts"], None if r["v"] is None else round(r["v"], 9))
                  for r in df.select("zone", "ts", "v").collect())


def _expected(pdf, fill):
    out = []
    for z, g in pdf.sort_values("ts").groupby("zone", sort=False):
        g = g.copy()
        g["v"] = fill(g["v"])
        for t, v in g.dropna(subset=["v"])[["ts", "v"]].itertuples(index=False):
            out.append((z, t.to_pydatetime(), round(float(v), 9)))
    return sorted(out)


@pytest.mark.parametrize("bucket", [3600 * 7, 86_400])
@pytest.mark.parametrize("seed", [1, 2])
def test_forward_fill(spark, seed, bucket):
    pdf = _series(seed)
    got = ordered.forward_fill(_spark(spark, pdf), ["zone"], "ts", ["v"], bucket_seconds=bucket)
    assert _collect(got) == _expected(pdf, lambda s: s.ffill())


@pytest.mark.parametrize("bucket", [3600 * 7, 86_400])
def test_backward_fill(spark, bucket):
    pdf = _series(3)
    got = ordered.backward_fill(_spark(spark, pdf), ["zone"], "ts", ["v"], bucket_seconds=bucket)
    assert _collect(got) == _expected(pdf, lambda s: s.bfill())


@pytest.mark.parametrize("bucket", [3600 * 5, 86_400])
def test_interpolate_by_position(spark, bucket):
    pdf = _series(4)
    got = ordered.interpolate(_spark(spark, pdf), ["zone"], "ts", ["v"], bucket_seconds=bucket)
    # Linear by row position; trailing nulls take the last value; leading nulls stay.
    assert _collect(got) == _expected(
        pdf, lambda s: s.reset_index(drop=True).interpolate(method="linear").set_axis(s.index))


def test_infer_frequency_and_gaps(spark):
    hours = [0, 1, 2, 3, 4, 10, 11, 12, 13, 30, 31]
    rows = [("A", START + dt.timedelta(hours=h)) for h in hours]
    # Two steps of 2 and two of 3 hours: the tie goes to the smaller step.
    rows += [("B", START + dt.timedelta(hours=h)) for h in (0, 2, 4, 7, 10)]
    rows += [("C", START)]
    df = spark.createDataFrame(rows, "zone string, ts timestamp_ntz")
    freq = {r["zone"]: (r["step_seconds"], r["steps"])
            for r in ordered.infer_frequency(df, ["zone"], "ts", bucket_seconds=7200).collect()}
    assert freq == {"A": (3600, 10), "B": (7200, 4), "C": (None, 0)}
    gaps = sorted((r["gap_start"], r["gap_seconds"])
                  for r in ordered.detect_gaps(df, ["zone"], "ts", bucket_seconds=7200).collect())
    assert gaps == [(START + dt.timedelta(hours=4), 6 * 3600),
                    (START + dt.timedelta(hours=13), 17 * 3600)]
