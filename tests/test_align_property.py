"""Alignment of sources agrees with chained pandas merges for every mode."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wattframe.operators.series import align_sources

START = dt.datetime(2024, 1, 1)
SOURCES = ("s1", "s2", "s3")
HOW = {"union": "outer", "intersection": "inner", "use-first-file": "left",
       "use-last-file": "right"}

source_rows = st.lists(st.tuples(st.sampled_from(["Z1", "Z2"]), st.integers(0, 6),
                                 st.one_of(st.none(), st.floats(-5, 5, allow_nan=False))),
                       max_size=10, unique_by=lambda r: (r[0], r[1]))


def _expected(frames, mode):
    merged = None
    for k, f in enumerate(frames, start=1):
        f = f.rename(columns={"generation": f"generation_{k}"})
        merged = f if merged is None else merged.merge(f, on=["zone", "ts"], how=HOW[mode])
    out = []
    for rec in merged.itertuples(index=False):
        out.append(tuple(None if (isinstance(v, float) and pd.isna(v)) else v for v in rec))
    return sorted(out, key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.tuples(source_rows, source_rows, source_rows),
       mode=st.sampled_from(sorted(HOW)))
def test_align_matches_pandas(spark, rows, mode):
    frames, records = [], []
    for src, part in zip(SOURCES, rows):
        recs = [(src, z, START + dt.timedelta(hours=h), v) for z, h, v in part]
        records += recs
        frames.append(pd.DataFrame([(z, t, v) for _, z, t, v in recs],
                                   columns=["zone", "ts", "generation"]).astype(
            {"zone": "object", "ts": "datetime64[ns]", "generation": "float64"}))
    df = spark.createDataFrame(records, "source_file string, zone string, ts timestamp_ntz, "
                                        "generation double")
    got = align_sources(df, SOURCES, mode, measures=("generation",))
    rows_got = sorted((tuple(r) for r in got.collect()), key=repr)
    exp = _expected(frames, mode)
    norm = lambda rs: sorted((tuple(None if v is None else (v.to_pydatetime() if hasattr(v, "to_pydatetime") else v)
                                    for v in r) for r in rs), key=repr)
    assert norm(rows_got) == norm(exp)
