"""Forward fill, backward fill and interpolation agree with pandas on random series
for any bucket width, including buckets holding a single row."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wattframe.operators import ordered

START = dt.datetime(2024, 1, 1)

series = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 40),
                            st.one_of(st.none(), st.integers(-20, 20).map(float))),
                  min_size=1, max_size=25, unique_by=lambda r: (r[0], r[1]))

FILLS = {
    "forward": (ordered.forward_fill, lambda s: s.ffill()),
    "backward": (ordered.backward_fill, lambda s: s.bfill()),
    "interpolate": (ordered.interpolate,
                    lambda s: s.reset_index(drop=True).interpolate(method="linear").set_axis(s.index)),
}


def _expected(rows, fill):
    pdf = pd.DataFrame([(z, START + dt.timedelta(hours=h), v) for z, h, v in rows],
                       columns=["zone", "ts", "v"]).astype({"v": "float64"})
    out = []
    for z, g in pdf.sort_values("ts").groupby("zone", sort=False):
        g = g.assign(v=fill(g["v"])).dropna(subset=["v"])
        out += [(z, t.to_pydatetime(), round(float(v), 9)) for t, v in g[["ts", "v"]].itertuples(index=False)]
    return sorted(out)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=series, how=st.sampled_from(sorted(FILLS)), bucket_hours=st.integers(1, 12))
def test_fill_matches_pandas(spark, rows, how, bucket_hours):
    op, fill = FILLS[how]
    df = spark.createDataFrame([(z, START + dt.timedelta(hours=h), v) for z, h, v in rows],
                               "zone string, ts timestamp_ntz, v double")
    got = op(df, ["zone"], "ts", ["v"], bucket_seconds=bucket_hours * 3600)
    rows_got = sorted((r["zone"], r["ts"], round(r["v"], 9)) for r in got.collect())
    assert rows_got == _expected(rows, fill)
