"""Exact distributed quantiles agree with pandas however few values a task may hold,
with ties, nulls and groups of one value."""

from __future__ import annotations

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wattframe.operators.quantiles import exact_quantiles

PROBS = {"q25": 0.25, "median": 0.5, "q75": 0.75, "q90": 0.9}
rows = st.lists(st.tuples(st.sampled_from(["A", "B", "C"]),
                          st.one_of(st.none(), st.integers(-5, 5).map(float))),
                min_size=1, max_size=30)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, gathered=st.sampled_from([30, 10_000]))
def test_quantiles_match_pandas(spark, data, gathered):
    df = spark.createDataFrame(data, "g string, x double")
    got = {r["g"]: r.asDict() for r in exact_quantiles(df, ["g"], "x", PROBS, gathered).collect()}
    pdf = pd.DataFrame(data, columns=["g", "x"]).astype({"x": "float64"}).dropna()
    expected = {g: {n: s.quantile(p) for n, p in PROBS.items()} for g, s in pdf.groupby("g")["x"]}
    assert set(got) == set(expected)
    for g, qs in expected.items():
        for name, value in qs.items():
            assert got[g][name] == pytest.approx(value, abs=1e-12), (g, name)


def test_large_groups_are_searched_in_passes(spark):
    df = spark.range(200_000).selectExpr(
        "IF(id % 3 = 0, NULL, 'hot') AS g", "CASE WHEN id % 2 = 0 THEN 7.0 ELSE hash(id) / 1e3 END AS x")
    got = {r["g"]: r.asDict() for r in exact_quantiles(df, ["g"], "x", PROBS, 3000).collect()}
    pdf = df.toPandas()
    for g, own in ((None, pdf[pdf["g"].isna()]), ("hot", pdf[pdf["g"] == "hot"])):
        for name, p in PROBS.items():
            assert got[g][name] == pytest.approx(own["x"].quantile(p), rel=1e-12), (g, name)


def test_values_are_neither_sorted_nor_checkpointed(spark, sf0001):
    """Only one row per group is checkpointed, and no exchange is by range."""
    df = spark.read.parquet(f"{sf0001}/comparison_inputs.parquet")
    plan = exact_quantiles(df, ["zone"], "price", PROBS)._jdf.queryExecution().toString()
    assert "rangepartitioning" not in plan and "comparison_inputs" in plan
