"""Hard negatives against brute force, on vectors made up for the test."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattframe.llm import hard_negatives as module
from wattframe.llm.hard_negatives import _spanning_tree, bounded_scores, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int"
COLUMNS = ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def brute_force(rows, anchors, scale=256):
    def usable(rows):
        return [(i, [math.floor(scale * float(np.float32(x))) for x in v], y) for i, v, y in rows
                if None not in (i, v, y) and v and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in v)]
    out, rows = [], usable(rows)
    for a, va, ya in {r[0]: r for r in reversed(sorted(usable(anchors), key=lambda r: (r[0], r[2], r[1])))}.values():
        scored = sorted((-sum(map(int.__mul__, va, v)), i, y) for i, v, y in rows if i != a and len(v) == len(va))
        for p, positive, _ in [s for s in scored if s[2] == ya][:5]:
            fits = [s for s in scored if s[2] != ya and -50 * p <= -100 * s[0] <= -95 * p][:3]
            out += [(a, positive, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(fits)]
    return sorted(out)


def found(df):
    return sorted(tuple(r) for r in df.select(*COLUMNS).collect())


@pytest.mark.parametrize("spread", [0.02, 1.0])
def test_equals_brute_force(spark, monkeypatch, spread):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(k, [float(x) for x in np.round(centres[k % 6] + spread * rng.normal(size=8), 1)], int(rng.integers(3)))
            for k in range(600)]
    monkeypatch.setattr(module, "TILE_ROWS", 100)
    monkeypatch.setattr(module, "TILE_ANCHORS", 9)
    anchors = [r for r in rows if r[0] % 20 == 0]
    df = spark.createDataFrame(rows, SCHEMA)
    assert found(hard_negatives(df, df.filter("vec_id % 20 = 0"))) == brute_force(rows, anchors)


def test_bounds_leave_out_rows_that_cannot_matter():
    rng = np.random.default_rng(4)
    rows = rng.integers(-50, 50, size=(500, 4))
    anchors = rows[0] + rng.integers(-1, 2, size=(30, 4))
    tree = _spanning_tree(module.pd.DataFrame({"anchor_id": range(30), "vector": list(anchors)}))
    parents = np.array([-1 if p is None or p != p else int(p) for p in tree["parent_id"]])
    scored = 0
    wanted = lambda a, low, high: high >= np.partition(low, -5)[-5]
    for a, places, scores in bounded_scores(rows, anchors, parents, tree["edge"].to_numpy(), wanted):
        assert (scores == rows[places] @ anchors[a]).all()
        assert set(np.argsort(-(rows @ anchors[a]), kind="stable")[:5]) <= set(places) or len(scores) >= 5
        assert sorted(scores)[-5:] == sorted(rows @ anchors[a])[-5:]
        scored += len(places)
    assert scored < 0.3 * len(rows) * len(anchors)


def test_odd_rows(spark):
    rng, nan, inf = random.Random(1), float("nan"), float("inf")
    rows = [(k, [rng.choice([0.0, 0.5, 1.0]) for _ in range(3)], k % 2) for k in range(40)]
    rows += [(50, None, 1), (51, [1.0, None, 1.0], 1), (52, [nan, 1.0, 1.0], 1), (53, [inf, 1.0, 1.0], 0), (54, [], 0),
             (55, [1.0, 1.0, 1.0], None), (None, [1.0, 1.0, 1.0], 1), (56, [0.0, 0.0, 0.0], 1), (57, [3e38, 1.0, 1.0], 1),
             (58, [9e5, 1.0, 1.0], 1), (60, [1.0, 1.0], 0), (61, [1.0, 0.5], 1), (62, [1.0, 1.0], 0), rows[4], rows[5], rows[5]]
    df = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("kept") for c in ("size", "row", "rank", "tile")})
    assert found(hard_negatives(df, df)) == brute_force(rows, rows)
    assert found(hard_negatives(df.limit(0), df.limit(0))) == []
    assert found(hard_negatives(df, df.limit(0))) == []
