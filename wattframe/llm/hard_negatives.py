"""Hard negatives: rows of another label that score somewhat lower than an anchor's positives.

Anchors are compared with all rows in tiles of bounded size. Within a tile they are visited
along a spanning tree of short edges. The scores of an anchor tell those of the next one to
within the length of the edge times the length of each row, so only rows that may still
reach what is asked are scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattframe.llm.staging import staged

#: Rows and anchors compared in one task.
TILE_ROWS, TILE_ANCHORS = 8_000, 2_000
#: Squared length of the longest vector whose inner products surely fit 64 bits.
LONGEST = float(1 << 62)


def _spanning_tree(frame: pd.DataFrame) -> pd.DataFrame:
    """Join each anchor to the closest one already in the tree, the closest of all next."""
    points = np.stack(frame["vector"]).astype(float)
    parent, edge = np.full(len(points), -1), np.full(len(points), np.inf)
    left, node = np.ones(len(points), bool), 0
    for _ in range(len(points) - 1):
        left[node] = False
        far = np.linalg.norm(points - points[node], axis=1)
        closer = left & (far < edge)
        parent[closer], edge[closer] = node, far[closer]
        node = int(np.where(left, edge, np.inf).argmin())
    ids = frame["anchor_id"].to_numpy()
    return frame.assign(parent_id=[ids[p] if p >= 0 else None for p in parent], edge=np.where(parent < 0, 0, edge))


def _exact(rows: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both in the fastest number type that holds every inner product exactly."""
    largest = np.linalg.norm(rows.astype(float), axis=1).max() * np.linalg.norm(anchors.astype(float), axis=1).max()
    kind = np.float32 if largest < 1 << 23 else np.float64 if largest < 1 << 52 else np.int64
    return rows.astype(kind), anchors.astype(kind)


def bounded_scores(rows: np.ndarray, anchors: np.ndarray, parents: np.ndarray, edges: np.ndarray,
                   wanted: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Exact scores of the rows that each anchor may want: anchor, places of the rows, scores.

    `wanted(anchor, low, high)` picks rows by bounds of their scores.
    """
    lengths, own = (np.linalg.norm(x.astype(float), axis=1) for x in (rows, anchors))
    rows, anchors = _exact(rows, anchors)
    below: dict[int, list[int]] = {}
    for a, p in enumerate(parents):
        below.setdefault(p, []).append(a)
    queue = [(a, np.full(len(rows), -np.inf), np.full(len(rows), np.inf)) for a in below.get(-1, [])]
    while queue:
        a, low, high = queue.pop()
        reach = (edges[a] + 1e-9 * own[a]) * lengths + 1  # with room for rounding
        low, high = low - reach, high + reach
        places = np.flatnonzero(wanted(a, low, high))
        few = 4 * len(places) < len(rows)
        scores = (rows[places] @ anchors[a] if few else (rows @ anchors[a])[places]).astype(np.int64)
        low[places] = high[places] = scores
        yield a, places, scores
        queue += [(c, low, high) for c in below.get(a, [])]


def _first(places: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Which k of the scores are the largest, ties to smaller ids."""
    if len(places) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        near = np.arange(len(places))
    return near[np.lexsort((ids[places[near]], -scores[near]))[:k]]


def _tile(rows: pd.DataFrame, anchors: pd.DataFrame) -> tuple:
    place = {a: k for k, a in enumerate(anchors["anchor_id"])}
    parents = np.array([place.get(p, -1) if pd.notna(p) else -1 for p in anchors["parent_id"]])
    return (np.stack(rows["vector"]), np.stack(anchors["vector"]), parents, anchors["edge"].to_numpy(),
            rows["vec_id"].to_numpy(), rows["label"].to_numpy(), anchors["anchor_id"].to_numpy(), anchors["label"].to_numpy())


def _positives(k: int):
    """The k best rows of an anchor's own label in a tile."""
    def run(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(anchors):
            *compared, ids, labels, anchor_ids, own = _tile(rows, anchors)

            def wanted(a: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                same = (labels == own[a]) & (ids != anchor_ids[a])
                sure = low[same]
                return same & (high >= np.partition(sure, -k)[-k]) if len(sure) > k else same

            for a, places, scores in bounded_scores(*compared, wanted):
                found += [(anchor_ids[a], ids[places[b]], scores[b]) for b in _first(places, scores, ids, k)]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score"])
    return run


def _negatives(k: int, least: int, most: int):
    """For each positive of an anchor, the k best rows of other labels within its window."""
    def run(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(anchors):
            *compared, ids, labels, anchor_ids, own = _tile(rows, anchors)
            scores_of = [[int(s) for s in p] for p in anchors["positive_scores"]]
            spans = [[(-(-least * s // 100), most * s // 100) for s in p] for p in scores_of]

            def wanted(a: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
                bottom, top = min(s[0] for s in spans[a]), max(s[1] for s in spans[a])
                return (labels != own[a]) & (ids != anchor_ids[a]) & (high >= bottom) & (low <= top)

            for a, places, scores in bounded_scores(*compared, wanted):
                for number, (bottom, top) in enumerate(spans[a]):
                    inside = np.flatnonzero((scores >= bottom) & (scores <= top))
                    best = inside[_first(places[inside], scores[inside], ids, k)]
                    found += [(anchor_ids[a], number, ids[places[b]], scores[b]) for b in best]
        return pd.DataFrame(found, columns=["anchor_id", "number", "negative_id", "negative_score"])
    return run


def _ranked(df: DataFrame, by: list[str], score: str, tie: str, k: int) -> DataFrame:
    """The k rows of each group with the largest scores, numbered from 1."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), tie)
    return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95, scale: int = 256) -> DataFrame:
    """Mine negatives for training triplets: an anchor, a positive and a negative.

    Both tables have `vec_id`, `embedding` and `label`. Components x count as floor(scale * x),
    and a row's score is its inner product with the anchor, ties going to the smaller id. For
    each of an anchor's best `positives` rows of its own label, the best `negatives` rows of
    other labels are returned whose score is from `least` to `most` percent of the positive's.

    Rows take no part whose id, label or vector is null, whose vector holds a null or a
    component that is not finite, or is longer than 2^31 after scaling. Vectors are compared
    with those of as many components. An anchor is no partner of rows with its own id; a
    repeated anchor is answered once, by its smallest label and vector, a repeated row found as
    often as it occurs. Other columns are not read.

    Returns `anchor_id`, `positive_id`, `rank` from 1, `negative_id`, `positive_score` and
    `negative_score`.
    """
    kind, label = dict(vectors.dtypes)["vec_id"], dict(vectors.dtypes)["label"]

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
        length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
        short = F.forall("embedding", lambda x: F.abs(x.cast("double")) * scale < LONGEST)
        return (df.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite & short)
                .select("vec_id", "label", scaled.alias("vector")).filter(length <= LONGEST)
                .withColumn("size", F.size("vector")))

    # Rows are dealt out by a number of their own, so that repeated ones spread over all tiles.
    rows = staged(usable(vectors).withColumn("row", F.monotonically_increasing_id()), "rows")
    anchors = (usable(anchors).groupBy(F.col("vec_id").alias("anchor_id"))
               .agg(F.min(F.struct("label", "vector", "size")).alias("own")).select("anchor_id", "own.*"))
    anchors = staged(anchors, "anchors")
    tiles, blocks = -(-rows.count() // TILE_ROWS) or 1, -(-anchors.count() // TILE_ANCHORS) or 1
    trees = (anchors.withColumn("block", F.pmod(F.xxhash64("anchor_id"), F.lit(blocks)).cast("int"))
             .groupBy("size", "block").applyInPandas(_spanning_tree, f"anchor_id {kind}, label {label}, vector array<long>, "
                                                     f"size int, block int, parent_id {kind}, edge double"))
    trees = staged(trees, "trees")
    rows = (rows.withColumn("tile", F.pmod(F.xxhash64("row"), F.lit(tiles)).cast("int"))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    each_tile = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    tile = ["size", "block", "tile"]

    def compared(asked: DataFrame, search: Callable, result: str) -> DataFrame:
        return (rows.groupBy(*tile).cogroup(asked.withColumn("tile", each_tile).groupBy(*tile))
                .applyInPandas(search, f"anchor_id {kind}, {result}"))

    best = compared(trees, _positives(positives), f"positive_id {kind}, positive_score long")
    best = _ranked(best, ["anchor_id"], "positive_score", "positive_id", positives)
    # Below zero, a share of the score is larger than the score, and no row can match.
    best = staged(best.filter("positive_score >= 0").withColumn("number", F.col("rank") - 1).drop("rank"), "positives")
    scores = F.array_sort(F.collect_list(F.struct("number", "positive_score")))["positive_score"]
    asked = trees.join(best.groupBy("anchor_id").agg(scores.alias("positive_scores")), "anchor_id")
    found = compared(asked, _negatives(negatives, least, most), f"number int, negative_id {kind}, negative_score long")
    found = _ranked(found, ["anchor_id", "number"], "negative_score", "negative_id", negatives)
    return found.join(best, ["anchor_id", "number"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
