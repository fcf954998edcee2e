"""Nearest neighbours by inner product, through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every row is then put into its leaf. A query walks
the tree best bin first: a priority queue always opens the closest node next, until enough
leaves are visited. How many are enough is measured on the sample; where these hold too few
rows, the query goes on.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.staging import staged

#: Most rows that the tree is fitted on, and queries that recall is measured with.
SAMPLE_ROWS, SAMPLE_QUERIES = 20_000, 400
BRANCHES, LEAF_ROWS = 8, 1_000
RECALL = 0.95
#: Most rows and queries compared in one task at a time.
TILE_ROWS, TILE_QUERIES = 16_000, 8_000


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that makes all equally long.

    Then the largest inner product with a query is also the smallest distance to it.
    """
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))
    return np.column_stack([scaled, rest])


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres ** 2).sum(axis=1) - 2 * points @ centres.T


def _clusters(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(8):
        near = _distances(points, centres).argmin(axis=1)
        centres = np.stack([points[near == c].mean(axis=0) if (near == c).any() else centres[c] for c in range(k)])
    return centres


class KMeansTree:
    """Nodes are numbered; `children[n]` are a node's children, none for a leaf."""

    def __init__(self, points: np.ndarray, rows_each: float) -> None:
        self.centres, self.children = [points.mean(axis=0)], [[]]
        self._grow(0, points, rows_each, np.random.default_rng(5))
        self.centres = np.stack(self.centres)
        self.leaves = [n for n, c in enumerate(self.children) if not c]

    def _grow(self, node: int, points: np.ndarray, rows_each: float, rng: np.random.Generator) -> None:
        if len(points) * rows_each <= LEAF_ROWS or len(points) < 4 * BRANCHES:
            return
        centres = _clusters(points, BRANCHES, rng)
        near = _distances(points, centres).argmin(axis=1)
        if np.bincount(near).max() == len(points):  # copies of one vector
            return
        first = len(self.centres)
        self.children[node] = list(range(first, first + BRANCHES))
        self.centres += list(centres)
        self.children += [[] for _ in centres]
        for c in range(BRANCHES):
            self._grow(first + c, points[near == c], rows_each, rng)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        at, open_nodes = np.zeros(len(points), np.int64), [0]
        while open_nodes:
            node = open_nodes.pop()
            here = np.flatnonzero(at == node)
            if self.children[node] and len(here):
                below = np.array(self.children[node])
                at[here] = below[_distances(points[here], self.centres[below]).argmin(axis=1)]
                open_nodes += self.children[node]
        return at

    def best_first(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in the order in which a priority queue of nodes by distance opens them."""
        far = ((self.centres - query) ** 2).sum(axis=1)
        queue = [(0.0, 0)]
        while queue:
            node = heapq.heappop(queue)[1]
            if not self.children[node]:
                yield node
            for c in self.children[node]:
                heapq.heappush(queue, (far[c], c))

    def leaves_for(self, query: np.ndarray, visits: int, sizes: dict[int, int], rows: int) -> list[int]:
        """The closest leaves, at least `visits` of them and until they hold this many rows."""
        chosen, held = [], 0
        for node in self.best_first(query):
            if len(chosen) >= visits and held >= rows:
                break
            chosen.append(node)
            held += sizes.get(node, 0)
        return chosen

    def visits_for(self, points: np.ndarray, queries: np.ndarray, k: int, recall: float) -> int:
        """Leaves to visit so that this share of the k nearest sample points is found."""
        leaf = self.leaf_of(points)
        needed = []
        for q in queries:
            order = {n: i for i, n in enumerate(self.best_first(q))}
            scores = points @ q
            near = np.argpartition(-scores, min(k, len(points) - 1))[:k]
            needed += [order[n] + 1 for n in leaf[near]]
        return int(np.quantile(needed, recall, method="higher")) if needed else 1


def _usable(vector: str) -> Column:
    """Whether a vector has only finite components, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _best(vectors: np.ndarray, point: np.ndarray, places: np.ndarray, scores: np.ndarray, k: int,
          slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact scores of the k rows with the largest inner product, ties to the first.

    `scores` may be off by `slack`, as products of whole tables are summed in any order.
    """
    if len(places) > k:
        places = places[scores >= np.partition(scores, -k)[-k] - 2 * slack]
    exact = (vectors[places] * point).sum(axis=1)  # the same for equal vectors
    first = np.lexsort((places, -exact))[:k]
    return places[first], exact[first]


def _search(k: int):
    """Compare the queries of one tile with the rows of the leaves that each visits."""
    def run(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(queries):
            rows = rows.sort_values("vec_id")  # so that ties go to smaller ids
            vectors, ids = np.stack(rows["vector"]).astype(float), rows["vec_id"].to_numpy()
            leaf, longest = rows["leaf"].to_numpy(), np.linalg.norm(vectors, axis=1).max()
            for start in range(0, len(queries), 256):
                part = queries.iloc[start:start + 256]
                points = np.stack(part["vector"]).astype(float)
                products = points @ vectors.T
                for q, point, leaves, scores in zip(part["query_id"], points, part["leaves"], products):
                    near = np.flatnonzero(np.isin(leaf, leaves) & (ids != q))
                    slack = 1e-12 * longest * np.linalg.norm(point)
                    chosen, exact = _best(vectors, point, near, scores[near], k, slack)
                    found += zip([q] * len(chosen), ids[chosen], exact)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The k rows of `vectors` with the largest inner product with each query, itself excepted.

    Both tables have `vec_id` and `embedding`. Returns `query_id`, `rank` from 1, `vec_id` and
    `score`; ties go to the smaller id. Vectors that are null, zero or hold a null or a
    component that is not finite take no part, nor do rows without an id; a repeated row is
    found as often as it occurs, and a repeated query answered once. Other columns are not read.
    """
    spark = vectors.sparkSession
    kind = dict(vectors.dtypes)["vec_id"]
    result = f"query_id {kind}, rank int, vec_id {kind}, score double"
    usable = lambda df: (df.filter(F.col("vec_id").isNotNull() & _usable("embedding"))
                         .select("vec_id", F.col("embedding").alias("vector")))
    vectors, queries = usable(vectors), usable(queries).dropDuplicates(["vec_id"])
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    count, longest = vectors.agg(F.count(F.lit(1)), F.max(norm)).first()
    if not count:
        return spark.createDataFrame([], result)
    # Rows are drawn by a hash of their id, about SAMPLE_ROWS of them, whatever the table's size.
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int((1 << 30) * min(1, SAMPLE_ROWS / count))
    sample = vectors.filter(drawn).limit(2 * SAMPLE_ROWS).toPandas()["vector"]
    sample = np.stack(sample if len(sample) else vectors.limit(1).toPandas()["vector"]).astype(float)
    points = lifted(sample, longest)
    tree = KMeansTree(points, count / len(points))
    # The sample is in the order of the table, whose start may be unlike the rest.
    asked = np.random.default_rng(7).permutation(len(sample))[:SAMPLE_QUERIES]
    flat = np.column_stack([sample[asked], np.zeros(len(asked))])
    flat /= np.linalg.norm(flat, axis=1, keepdims=True)
    visits = tree.visits_for(points, flat, k + 1, recall)
    shared = spark.sparkContext.broadcast(tree)

    @F.pandas_udf("int")
    def leaf_of(batch: pd.Series) -> pd.Series:
        return pd.Series(shared.value.leaf_of(lifted(np.stack(batch).astype(float), longest)))

    placed = staged(vectors.withColumn("leaf", leaf_of("vector")), "leaves")
    sizes = {r.leaf: r["count"] for r in placed.groupBy("leaf").count().collect()}  # at most a row per leaf
    counted = spark.sparkContext.broadcast(sizes)

    @F.pandas_udf("array<int>")
    def leaves_of(batch: pd.Series, own: pd.Series) -> pd.Series:
        out = []
        for v, n in zip(batch, own):
            q = np.append(np.asarray(v, float) / np.linalg.norm(np.asarray(v, float)), 0)
            out.append(shared.value.leaves_for(q, visits, counted.value, k + n))
        return pd.Series(out)

    # A query does not find itself, so rows with its own id do not count towards its k.
    repeated = placed.groupBy("vec_id").agg(F.count(F.lit(1)).alias("own")).filter("own > 1")
    queries = queries.join(repeated, "vec_id", "left").withColumn("own", F.coalesce("own", F.lit(1)))
    shelves, room = {}, 0
    for leaf in tree.leaves:  # neighbouring leaves share a tile while they fit
        if not shelves or room + sizes.get(leaf, 0) > TILE_ROWS:
            shelf, room = leaf, 0
        shelves[leaf], room = shelf, room + sizes.get(leaf, 0)
    rows_on = pd.Series(sizes, dtype=float).groupby(shelves).sum()
    layout = [(leaf, shelf, int(-(-rows_on.get(shelf, 0) // TILE_ROWS)) or 1) for leaf, shelf in shelves.items()]
    layout = F.broadcast(spark.createDataFrame(layout, "leaf int, shelf int, row_tiles int"))

    asked = (queries.select(F.col("vec_id").alias("query_id"), "vector", F.explode(leaves_of("vector", "own")).alias("leaf"))
             .join(layout, "leaf").groupBy("query_id", "shelf", "row_tiles")
             .agg(F.first("vector").alias("vector"), F.collect_list("leaf").alias("leaves")))
    asked = staged(asked, "queries")
    tiles = F.broadcast(asked.groupBy("shelf").agg(F.ceil(F.count(F.lit(1)) / TILE_QUERIES).cast("int").alias("query_tiles")))
    part = lambda c, n: F.pmod(F.xxhash64(c), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    rows = (placed.join(layout, "leaf").join(tiles, "shelf")
            .select("vec_id", "vector", "leaf", "shelf", part("vec_id", "row_tiles").alias("row_tile"),
                    every("query_tiles").alias("query_tile")))
    asked = (asked.join(tiles, "shelf")
             .select("query_id", "vector", "leaves", "shelf", part("query_id", "query_tiles").alias("query_tile"),
                     every("row_tiles").alias("row_tile")))
    tile = ["shelf", "row_tile", "query_tile"]
    found = (rows.groupBy(*tile).cogroup(asked.groupBy(*tile))
             .applyInPandas(_search(k), f"query_id {kind}, vec_id {kind}, score double"))
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("low"), "vec_id"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("rank", "row"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "row.vec_id", (-F.col("row.low")).alias("score")))


def nearest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of `embeddings` to each row whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.filter("vec_id % 20 = 0"))
