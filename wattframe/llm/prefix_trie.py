"""How much conversations share: a trie of their common first turns, with totals per node.

A node is a distinct sequence of first turns. It is recognised by a sum of hashes, one of
each turn with its place, so long conversations are summed in parts. Totals over subtrees
are rolled up in bands of fixed height: within a band, every node adds to its ancestors
there; the completed totals of band roots then count as those of single nodes in the band
above. Bands of bands are rolled up first, so neither rounds nor rows grow with the depth
by more than its logarithm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattframe.llm.staging import staged

#: Depths in a band.
HEIGHT = 16
#: Turns summed, and conversation ids listed, in one group at a time.
TURNS_TOGETHER, IDS_TOGETHER = 1024, 4096
#: Hashes of 32 bits that are summed side by side to recognise a prefix.
LANES = 4
WORD = r"[^\x20\x09-\x0D]+"
NOTHING = hashlib.sha256(b"").hexdigest()


def _running(turns: DataFrame, order: list[str], values: dict[str, Column]) -> DataFrame:
    """Add running sums over each conversation, computed in groups of bounded size."""
    group = ["conv_id", "block"]
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    carried = (turns.groupBy(*group).agg(*[F.sum(v).alias(c) for c, v in values.items()])
               .select(*group, *[F.sum(c).over(before).alias(f"{c}_before") for c in values])
               .filter(F.col(f"{next(iter(values))}_before").isNotNull()))
    return (turns.select("*", *[F.sum(v).over(within).alias(c) for c, v in values.items()])
            .join(carried, group, "left")
            .select(*turns.columns, *[(F.col(c) + F.coalesce(f"{c}_before", F.lit(0))).alias(c) for c in values]))


def _key(lanes: list[Column]) -> Column:
    return F.struct(*[F.xxhash64(F.lit(k), *lanes).alias(c) for k, c in enumerate(("a", "b"))])


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """A row for each conversation and each of its prefixes, the empty one included.

    Columns: `conv_id`, `depth`, `key` of the prefix and `words` in its last text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    code = lambda salt: F.xxhash64(F.lit(salt), role, text)
    hashed = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", code("a").alias("code_a"), code("b").alias("code_b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
        F.coalesce(F.floor(F.col("turn") / TURNS_TOGETHER), F.lit(-1 << 62)).alias("block"))
    placed = _running(staged(hashed, "turns"), ["turn", "code_a", "code_b"], {"depth": F.lit(1)})
    lanes = {f"lane_{k}": F.pmod(F.xxhash64(F.lit(k), "depth", "code_a", "code_b"), F.lit(1 << 32))
             for k in range(LANES)}
    summed = _running(staged(placed, "places"), ["depth"], lanes)
    everyone = turns.select("conv_id") if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))
    roots = everyone.filter(F.col("conv_id").isNotNull()).distinct().select(
        "conv_id", F.lit(0).cast("long").alias("depth"), _key([F.lit(0).cast("long")] * LANES).alias("key"),
        F.lit(0).cast("long").alias("words"))
    return staged(summed.select("conv_id", F.col("depth").cast("long").alias("depth"),
                                _key([F.col(c) for c in lanes]).alias("key"), "words").union(roots), "paths")


def _lineages(paths: DataFrame, step: int) -> DataFrame:
    """For prefixes at every `step`th depth, the keys from the root of their band down to them.

    A band's lowest nodes are the roots of the next, so these rows take part in both bands.
    The empty prefix has only itself.
    """
    level = F.col("depth") / step
    at = paths.filter(F.col("depth") % step == 0).withColumn("band", F.ceil(level / HEIGHT) - 1)
    tops = at.filter(F.col("depth") % (step * HEIGHT) == 0).withColumn("band", F.col("band") + 1)
    band = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return (at.withColumn("own", F.lit(True)).union(tops.withColumn("own", F.lit(False)))
            .withColumn("line", F.collect_list("key").over(band)).filter("own").drop("own", "band"))


def _rolled_up(paths: DataFrame, nodes: DataFrame, deepest: int, step: int = 1) -> DataFrame:
    """Sums of `leaves` and `saved` over the subtree of each node of `nodes`, by `key`.

    `nodes` has those at every `step`th depth, with the `line` of keys of their band.
    """
    if deepest < step:  # only the root is left
        return nodes.select("key", "leaves", "saved")
    sums, span = [F.sum(c).alias(c) for c in ("leaves", "saved")], step * HEIGHT
    # A band root counts once more in the bands above, with all that hangs below it in its band.
    below = nodes.filter("depth > 0").groupBy(F.element_at("line", 1).alias("key")).agg(*sums)
    own = nodes.filter(F.col("depth") % span == 0).select("key", "depth", F.struct("leaves", "saved").alias("own"))
    roots = own.join(below, "key", "left").na.fill(0, ["leaves", "saved"])
    if deepest >= span:
        roots = roots.join(_lineages(paths, span).groupBy("key").agg(F.first("line").alias("line")), "key")
    roots = staged(roots, "band-roots")
    complete = staged(roots.select("key", "own").join(_rolled_up(paths, roots, deepest, span), "key").select(
        "key", F.struct(*[(F.col(f"own.{c}") + F.col(c)).alias(c) for c in ("leaves", "saved")]).alias("total")), "band-totals")
    # Every node adds to itself and its ancestors in the band, but for the band's root, which is complete.
    ancestors = F.when(F.col("depth") == 0, F.col("line")).otherwise(F.slice("line", 2, HEIGHT))
    return (nodes.join(complete, "key", "left")
            .select(F.explode(ancestors).alias("key"),
                    *[F.coalesce(f"total.{c}", c).alias(c) for c in ("leaves", "saved")])
            .groupBy("key").agg(*sums))


def _end_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the sorted, comma-joined ids of the conversations that end at each node.

    The digest has to take bytes in order, so one task reads the list of a node; it holds
    one part of it at a time, joined beforehand.
    """
    ends = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "key")).alias("end"))
    parts = (ends.groupBy(F.col("end.key").alias("key"), F.floor(F.col("conv_id") / IDS_TOGETHER).alias("part"))
             .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
             .select("key.a", "key.b", "part", "ids"))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
                if (a, b) == key:
                    state.update(b"," + ids.encode())
                    continue
                if key:
                    done.append((*key, state.hexdigest()))
                key, state = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if key:
            yield pd.DataFrame([(*key, state.hexdigest())], columns=["a", "b", "ends_sha256"])

    return (parts.repartition("a", "b").sortWithinPartitions("a", "b", "part").select("a", "b", "ids")
            .mapInPandas(digests, "a long, b long, ends_sha256 string")
            .select(F.struct("a", "b").alias("key"), "ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of first turns, from the root at depth 0 that all conversations share.

    `turns` has `conv_id`, `turn`, `role` and `text`. Turns are taken by `turn`, null first;
    rows of one `turn` follow in an order that depends on their role and text only, and a
    repeated row is a turn of its own. A null role or text counts as empty. Rows without
    `conv_id` belong to no conversation. `conversations` may name further ones by `conv_id`
    that have no turn; they end at the root. Other columns are not read. An empty table has
    no nodes.

    Returns `conv_id`, the smallest that starts with the node's turns; `depth`;
    `parent_conv_id`, null for the root; `n_convs`; `n_children`; `n_leaves`, the childless
    nodes of its subtree, itself included; `saved_tokens`, the words that conversations in the
    subtree need not hold again; and `ends_sha256`, a digest of the ids that end at the node.
    """
    paths = _paths(turns, conversations)
    deepest = paths.agg(F.max("depth")).first()[0] or 0
    nodes = (_lineages(paths, 1).groupBy("key")
             .agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("words").alias("words"),
                  F.count(F.lit(1)).alias("n_convs"), F.first("line").alias("line"))
             .withColumn("parent", F.expr("try_element_at(line, -2)")))
    nodes = staged(nodes, "nodes")
    children = nodes.filter("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = (nodes.join(children, "key", "left").na.fill(0, ["n_children"])
             .withColumn("leaves", (F.col("n_children") == 0).cast("long"))
             .withColumn("saved", (F.col("n_convs") - 1) * F.col("words")))
    nodes = staged(nodes, "nodes")
    totals = _rolled_up(paths, nodes, deepest).toDF("key", "n_leaves", "saved_tokens")
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop("leaves", "saved").join(totals, "key").join(_end_digests(paths), "key", "left")
            .join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")))
