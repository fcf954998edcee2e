"""Exact quantiles per group without sorting all values or gathering a large group.

The value at a rank is found by counting. A sketch of each large group gives two values
close around the wanted rank; counting the group's values below and up to them proves
between which of them the rank lies. That interval holds a few steps of the sketch, and the
next pass looks only into it. Once few values are left they are collected and sorted,
which for small groups is at once. A value that fills half of a group is found by its count,
whatever its number of rows.

Quantiles interpolate linearly between order statistics: for probability p over n
values, h = p * (n - 1) and q = x[floor h] + (h - floor h) * (x[ceil h] - x[floor h]).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.operators.sizing import bounded_broadcast

#: Values of a group that one task may hold.
GATHERED = 10_000
#: Steps of the sketch that proposes where to look next.
STEPS = 200


def _search(rank: str, low: str, high: str, upto: str, under: str, found: str = "NULL") -> str:
    """Where a rank is looked for: among the values above `low`, up to which `upto` values lie,
    and below `high`, under which `under` lie; a missing bound is open."""
    bounds = ", ".join(f"'{name}', CAST({value} AS double)" for name, value in (("low", low), ("high", high), ("found", found)))
    return f"named_struct('rank', {rank}, 'upto', {upto}, 'under', {under}, {bounds})"


def _inside(search: str, value: str = "_v") -> str:
    return (f"({search}.found IS NULL AND coalesce({value} > {search}.low, true)"
            f" AND coalesce({value} < {search}.high, true))")


def _of_groups(values: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """The values of some groups, with all that is known of their group."""
    named = groups.withColumnsRenamed({k: f"_group_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_group_{k}")) for k in keys]
    return values.join(bounded_broadcast(named), same or F.lit(True))


def _narrowed(values: DataFrame, groups: DataFrame, keys: list[str], ranks: list[str]) -> DataFrame:
    """The groups with each rank looked for among some :data:`STEPS`-th of the values so far."""
    steps = f"array({', '.join(f'{k / STEPS}D' for k in range(1, STEPS))})"
    sketches = _of_groups(values, groups, keys).groupBy("_id").agg(*[
        F.expr(f"percentile_approx(CASE WHEN {_inside(r)} THEN _v END, {steps}, {10 * STEPS}) AS {r}_steps") for r in ranks])

    def step(r: str, beside: int) -> str:
        at = f"floor(try_divide({STEPS} * ({r}.rank - {r}.upto), {r}.under - {r}.upto)) + {beside}"
        return f"get({r}_steps, CAST(greatest(1, least({STEPS - 1}, {at})) AS int) - 1)"

    near = groups.join(sketches, "_id").selectExpr(
        *[f"`{c}`" for c in groups.columns],
        *[f"{step(r, beside)} AS {r}_{side}" for r in ranks for side, beside in (("a", -1), ("b", 2))])
    near = near.checkpoint(eager=True)
    counts = _of_groups(values, near, keys).groupBy("_id").agg(*[
        F.expr(f"count_if(_v {test} {r}_{side}) AS {r}_{name}_{side}")
        for r in ranks for side in "ab" for name, test in (("under", "<"), ("upto", "<="))])

    def narrower(r: str) -> str:
        rank, a, b = f"{r}.rank", f"{r}_a", f"{r}_b"
        return f"""CASE WHEN {r}.found IS NOT NULL THEN {r}
            WHEN {rank} < {r}_under_a THEN {_search(rank, f"{r}.low", a, f"{r}.upto", f"{r}_under_a")}
            WHEN {rank} < {r}_upto_a THEN {_search(rank, a, a, f"{r}_under_a", f"{r}_upto_a", a)}
            WHEN {rank} < {r}_under_b THEN {_search(rank, a, b, f"{r}_upto_a", f"{r}_under_b")}
            WHEN {rank} < {r}_upto_b THEN {_search(rank, b, b, f"{r}_under_b", f"{r}_upto_b", b)}
            ELSE {_search(rank, b, f"{r}.high", f"{r}_upto_b", f"{r}.under")} END AS {r}"""

    return near.join(counts, "_id").select(*keys, "_id", "_n", *[F.expr(narrower(r)) for r in ranks])


def exact_quantiles(df: DataFrame, keys, value_col: str, probs: dict[str, float],
                    gathered: int = GATHERED) -> DataFrame:
    """One row per group with a non-null value: ``keys`` plus one column per entry of
    ``probs`` (output name -> probability). NaN counts as the largest value.

    Groups of more than ``gathered`` values are searched in passes over their values, about
    one for each factor of sixty by which they exceed it.
    """
    keys = list(keys)
    values = df.select(*keys, F.col(value_col).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    place = [f"({float(p)!r}D * (_n - 1))" for p in probs.values()]
    ranks = {f"_{side}{k}": f"{near}({h})" for k, h in enumerate(place)
             for side, near in (("floor", "floor"), ("ceil", "ceil"))}
    groups = (values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 0")
              .select(*keys, F.monotonically_increasing_id().alias("_id"), "_n",
                      *[F.expr(f"{_search(rank, 'NULL', 'NULL', '0L', '_n')} AS {r}") for r, rank in ranks.items()])
              .checkpoint(eager=True))
    large = " OR ".join(f"({r}.found IS NULL AND {r}.under - {r}.upto > {gathered})" for r in ranks) or "false"
    ready, wide = groups.filter(f"NOT ({large})"), groups.filter(large)
    while not wide.isEmpty():
        groups = _narrowed(values, wide, keys, list(ranks)).checkpoint(eager=True)
        ready, wide = ready.unionByName(groups.filter(f"NOT ({large})")), groups.filter(large)
    near = (_of_groups(values, ready, keys).filter(" OR ".join(map(_inside, ranks)) or "false")
            .groupBy("_id").agg(F.array_sort(F.collect_list("_v")).alias("_near")))
    found = ready.join(near, "_id", "left").select(*keys, "_n", *[
        F.expr(f"coalesce({r}.found, get(filter(_near, v -> {_inside(r, 'v')}), CAST({r}.rank - {r}.upto AS int))) AS {r}")
        for r in ranks])
    return found.select(*keys, *[
        F.expr(f"_floor{k} + ({h} - floor({h})) * (_ceil{k} - _floor{k})").alias(name)
        for k, (name, h) in enumerate(zip(probs, place))])


def approx_quantiles(df: DataFrame, keys, value_col: str, probs: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles in bounded memory: rank error at most ``count / accuracy``."""
    names = list(probs)
    q = F.percentile_approx(F.col(value_col), [probs[n] for n in names], accuracy)
    return (df.filter(F.col(value_col).isNotNull()).groupBy(*keys).agg(q.alias("_qs"))
            .select(*keys, *[F.col("_qs")[i].alias(n) for i, n in enumerate(names)]))
