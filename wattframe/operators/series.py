"""Preparing raw time-series lines for comparison and aligning sources on time.

Lines of all sources live in one long table (one row per file line, with the
source's name), so every step is one distributed job over all sources and keys
rather than a loop over files. Alignment is a single aggregation per
``(keys, ts)`` that pivots sources into columns; it replaces a chain of joins and
uses map-side partial aggregation, so a hot zone is never gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattframe.functions.cleaning import nan_to_null
from wattframe.functions.timeparse import with_parsed_time

MEASURES = ("generation", "price", "load")
# The comparison's sources in their numbering order (source 1 is the baseline).
DEFAULT_SOURCES = ("base_case.csv", "scenario_high_gas.csv", "scenario_low_hydro.xlsx",
                   "metered.json")
ALIGN_MODES = ("union", "intersection", "use-first-file", "use-last-file")


def parse_lines(lines: DataFrame, text_col: str = "time_text") -> DataFrame:
    """Add ``ts``: the written time parsed as naive wall-clock time, null when unreadable."""
    return with_parsed_time(lines, text_col, "ts")


def parse_rates(lines: DataFrame, source_col: str = "source_file",
                text_col: str = "time_text") -> DataFrame:
    """Share of each source's rows whose time parses: ``(source, rows, parsed, rate)``."""
    return (with_parsed_time(lines.select(source_col, text_col), text_col, "_ts")
            .groupBy(source_col)
            .agg(F.count(F.lit(1)).alias("rows"), F.count("_ts").alias("parsed"))
            .withColumn("rate", F.col("parsed") / F.col("rows")))


class UnreadableSourceError(ValueError):
    """Raised when a source's times mostly fail to parse."""


def check_parse_rates(lines: DataFrame, min_rate: float = 0.5, source_col: str = "source_file",
                      text_col: str = "time_text") -> None:
    """Fail naming each source whose parsed share is ``min_rate`` or less."""
    bad = (parse_rates(lines, source_col, text_col).filter(F.col("rate") <= min_rate)
           .select(source_col, "rate").collect())
    if bad:
        names = ", ".join(f"{r[source_col]} ({r['rate']:.1%})" for r in bad)
        raise UnreadableSourceError(f"times mostly unreadable in: {names}")


def dedupe_timestamps(lines: DataFrame, keys=("source_file", "zone"), order_col: str = "row_no",
                      measures=MEASURES, text_col: str = "time_text") -> DataFrame:
    """One line per ``(keys, ts)``: the first in file order; unreadable times drop.

    Measures have NaN turned into null. Output: keys, ts, order column, measures.
    """
    parsed = with_parsed_time(lines.select(*keys, text_col, order_col, *measures), text_col, "ts")
    parsed = parsed.select(*keys, "ts", order_col, *[nan_to_null(m).alias(m) for m in measures])
    first = [F.min(order_col).alias(order_col),
             *[F.min_by(m, order_col).alias(m) for m in measures]]
    # Unreadable times are dropped after the aggregate, through an aggregate flag: a
    # filter on ``ts`` itself would be pushed below the aggregate with the whole parse
    # expression copied into it, evaluating the parse twice per line.
    timed = F.max(F.col("ts").isNotNull()).alias("_timed")
    return (parsed.groupBy(*keys, "ts").agg(*first, timed)
            .filter(F.col("_timed"))
            .select(*keys, "ts", order_col, *measures))


def source_index(sources, source_col: str = "source_file") -> Column:
    """1-based position of the row's source in ``sources`` (null for other sources)."""
    expr = None
    for i, s in enumerate(sources, start=1):
        cond = F.col(source_col) == s
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def align_sources(prepared: DataFrame, sources=DEFAULT_SOURCES, mode: str = "union",
                  keys=("zone",), measures=MEASURES, source_col: str = "source_file") -> DataFrame:
    """Align sources on equal ``(keys, ts)``, folding them left to right.

    Output columns: keys, ts, then ``{measure}_{k}`` for each source k. Modes:
    ``union`` keeps times in any source, ``intersection`` times in all,
    ``use-first-file`` source 1's times, and ``use-last-file`` chained right joins:
    the last source's times, source k's values shown only where every later source
    has the time.
    """
    if mode not in ALIGN_MODES:
        raise ValueError(f"unknown alignment mode {mode!r}; use one of {ALIGN_MODES}")
    n = len(sources)
    idx = source_index(sources, source_col)
    src = prepared.withColumn("_src", idx).filter(F.col("_src").isNotNull())
    aggs = [F.max(F.when(F.col("_src") == k, F.lit(True))).alias(f"_has_{k}")
            for k in range(1, n + 1)]
    aggs += [F.max(F.when(F.col("_src") == k, F.col(m))).alias(f"{m}_{k}")
             for k in range(1, n + 1) for m in measures]
    wide = src.groupBy(*keys, "ts").agg(*aggs)
    has = {k: F.coalesce(F.col(f"_has_{k}"), F.lit(False)) for k in range(1, n + 1)}
    if mode == "intersection":
        cond = has[1]
        for k in range(2, n + 1):
            cond = cond & has[k]
        wide = wide.filter(cond)
    elif mode == "use-first-file":
        wide = wide.filter(has[1])
    elif mode == "use-last-file":
        wide = wide.filter(has[n])
        masked = {}
        for k in range(1, n):
            later = has[k + 1]
            for j in range(k + 2, n + 1):
                later = later & has[j]
            for m in measures:
                masked[f"{m}_{k}"] = F.when(later, F.col(f"{m}_{k}"))
        wide = wide.withColumns(masked)
    cols = [f"{m}_{k}" for k in range(1, n + 1) for m in measures]
    return wide.select(*keys, "ts", *cols)


def long_by_measure(aligned: DataFrame, n_sources: int, keys=("zone",), measures=MEASURES) -> DataFrame:
    """Aligned wide rows to ``(keys, ts, measure, value_1..value_n)``."""
    structs = [F.struct(F.lit(m).alias("measure"),
                        *[F.col(f"{m}_{k}").alias(f"value_{k}") for k in range(1, n_sources + 1)])
               for m in measures]
    return aligned.select(*keys, "ts", F.inline(F.array(*structs)))


def pairwise_diffs(df: DataFrame, n_sources: int) -> DataFrame:
    """Add ``diff_i_j = value_j - value_i`` for every source pair i < j."""
    return df.withColumns({
        f"diff_{i}_{j}": F.col(f"value_{j}") - F.col(f"value_{i}")
        for i in range(1, n_sources + 1) for j in range(i + 1, n_sources + 1)})


def any_changed(cols) -> Column:
    """True when some column is non-null and not exactly 0."""
    cond = None
    for c in cols:
        term = F.coalesce(F.col(c) != 0, F.lit(False))
        cond = term if cond is None else cond | term
    return cond
