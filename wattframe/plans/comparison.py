"""Time-series comparison of several sources (files) of the same measures.

Lines of all sources are one long table ``(source_file, row_no, time_text, zone,
measures...)``. Each job parses times, keeps the first line per source, zone and
time, aligns sources per zone, and scores or reshapes the result, all as Spark
jobs keyed by zone (and source), so any number of zones and sources is handled in
one pass. Two presets govern edge cases: ``configured`` scores each source pair
on equal measures; ``automatic`` scores every pair of value columns with rounded
metrics.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattframe.functions.cleaning import clean_floats, nan_to_null
from wattframe.functions.timeparse import with_parsed_time
from wattframe.operators import ordered, stats
from wattframe.operators.series import (
    DEFAULT_SOURCES, MEASURES, align_sources, any_changed, check_parse_rates, dedupe_timestamps,
    long_by_measure, pairwise_diffs, parse_lines, parse_rates)
from wattframe.operators.sizing import bounded_broadcast
from wattframe.session import work_path
from wattframe.sources.sinks import write_json, write_parquet
from wattframe.sources.tables import Tables

log = logging.getLogger("wattframe")

SERIES_KEYS = ("source_file", "zone")
# Column names that mark a time axis, compared ignoring case.
TIME_COLUMN_NAMES = ("timestamp", "datetime", "date", "time", "dt", "date_time",
                     "created_at", "updated_at", "time_stamp")
# Column names that hold separate date and time parts.
TIME_PART_NAMES = ("year", "month", "day", "hour", "minute", "second")
FILE_COLUMNS = ("time_text", "zone", "generation", "price", "load")


def prepared(t: Tables) -> DataFrame:
    """Lines with readable times, first line per (source, zone, time), NaN as null.

    Built once per ``Tables``, so a job that derives several results from it can
    persist this one DataFrame for all of them.
    """
    return t.derived("prepared", lambda tables: dedupe_timestamps(tables.comparison_inputs))


class NoAlignedRowsError(RuntimeError):
    """Raised when alignment leaves no row to compare."""


# -- time axis -----------------------------------------------------------------

def detect_time_column(lines: DataFrame, candidates=("time_text", "zone"),
                       min_rate: float = 0.7, source_col: str = "source_file") -> DataFrame:
    """Per source: the time column and its parse rate.

    A timestamp-typed column wins, then a well-known time name, then the first
    non-numeric candidate whose values parse for over ``min_rate`` of the rows.
    """
    fields = {f.name: f.dataType for f in lines.schema.fields}
    typed = [c for c in candidates if isinstance(fields[c], (T.TimestampType, T.TimestampNTZType))]
    named = [c for c in candidates if c.lower() in TIME_COLUMN_NAMES]
    texts = [c for c in candidates if not isinstance(fields[c], T.NumericType)]
    rows = F.count(F.lit(1))
    staged = lines.select(source_col, *texts)
    for c in texts:
        staged = with_parsed_time(staged, c, f"_p_{c}")
    rates = {c: (F.count(f"_p_{c}") / rows) for c in texts}
    agg = staged.groupBy(source_col).agg(*[r.alias(f"_r_{c}") for c, r in rates.items()])
    fixed = (typed or named)[:1]
    if fixed:
        c = fixed[0]
        rate = F.col(f"_r_{c}") if c in rates else F.lit(1.0)
        return agg.select(source_col, F.lit(c).alias("time_column"), rate.alias("parse_rate"))
    choice, rate = None, None
    for c in reversed(texts):
        ok = F.col(f"_r_{c}") > min_rate
        choice = F.when(ok, F.lit(c)) if choice is None else F.when(ok, F.lit(c)).otherwise(choice)
        rate = F.when(ok, F.col(f"_r_{c}")) if rate is None else F.when(ok, F.col(f"_r_{c}")).otherwise(rate)
    return agg.select(source_col, choice.alias("time_column"), rate.cast("double").alias("parse_rate"))


def parse_timestamps(lines: DataFrame, min_rate: float = 0.5) -> DataFrame:
    """Every line's time parsed; fails naming each source parsed at ``min_rate`` or less."""
    check_parse_rates(lines, min_rate)
    return parse_lines(lines).select("source_file", "row_no", "ts")


def value_columns(lines: DataFrame, time_column: str = "time_text",
                  file_columns=FILE_COLUMNS, source_col: str = "source_file") -> DataFrame:
    """Per source, its value columns in file order with 1-based positions: numeric
    columns other than the time column and date/time part columns."""
    fields = {f.name: f.dataType for f in lines.schema.fields}
    chosen = [c for c in file_columns
              if isinstance(fields[c], T.NumericType) and c != time_column
              and c.lower() not in TIME_PART_NAMES]
    sources = lines.select(source_col).distinct()
    if not chosen:
        names = [r[source_col] for r in sources.orderBy(source_col).collect()]
        raise ValueError(f"no value columns in sources: {', '.join(names)}")
    structs = [F.struct(F.lit(c).alias("column"), F.lit(i).alias("position"))
               for i, c in enumerate(chosen, start=1)]
    return sources.select(source_col, F.inline(F.array(*structs)))


def label_values(lines: DataFrame, sources=DEFAULT_SOURCES, aliases: dict | None = None,
                 measures=MEASURES, source_col: str = "source_file") -> DataFrame:
    """The comparison label of each source's value columns: the user's alias (blank
    keeps the name) or ``{column}_{n}`` for source number n."""
    aliases = aliases or {}
    rows = []
    for n, src in enumerate(sources, start=1):
        names = aliases.get(n) or aliases.get(src)
        if names is not None:
            if len(names) != len(measures):
                raise ValueError(f"source {n} needs {len(measures)} aliases, got {len(names)}")
            labels = [a if a else m for a, m in zip(names, measures)]
            if len(set(labels)) != len(labels):
                raise ValueError(f"source {n} aliases repeat a name: {labels}")
        else:
            labels = [f"{m}_{n}" for m in measures]
        rows += [(src, m, lab) for m, lab in zip(measures, labels)]
    table = bounded_broadcast(lines.sparkSession.createDataFrame(
        rows, "source_file string, column string, label string"))
    present = lines.select(source_col).distinct()
    return present.join(table, source_col).select("source_file", "column", "label")


def pair_columns(sources=DEFAULT_SOURCES, measures=MEASURES, mode: str = "configured"):
    """Pairs ``(source_a, column_a, source_b, column_b)`` a comparison scores.

    configured: for each source pair, equal column names, then leftover columns by
    position; automatic: every unordered pair of all sources' value columns.
    """
    n = len(sources)
    cols = {k: list(measures) for k in range(1, n + 1)}
    out = []
    if mode == "configured":
        for i in range(1, n + 1):
            for j in range(i + 1, n + 1):
                common = [c for c in cols[i] if c in cols[j]]
                out += [(i, c, j, c) for c in common]
                rest_i = [c for c in cols[i] if c not in common]
                rest_j = [c for c in cols[j] if c not in common]
                out += [(i, a, j, b) for a, b in zip(rest_i, rest_j)]
    elif mode == "automatic":
        flat = [(k, c) for k in range(1, n + 1) for c in cols[k]]
        out = [(a[0], a[1], b[0], b[1]) for x, a in enumerate(flat) for b in flat[x + 1:]]
    else:
        raise ValueError(f"unknown pairing mode {mode!r}")
    return out


def pair_series(lines: DataFrame, sources=DEFAULT_SOURCES, mode: str = "configured",
                source_col: str = "source_file") -> DataFrame:
    """The scored column pairs among the sources present in ``lines``."""
    present = {r[source_col] for r in lines.select(source_col).distinct()
               .filter(F.col(source_col).isin(list(sources))).collect()}
    kept = [s for s in sources if s in present]
    renumber = {i: sources.index(s) + 1 for i, s in enumerate(kept, start=1)}
    pairs = [(renumber[a], ca, renumber[b], cb) for a, ca, b, cb in pair_columns(kept, mode=mode)]
    return lines.sparkSession.createDataFrame(
        pairs, "source_a int, column_a string, source_b int, column_b string")


# -- alignment and differences ------------------------------------------------------

def align_generation(t: Tables, mode: str = "union", sources=DEFAULT_SOURCES) -> DataFrame:
    aligned = align_sources(prepared(t), sources, mode, measures=("generation",))
    return aligned.select("zone", "ts", *[f"generation_{k}" for k in range(1, len(sources) + 1)])


def diff_columns(t: Tables, baseline: str = DEFAULT_SOURCES[0],
                 candidate: str = DEFAULT_SOURCES[1]) -> DataFrame:
    aligned = align_sources(prepared(t), (baseline, candidate), "union")
    return aligned.select("zone", "ts", *[(F.col(f"{m}_2") - F.col(f"{m}_1")).alias(f"diff_{m}")
                                          for m in MEASURES])


def changed_rows(diffs: DataFrame, diff_cols=None) -> DataFrame:
    """Rows where some difference is non-null and not exactly 0."""
    cols = diff_cols or [c for c in diffs.columns if c.startswith("diff_")]
    return diffs.filter(any_changed(cols))


def aligned_differences(t: Tables, sources=DEFAULT_SOURCES, mode: str = "union") -> DataFrame:
    """Aligned values of all sources, long by measure, with pairwise differences."""
    n = len(sources)
    aligned = align_sources(prepared(t), sources, mode)
    return pairwise_diffs(long_by_measure(aligned, n), n)


def compare_series_diffs(t: Tables, sources=DEFAULT_SOURCES) -> DataFrame:
    return changed_rows(aligned_differences(t, sources))


def _pair_rows(aligned_long: DataFrame, sources) -> DataFrame:
    """Aligned long rows expanded to one row per source pair i < j: (source_a, source_b, a, b)."""
    n = len(sources)
    structs = [F.struct(F.lit(sources[i - 1]).alias("source_a"), F.lit(sources[j - 1]).alias("source_b"),
                        F.col(f"value_{i}").alias("a"), F.col(f"value_{j}").alias("b"))
               for i in range(1, n + 1) for j in range(i + 1, n + 1)]
    return aligned_long.select("zone", "measure", F.inline(F.array(*structs)))


def summarize_pairs(aligned_long: DataFrame, sources) -> DataFrame:
    """Per (zone, source pair, measure): configured accuracy metrics of b against a."""
    rows = _pair_rows(aligned_long, sources)
    return (rows.groupBy("zone", "source_a", "source_b", "measure")
            .agg(F.count(F.lit(1)).alias("_aligned"),
                 *stats.accuracy_aggregates(F.col("a"), F.col("b"), stats.CONFIGURED))
            .select("zone", "source_a", "source_b", "measure", "valid_points",
                    (F.col("_aligned") - F.col("valid_points")).alias("invalid_points"),
                    *stats.METRIC_NAMES))


def compare_series(spark: SparkSession, t: Tables, sources=DEFAULT_SOURCES,
                   output: str | None = None) -> DataFrame:
    """The configured comparison: writes aligned difference rows and changed rows as
    Parquet and the per-pair summary as one JSON document; returns the summary.
    Fails when no aligned row is left."""
    base = output or work_path(spark, "comparison")
    diffs = aligned_differences(t, sources)
    n_aligned = write_parquet(diffs, f"{base}/aligned")
    if n_aligned == 0:
        raise NoAlignedRowsError("no aligned rows left to compare")
    aligned = spark.read.parquet(f"{base}/aligned")
    write_parquet(changed_rows(aligned), f"{base}/changed")
    summary = summarize_pairs(aligned, sources)
    write_summary_document(summary, f"{base}/summary")
    return summary


def write_summary_document(summary: DataFrame, path: str) -> int:
    """Write the per-pair rows as one JSON document ``{"pairs": [...]}``."""
    doc = summary.agg(F.sort_array(F.collect_list(F.struct(*summary.columns))).alias("pairs"))
    return write_json(doc.coalesce(1), path)


def compare_all_pairs(t: Tables, sources=DEFAULT_SOURCES, measures=MEASURES) -> DataFrame:
    """Every unordered pair of ``{source}:{measure}`` columns per zone, rounded metrics."""
    n = len(sources)
    aligned = align_sources(prepared(t), sources, "union", measures=measures)
    cols = [(f"{sources[k - 1]}:{m}", f"{m}_{k}") for k in range(1, n + 1) for m in measures]
    structs = [F.struct(F.lit(na).alias("column_a"), F.lit(nb).alias("column_b"),
                        F.col(ca).alias("a"), F.col(cb).alias("b"))
               for x, (na, ca) in enumerate(cols) for (nb, cb) in cols[x + 1:]]
    rows = aligned.select("zone", F.inline(F.array(*structs)))
    return (rows.groupBy("zone", "column_a", "column_b")
            .agg(*stats.accuracy_aggregates(F.col("a"), F.col("b"), stats.AUTOMATIC)))


def _matched(t: Tables, baseline: str, candidate: str, measures=MEASURES) -> DataFrame:
    """Baseline and candidate matched on (zone, ts), outer."""
    return align_sources(prepared(t), (baseline, candidate), "union", measures=measures)


def comparison_metrics(t: Tables, baseline: str = "base_case.csv",
                       candidate: str = "metered.json") -> DataFrame:
    m = long_by_measure(_matched(t, baseline, candidate), 2)
    return (m.groupBy("measure")
            .agg(F.count(F.lit(1)).alias("_aligned"),
                 *stats.accuracy_aggregates(F.col("value_1"), F.col("value_2"), stats.CONFIGURED))
            .select("measure", "valid_points",
                    (F.col("_aligned") - F.col("valid_points")).alias("invalid_points"),
                    *stats.METRIC_NAMES))


def identity_check(t: Tables, baseline: str = "base_case.csv",
                   candidate: str = "scenario_high_gas.csv") -> DataFrame:
    m = long_by_measure(_matched(t, baseline, candidate), 2)
    return m.groupBy("measure").agg(*stats.identity_aggregates(F.col("value_1"), F.col("value_2")))


def linear_fit(t: Tables, baseline: str = "base_case.csv",
               candidate: str = "scenario_low_hydro.xlsx", measure: str = "generation") -> DataFrame:
    m = _matched(t, baseline, candidate, (measure,))
    return m.groupBy("zone").agg(*stats.linear_fit_aggregates(F.col(f"{measure}_1"),
                                                              F.col(f"{measure}_2")))


def time_coverage(t: Tables) -> DataFrame:
    p = prepared(t)
    per_source = p.groupBy("source_file").agg(F.min("ts").alias("first_ts"),
                                              F.max("ts").alias("last_ts"),
                                              F.count(F.lit(1)).alias("rows"))
    points = p.select("zone", "ts").distinct()
    aligned = points.agg(F.lit("aligned").alias("source_file"), F.min("ts").alias("first_ts"),
                         F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("rows"))
    return per_source.unionByName(aligned)


def missing_profile(t: Tables, sources=DEFAULT_SOURCES) -> DataFrame:
    """Null counts per source and measure before alignment, after union alignment and
    after forward filling (rows still incomplete dropped), with rows removed."""
    p = prepared(t)
    n = len(sources)
    before = (stats.melt_measures(p, ["source_file"], MEASURES)
              .groupBy("source_file", "measure")
              .agg(F.count_if(F.col("x").isNull()).cast("long").alias("before")))
    aligned = align_sources(p, sources, "union")
    cols = [f"{m}_{k}" for k in range(1, n + 1) for m in MEASURES]
    filled = ordered.forward_fill(aligned, ["zone"], "ts", cols, drop_incomplete=True)

    def null_counts(df, name):
        melted = df.select(F.inline(F.array(*[
            F.struct(F.lit(sources[k - 1]).alias("source_file"), F.lit(m).alias("measure"),
                     F.col(f"{m}_{k}").isNull().alias("is_null"))
            for k in range(1, n + 1) for m in MEASURES])))
        return (melted.groupBy("source_file", "measure")
                .agg(F.count_if("is_null").cast("long").alias(name), F.count(F.lit(1)).alias(f"_rows_{name}")))

    a = null_counts(aligned, "after_align")
    f = null_counts(filled, "after_fill")
    return (before.join(a, ["source_file", "measure"], "left").join(f, ["source_file", "measure"], "left")
            .select("source_file", "measure", "before", "after_align",
                    F.coalesce(F.col("after_fill"), F.lit(0)).cast("long").alias("after_fill"),
                    (F.col("_rows_after_align") - F.coalesce(F.col("_rows_after_fill"), F.lit(0)))
                    .cast("long").alias("rows_removed")))


# -- per-series statistics ------------------------------------------------------

def measures_long(t: Tables) -> DataFrame:
    return stats.melt_measures(prepared(t), list(SERIES_KEYS), MEASURES)


def describe_series(t: Tables, approximate: bool = False) -> DataFrame:
    return stats.describe(measures_long(t), [*SERIES_KEYS, "measure"], approximate=approximate)


def outliers_iqr(t: Tables) -> DataFrame:
    return stats.outliers_iqr(measures_long(t), [*SERIES_KEYS, "measure"])


def outliers_zscore(t: Tables) -> DataFrame:
    return stats.outliers_zscore(measures_long(t), [*SERIES_KEYS, "measure"])


def infer_frequency(t: Tables) -> DataFrame:
    return ordered.infer_frequency(prepared(t), list(SERIES_KEYS), "ts")


def detect_gaps(t: Tables) -> DataFrame:
    return ordered.detect_gaps(prepared(t), list(SERIES_KEYS), "ts")


def _fill(t: Tables, how) -> DataFrame:
    p = prepared(t).select(*SERIES_KEYS, "ts", *MEASURES)
    return how(p, list(SERIES_KEYS), "ts", list(MEASURES))


def forward_fill(t: Tables) -> DataFrame:
    return _fill(t, ordered.forward_fill)


def backward_fill(t: Tables) -> DataFrame:
    return _fill(t, ordered.backward_fill)


def interpolate(t: Tables) -> DataFrame:
    return _fill(t, ordered.interpolate)


def drop_missing(t: Tables) -> DataFrame:
    """Lines whose time, zone and measures are all present; NaN counts as missing."""
    lines = parse_lines(t.comparison_inputs).withColumns({m: nan_to_null(m) for m in MEASURES})
    return (lines.select("source_file", "row_no", "zone", "ts", *MEASURES)
            .na.drop("any", subset=["ts", "zone", *MEASURES]))


def pivot_long_to_wide(lines: DataFrame, group_col: str = "zone", measures=MEASURES) -> DataFrame:
    """Per (source, ts): one column ``{measure}_{group}`` per group value and measure,
    the first non-null value in file order winning. The distinct group values become
    column names, so there should be no more of them than a table can have columns.

    The first values are found per group before they are spread over columns, so the work
    per line does not grow with the number of groups.
    """
    parsed = clean_floats(parse_lines(lines), list(measures))
    firsts = [F.min_by(F.col(m), F.when(F.col(m).isNotNull(), F.col("row_no"))).alias(m) for m in measures]
    # Lines without a readable time are dropped after the aggregate (as in
    # deduplication), so the time parse is not copied into a pushed-down filter.
    timed = F.max(F.col("ts").isNotNull()).alias("_timed")
    cells = (parsed.groupBy("source_file", "ts", F.col(group_col).alias("_group")).agg(*firsts, timed)
             .filter(F.col("_timed")).drop("_timed").checkpoint(eager=True))
    groups = [r[0] for r in cells.select("_group").distinct().orderBy("_group").collect()]
    known = [g for g in groups if g is not None]
    wide = (cells.repartition("source_file", "ts").groupBy("source_file", "ts").pivot("_group", known)
            .agg(*[F.max(m).alias(m) for m in measures]))
    names = [f"{m}_{g}" for g in known for m in measures]
    wide = wide.toDF("source_file", "ts", *names)
    if None not in groups:
        return wide
    # Lines without a group have columns of their own, which hold nothing.
    unnamed = [F.lit(None).cast("double").alias(f"{m}_None") for m in measures]
    return wide.select("source_file", "ts", *unnamed, *["`{}`".format(n.replace("`", "``")) for n in names])


def summary_record(t: Tables, sources=DEFAULT_SOURCES) -> DataFrame:
    """One nested record of a configured comparison: inputs, time range, null counts
    per source and measure, per-series statistics and per-pair metrics."""
    p = prepared(t)
    inputs = p.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    cov = time_coverage(t).filter(F.col("source_file") == "aligned")
    nulls = missing_profile(t, sources)
    desc = describe_series(t)
    aligned = aligned_differences(t, sources)
    pairs = summarize_pairs(aligned, sources)

    def nested(df, name):
        return df.agg(F.sort_array(F.collect_list(F.struct(*df.columns))).alias(name)) \
            .withColumn("_one", F.lit(1))

    time_range = cov.select(F.struct("first_ts", "last_ts", "rows").alias("time_range"),
                            F.lit(1).alias("_one"))
    parts = [time_range, nested(nulls, "null_counts"), nested(desc, "statistics"),
             nested(pairs, "metrics")]
    record = nested(inputs, "inputs")
    for part in parts:
        record = record.join(part, "_one")
    return record.drop("_one")


# -- jobs ---------------------------------------------------------------------------

def dedupe_timestamps_job(spark, root):
    return prepared(Tables(spark, root)).select(
        "source_file", "zone", "ts", "row_no", *MEASURES)


def detect_time_column_job(spark, root):
    return detect_time_column(Tables(spark, root).comparison_inputs)


def parse_timestamps_job(spark, root):
    return parse_timestamps(Tables(spark, root).comparison_inputs)


def select_value_columns_job(spark, root):
    return value_columns(Tables(spark, root).comparison_inputs)


# Example aliases used when the job runs without arguments: source 2 renames two columns.
DEFAULT_ALIASES = {2: ["gen", "", "lmp"]}


def label_values_job(spark, root, aliases=None):
    return label_values(Tables(spark, root).comparison_inputs,
                        aliases=DEFAULT_ALIASES if aliases is None else aliases)


def pair_series_job(spark, root, mode: str = "configured"):
    return pair_series(Tables(spark, root).comparison_inputs, mode=mode)


def align_series_job(spark, root, mode: str = "union"):
    return align_generation(Tables(spark, root), mode)


def diff_columns_job(spark, root):
    return diff_columns(Tables(spark, root))


def changed_rows_job(spark, root):
    return changed_rows(diff_columns(Tables(spark, root)))


def compare_series_diffs_job(spark, root):
    return compare_series_diffs(Tables(spark, root))


def compare_series_summary_job(spark, root, output: str | None = None):
    return compare_series(spark, Tables(spark, root), output=output)


def compare_all_pairs_job(spark, root):
    return compare_all_pairs(Tables(spark, root))


def comparison_metrics_job(spark, root):
    return comparison_metrics(Tables(spark, root))


def identity_check_job(spark, root):
    return identity_check(Tables(spark, root))


def linear_fit_job(spark, root):
    return linear_fit(Tables(spark, root))


def time_coverage_job(spark, root):
    return time_coverage(Tables(spark, root))


def missing_profile_job(spark, root):
    return missing_profile(Tables(spark, root))


def describe_series_job(spark, root):
    return describe_series(Tables(spark, root))


def describe_series_approx_job(spark, root):
    return describe_series(Tables(spark, root), approximate=True)


def outliers_iqr_job(spark, root):
    return outliers_iqr(Tables(spark, root))


def outliers_zscore_job(spark, root):
    return outliers_zscore(Tables(spark, root))


def infer_frequency_job(spark, root):
    return infer_frequency(Tables(spark, root))


def detect_gaps_job(spark, root):
    return detect_gaps(Tables(spark, root))


def forward_fill_job(spark, root):
    return forward_fill(Tables(spark, root))


def backward_fill_job(spark, root):
    return backward_fill(Tables(spark, root))


def interpolate_job(spark, root):
    return interpolate(Tables(spark, root))


def drop_missing_job(spark, root):
    return drop_missing(Tables(spark, root))


def finite_or_null_job(spark, root):
    df = Tables(spark, root).comparison_inputs.select(
        "source_file", "row_no", "time_text", "zone", *MEASURES)
    return clean_floats(df, list(MEASURES))


def pivot_long_to_wide_job(spark, root):
    return pivot_long_to_wide(Tables(spark, root).comparison_inputs)


def write_summary_json_job(spark, root, output: str | None = None):
    """Write the nested comparison summary as one JSON document and return it.

    Its six sections all start from the deduplicated lines, which are persisted
    (memory, spilling to disk) while the document is written.
    """
    t = Tables(spark, root)
    lines = prepared(t).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        record = summary_record(t)
        path = output or work_path(spark, "comparison_summary")
        write_json(record.coalesce(1), path)
    finally:
        lines.unpersist()
    return spark.read.schema(record.schema).json(path)
