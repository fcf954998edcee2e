"""Order-dependent operations on series (fills, positions, steps) that stay
parallel when one series is very long.

A window partitioned only by the series keys would move a whole series to one
task, so a zone holding a third of all rows would stall the job. Here every series
is cut into time buckets. Rows are dealt out by ``(keys, bucket)`` once; windows
within the buckets give positions, previous and next values together, and a small
table with one row per non-empty bucket carries all of them across buckets. Both
uses of the rows share one exchange, so the source is read once. Bucket width is a
parameter; the default, one day, keeps buckets small for hourly or finer data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattframe.functions.timeparse import epoch_seconds

DEFAULT_BUCKET_SECONDS = 86_400
_AT = "_at"  # series and time bucket of a row, as one value that is never null


def _dealt(df: DataFrame, keys, ts_col: str, bucket_seconds: int) -> DataFrame:
    """The rows by series and time bucket, in one exchange that all that follows can share."""
    bucket = F.floor(epoch_seconds(F.col(ts_col)) / F.lit(bucket_seconds)).alias("bucket")
    return df.withColumn(_AT, F.struct(F.struct(*keys).alias("series"), bucket)).repartition(_AT)


def with_neighbours(df: DataFrame, keys, ts_col: str, cols, before: bool = True, after: bool = True,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add each row's place in its series, ``_pos``, and for each column the nearest values
    that are not null: ``_prev_{col}`` at or before the row, ``_next_{col}`` at or after it,
    each with its place: ``(p, v)``."""
    sides = [name for name, wanted in (("prev", before), ("next", after)) if wanted]
    up = Window.partitionBy(_AT).orderBy(F.col(ts_col))
    down = Window.partitionBy(_AT).orderBy(F.col(ts_col).desc()).rowsBetween(Window.unboundedPreceding, 0)
    rows = _dealt(df, keys, ts_col, bucket_seconds).withColumn("_rn", F.row_number().over(up).cast("long"))
    point = {c: F.when(F.col(c).isNotNull(), F.struct(F.col("_rn").alias("p"), F.col(c).alias("v"))) for c in cols}

    # One row per bucket: how many rows lie before it, and the nearest values outside it.
    buckets = rows.groupBy(_AT).agg(
        F.count(F.lit(1)).alias("_rows"), *[pick(point[c]).alias(f"_{side}_{c}") for c in cols
                                            for side, pick in (("prev", F.max), ("next", F.min)) if side in sides])
    series = Window.partitionBy(f"{_AT}.series")
    earlier = series.orderBy(f"{_AT}.bucket").rowsBetween(Window.unboundedPreceding, -1)
    later = series.orderBy(F.desc(f"{_AT}.bucket")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_off", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    moved = lambda c: F.when(F.col(c).isNotNull(), F.struct((F.col(c)["p"] + F.col("_off")).alias("p"), F.col(c)["v"].alias("v")))
    outside = [F.last(moved(f"_{side}_{c}"), ignorenulls=True).over(earlier if side == "prev" else later)
               .alias(f"_outer_{side}_{c}") for side in sides for c in cols]
    buckets = buckets.select(_AT, "_off", *outside)

    within = {"prev": up.rowsBetween(Window.unboundedPreceding, 0), "next": down}
    rows = rows.withColumns({f"_inner_{side}_{c}": F.last(point[c], ignorenulls=True).over(within[side])
                             for side in sides for c in cols})
    rows = rows.join(buckets, _AT, "left")
    found = {f"_{side}_{c}": F.coalesce(moved(f"_inner_{side}_{c}"), f"_outer_{side}_{c}") for side in sides for c in cols}
    return rows.select(*df.columns, (F.col("_off") + F.col("_rn")).alias("_pos"), *[e.alias(n) for n, e in found.items()])


def _nearest(df: DataFrame, keys, ts_col: str, cols, side: str, drop_incomplete: bool, bucket_seconds: int) -> DataFrame:
    found = with_neighbours(df, keys, ts_col, cols, side == "prev", side == "next", bucket_seconds)
    out = found.select(*[F.col(f"_{side}_{c}")["v"].alias(c) if c in cols else F.col(c) for c in df.columns])
    return out.na.drop("any", subset=list(cols)) if drop_incomplete else out


def forward_fill(df: DataFrame, keys, ts_col: str, cols, drop_incomplete: bool = True,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each null in ``cols`` takes the last earlier non-null value of its series;
    rows still holding a null are dropped when ``drop_incomplete``."""
    return _nearest(df, keys, ts_col, cols, "prev", drop_incomplete, bucket_seconds)


def backward_fill(df: DataFrame, keys, ts_col: str, cols, drop_incomplete: bool = True,
                  bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each null in ``cols`` takes the next later non-null value of its series."""
    return _nearest(df, keys, ts_col, cols, "next", drop_incomplete, bucket_seconds)


def _between(c: str) -> Column:
    """The value at a row's place on the line between its neighbours; past the last, the last."""
    prev, after = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
    slope = (after["v"] - prev["v"]) / (after["p"] - prev["p"])
    return (F.when(F.col(c).isNotNull(), F.col(c)).when(prev.isNull(), F.lit(None)).when(after.isNull(), prev["v"])
            .otherwise(prev["v"] + slope * (F.col("_pos") - prev["p"])))


def interpolate(df: DataFrame, keys, ts_col: str, cols,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Linear fill by row position between neighbours; trailing nulls take the last
    value; rows with a null before the column's first value are dropped."""
    found = with_neighbours(df, keys, ts_col, cols, bucket_seconds=bucket_seconds)
    return (found.select(*[_between(c).alias(c) if c in cols else F.col(c) for c in df.columns])
            .na.drop("any", subset=list(cols)))


def with_previous_time(df: DataFrame, keys, ts_col: str, prev_col: str = "prev_ts",
                       bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add the previous distinct time of each row's series (null for the first).

    Times must be distinct within a series.
    """
    rows = _dealt(df, keys, ts_col, bucket_seconds)
    last = rows.groupBy(_AT).agg(F.max(ts_col).alias("_last"))
    last = last.select(_AT, F.lag("_last").over(Window.partitionBy(f"{_AT}.series").orderBy(f"{_AT}.bucket")).alias("_enter"))
    within = F.lag(ts_col).over(Window.partitionBy(_AT).orderBy(F.col(ts_col)))
    return (rows.withColumn("_lag", within).join(last, _AT, "left")
            .select(*df.columns, F.coalesce("_lag", "_enter").alias(prev_col)))


def series_steps(df: DataFrame, keys, ts_col: str,
                 bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``(keys, prev_ts, ts, step_seconds)`` for each distinct time of each series; the first
    has no previous time and no step."""
    distinct = df.select(*keys, ts_col).dropDuplicates()
    stepped = with_previous_time(distinct, keys, ts_col, "prev_ts", bucket_seconds)
    return stepped.withColumn("step_seconds", F.timestamp_diff("SECOND", F.col("prev_ts"), F.col(ts_col)))


def _usual_steps(steps: DataFrame, keys) -> DataFrame:
    """Per series the most frequent step, the smallest on ties, and the number of steps."""
    counted = steps.groupBy(*keys, "step_seconds").agg(F.count("step_seconds").alias("_n"))
    often = F.when(F.col("step_seconds") > 0, F.struct(F.col("_n"), -F.col("step_seconds")))
    return counted.groupBy(*keys).agg(F.max_by("step_seconds", often).alias("step_seconds"), F.sum("_n").alias("steps"))


def infer_frequency(df: DataFrame, keys, ts_col: str,
                    bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per series: the most frequent positive step in seconds (smallest on ties), and
    the number of steps. Series with fewer than two times get a null step."""
    return _usual_steps(series_steps(df, keys, ts_col, bucket_seconds), keys).select(
        *keys, F.col("step_seconds").cast("long").alias("step_seconds"), F.col("steps").cast("long").alias("steps"))


def detect_gaps(df: DataFrame, keys, ts_col: str, factor: float = 3.0,
                bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Consecutive times whose step exceeds ``factor`` times the series' usual step:
    ``(keys, gap_start, gap_end, gap_seconds)``."""
    steps = series_steps(df, keys, ts_col, bucket_seconds)
    usual = _usual_steps(steps, keys).select(*keys, F.col("step_seconds").alias("_usual"))
    return (steps.join(usual, list(keys))
            .filter(F.col("step_seconds") > F.lit(factor) * F.col("_usual"))
            .select(*keys, F.col("prev_ts").alias("gap_start"), F.col(ts_col).alias("gap_end"),
                    F.col("step_seconds").cast("long").alias("gap_seconds")))
