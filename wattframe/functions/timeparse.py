"""Turning written times, epoch numbers and date parts into naive wall-clock timestamps.

Everything here is a built-in column expression, so parsing runs inside whole-stage
codegen and never depends on the session time zone: each accepted form is an
anchored pattern whose parts are assembled with ``try_make_timestamp_ntz``, which
gives null for impossible dates and hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted written forms, tried in this order; each must match the whole (trimmed)
# text: yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm:ss, yyyy-MM-dd HH:mm, yyyy-MM-dd,
# M/d/yyyy H:mm and M/d/yyyy (month first; one- or two-digit month, day and hour).
# A form is recognised by the text's shape with every digit written as ``d`` (and a
# ``d`` of the text as ``?``); the ISO forms have one exact shape each.
ISO_SHAPES = ("dddd-dd-dd dd:dd:dd", "dddd-dd-ddTdd:dd:dd", "dddd-dd-dd dd:dd", "dddd-dd-dd")
MONTH_FIRST_SHAPE = r"^d{1,2}/d{1,2}/dddd( d{1,2}:dd)?$"


def _time_from_parts(shape: Column, parts: Column) -> Column:
    def part(i):
        return F.get(parts, i).try_cast("int")

    iso = shape.isin(list(ISO_SHAPES))
    month_first = shape.rlike(MONTH_FIRST_SHAPE)
    year = F.when(iso, part(0)).when(month_first, part(2))
    month = F.when(iso, part(1)).otherwise(part(0))
    day = F.when(iso, part(2)).otherwise(part(1))
    hour = F.coalesce(part(3), F.lit(0))
    minute = F.coalesce(part(4), F.lit(0))
    second = F.when(iso, F.coalesce(part(5), F.lit(0))).otherwise(F.lit(0))
    return F.when(iso | month_first,
                  F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def _shape_and_parts(c: Column | str) -> tuple[Column, Column]:
    text = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.translate(text, "d0123456789", "?dddddddddd"), F.split(text, "[^0-9]+")


def parse_time_text(c: Column | str) -> Column:
    """Parse text in the first accepted form that fits; anything else gives null.

    Impossible dates and hours give null. Prefer :func:`with_parsed_time` on a
    DataFrame, which splits each text once.
    """
    shape, parts = _shape_and_parts(c)
    return _time_from_parts(shape, parts)


def with_parsed_time(df: DataFrame, text_col: str, out_col: str = "ts") -> DataFrame:
    """Add ``out_col``: ``text_col`` parsed as by :func:`parse_time_text`.

    The text's shape and digit groups are projected first, so the split is computed
    once per row rather than once per date part.
    """
    shape, parts = _shape_and_parts(text_col)
    staged = df.withColumns({"_time_shape": shape, "_time_parts": parts})
    return (staged.withColumn(out_col, _time_from_parts(F.col("_time_shape"), F.col("_time_parts")))
            .drop("_time_shape", "_time_parts"))


def epoch_zero() -> Column:
    """1970-01-01 00:00 as a naive timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def parse_epoch(c: Column | str) -> Column:
    """Epoch numbers judged per value: 1e9..1e10 are seconds, above 1e12 milliseconds.

    Other values (and null) give null. The result is naive UTC wall-clock time.
    """
    e = (F.col(c) if isinstance(c, str) else c).cast("long")
    return (F.when((e >= F.lit(1_000_000_000)) & (e <= F.lit(10_000_000_000)),
                   F.timestamp_add("SECOND", e, epoch_zero()))
            .when(e > F.lit(1_000_000_000_000),
                  F.timestamp_add("MILLISECOND", e, epoch_zero())))


def timestamp_from_parts(year: Column, month: Column | None = None, day: Column | None = None,
                         hour: Column | None = None, minute: Column | None = None,
                         second: Column | None = None) -> Column:
    """Assemble a timestamp; month and day default to 1, time parts to 0.

    A null year, an impossible date or an out-of-range part gives null.
    """
    def part(c, default):
        return F.lit(default) if c is None else F.coalesce(c.cast("int"), F.lit(default))

    built = F.try_make_timestamp_ntz(year.cast("int"), part(month, 1), part(day, 1),
                                     part(hour, 0), part(minute, 0), part(second, 0))
    return F.when(year.isNotNull(), built)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00 to a naive timestamp."""
    return F.timestamp_diff("SECOND", epoch_zero(), ts)
