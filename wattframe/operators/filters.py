"""Series and period selection on the result star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.functions.matching import all_filters, matches_any

# The price report's series: unit generation, received price and installed capacity,
# reported at system level for the generator and battery collections.
REPORT_PROPERTIES = ("Generation", "Price Received", "Installed Capacity")
REPORT_TIMESLICE = "All Periods"
REPORT_PARENT_CLASS = "System"
REPORT_COLLECTIONS = ("Generators", "Batteries")
REPORT_CHILD_CLASSES = ("Generator", "Battery")


def filter_values(series_keys: DataFrame, filters: dict) -> DataFrame:
    """Keep rows whose listed columns each match one of their values.

    Text compares ignoring case (no trimming); ``None`` matches null; an empty list
    means no filter; lists on several columns are ANDed. Wildcards are not expanded.
    """
    cond = all_filters(filters, wildcards=False)
    return series_keys if cond is None else series_keys.filter(cond)


def filter_wildcard(series_keys: DataFrame, patterns, column: str = "child_object_name") -> DataFrame:
    """Keep rows whose ``column`` matches any entry; ``*`` and ``?`` are whole-value
    wildcards, other characters literal, case ignored."""
    cond = matches_any(column, patterns)
    return series_keys if cond is None else series_keys.filter(cond)


def _as_date(d) -> dt.date | None:
    if d is None or isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def date_range_condition(start=None, end=None, start_col: str = "start_date",
                         end_col: str = "end_date"):
    """``date(start_col) >= start`` and ``date(end_col) <= end`` as range predicates.

    Bounds compare against the raw timestamp columns (``end`` becomes ``< end + 1
    day``), so they can be pushed down to the Parquet scan.
    """
    start, end = _as_date(start), _as_date(end)
    cond = None
    if start is not None:
        lo = dt.datetime.combine(start, dt.time())
        cond = F.col(start_col) >= F.lit(lo).cast("timestamp_ntz")
    if end is not None:
        hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
        c2 = F.col(end_col) < F.lit(hi).cast("timestamp_ntz")
        cond = c2 if cond is None else cond & c2
    return cond


def filter_date_range(periods: DataFrame, start=None, end=None) -> DataFrame:
    cond = date_range_condition(start, end)
    return periods if cond is None else periods.filter(cond)


def select_series(series_keys: DataFrame, period_type: str = "Interval", phase: str = "ST",
                  properties=REPORT_PROPERTIES) -> DataFrame:
    """Case-sensitive choice of the price report's series (exact equality, no trimming)."""
    return series_keys.filter(
        (F.col("period_type_name") == period_type)
        & (F.col("phase_name") == phase)
        & (F.col("timeslice_name") == REPORT_TIMESLICE)
        & F.col("property_name").isin(list(properties))
        & (F.col("parent_class_name") == REPORT_PARENT_CLASS)
        & F.col("collection_name").isin(list(REPORT_COLLECTIONS))
        & F.col("child_class_name").isin(list(REPORT_CHILD_CLASSES)))
