"""Calendar columns used by the price reports: hour, weekday, weekend and peak class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day numbers with Sunday as 0 through Saturday as 6.
DAY_NUMBERS = {"Sunday": 0, "Monday": 1, "Tuesday": 2, "Wednesday": 3,
               "Thursday": 4, "Friday": 5, "Saturday": 6}
DEFAULT_WEEKEND = ("Saturday", "Sunday")
# Peak hours are 8:00 through 23:00 inclusive on days that are not weekend days.
PEAK_FIRST_HOUR = 8
PEAK_LAST_HOUR = 23


def day_of_week(ts: Column) -> Column:
    """Sunday 0 through Saturday 6 (Spark's ``dayofweek`` counts Sunday as 1)."""
    return (F.dayofweek(ts) - 1).cast("int")


def is_weekend(ts: Column, weekend_days=DEFAULT_WEEKEND) -> Column:
    days = [DAY_NUMBERS[d] for d in weekend_days]
    return day_of_week(ts).isin(days)


def weekend_flag(ts: Column, weekend_days=DEFAULT_WEEKEND) -> Column:
    return F.when(is_weekend(ts, weekend_days), F.lit("yes")).otherwise(F.lit("no"))


def peak_class(ts: Column, weekend_days=DEFAULT_WEEKEND) -> Column:
    h = F.hour(ts)
    on_peak = (h >= PEAK_FIRST_HOUR) & (h <= PEAK_LAST_HOUR) & ~is_weekend(ts, weekend_days)
    return F.when(on_peak, F.lit("peak")).otherwise(F.lit("offpeak"))
