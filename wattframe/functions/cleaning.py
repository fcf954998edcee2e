"""Column expressions that turn float sentinels into SQL nulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null; every other value, infinities included, is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def finite_or_null(c: Column | str) -> Column:
    """NaN, +inf and -inf become null; finite values and nulls are kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def float_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def clean_floats(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Apply :func:`finite_or_null` to the float columns of ``df`` (all by default)."""
    cols = float_columns(df) if columns is None else columns
    return df.withColumns({c: finite_or_null(c) for c in cols})
