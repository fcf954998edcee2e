"""Joins of the fact table to its series and period dimensions.

The fact table is the only large input. Dimensions are joined to it with a
broadcast hash join when a bounded count proves them small, so the facts are
read once, never shuffled, and a data file holding a third of all rows costs
no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattframe.functions.cleaning import nan_to_null
from wattframe.operators.sizing import DIMENSION_ROWS, bounded_broadcast

FACT_COLUMNS = ["series_id", "period_id", "value", "data_file_id"]


def clean_facts(result_values: DataFrame) -> DataFrame:
    """Facts with NaN values turned into null."""
    return result_values.select("series_id", "period_id", nan_to_null("value").alias("value"),
                                "data_file_id")


def star_join(facts: DataFrame, series: DataFrame, periods: DataFrame,
              series_keys=("series_id",)) -> DataFrame:
    """Inner join of facts to series on ``series_keys`` (``series_id``, optionally with
    ``data_file_id`` for partition pruning) and to periods on ``period_id``.

    Repeated facts stay repeated; facts naming an unknown series or period drop.
    Callers project ``series`` and ``periods`` to the columns they need first.
    """
    return (facts
            .join(bounded_broadcast(series), list(series_keys))
            .join(bounded_broadcast(periods), "period_id"))


def semi_join_series(facts: DataFrame, selected_series: DataFrame) -> DataFrame:
    """Facts whose ``series_id`` is among the selected series, without adding columns.

    A left semi join never multiplies facts, however the selection is built.
    """
    keys = selected_series.select("series_id")
    return facts.join(bounded_broadcast(keys), "series_id", "left_semi")


def object_categories(objects: DataFrame, categories: DataFrame) -> DataFrame:
    """``(object_id, category_name)`` for every object; null when its category is missing."""
    return (objects.select("object_id", "category_id")
            .join(bounded_broadcast(categories.select("category_id",
                                                      F.col("name").alias("category_name"))),
                  "category_id", "left")
            .select("object_id", "category_name"))


def reported_properties(series_keys: DataFrame, objects: DataFrame,
                        categories: DataFrame) -> DataFrame:
    """Every series with the child's and the parent's category names (left joins)."""
    cats = bounded_broadcast(object_categories(objects, categories), max_rows=DIMENSION_ROWS)
    child = cats.select(F.col("object_id").alias("child_object_id"),
                        F.col("category_name").alias("child_object_category_name"))
    parent = cats.select(F.col("object_id").alias("parent_object_id"),
                         F.col("category_name").alias("parent_object_category_name"))
    return (series_keys
            .select("series_id", "data_file_id", "child_object_id", "parent_object_id",
                    "child_object_name", "property_name")
            .join(child, "child_object_id", "left")
            .join(parent, "parent_object_id", "left")
            .select("series_id", "data_file_id", "child_object_name",
                    "child_object_category_name", "parent_object_category_name",
                    "property_name"))
