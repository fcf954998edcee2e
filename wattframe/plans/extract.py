"""Filtered flat extract of simulation results.

Series filters and period bounds are applied to the two small dimensions, which
are then broadcast against the fact table: the facts are scanned once with column
pruning and joined without a shuffle. The written row count is observed during
the write, and an empty result fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.functions.matching import all_filters
from wattframe.operators.filters import date_range_condition
from wattframe.operators.star import clean_facts, star_join
from wattframe.session import work_path
from wattframe.sources.sinks import write_parquet
from wattframe.sources.tables import Tables, missing_inputs

REQUIRED_COLUMNS = {
    "result_values": ["series_id", "period_id", "value"],
    "series_keys": ["series_id", "collection_name", "property_name", "phase_name",
                    "period_type_name", "child_object_category_name", "child_object_name",
                    "sample_name", "unit_value", "model_name"],
    "periods": ["period_id", "start_date", "end_date"],
}

EXTRACT_COLUMNS = ["phase_name", "period_type_name", "category_name", "object_name",
                   "property_name", "sample_name", "start_date", "value", "measure",
                   "model_name"]


class EmptyResultError(RuntimeError):
    """Raised when a filtered extract matches no row."""


def check_inputs(inputs: dict[str, DataFrame | None]) -> None:
    """Fail naming every missing input and every missing required column."""
    problems = []
    for name, cols in REQUIRED_COLUMNS.items():
        df = inputs.get(name)
        if df is None:
            problems.append(f"missing input {name}")
            continue
        have = set(df.columns)
        problems += [f"{name} lacks column {c}" for c in cols if c not in have]
    if problems:
        raise ValueError("; ".join(problems))


def project_results(joined: DataFrame) -> DataFrame:
    """The extract's ten reporting columns from a fact joined to series and period."""
    return joined.select(
        "phase_name", "period_type_name",
        F.col("child_object_category_name").alias("category_name"),
        F.col("child_object_name").alias("object_name"),
        "property_name", "sample_name", "start_date", "value",
        F.col("unit_value").alias("measure"), "model_name")


def extract_results(result_values: DataFrame, series_keys: DataFrame, periods: DataFrame,
                    collection_names, property_names, phase_name=None, period_type_name=None,
                    child_object_category_name=None, child_object_name=None, sample_name=None,
                    model_name=None, start_date=None, end_date=None,
                    prune_data_files: bool = False) -> DataFrame:
    """Facts of the series passing every value list, in periods within the date range.

    Each list keeps a series whose column equals any entry ignoring case; entries
    with ``*`` or ``?`` are whole-name wildcards; ``None`` matches null; an empty
    or missing list means no filter. Collection and property lists are required.

    With ``prune_data_files`` facts are also matched on ``data_file_id``: when the
    fact table is partitioned by data file, dynamic partition pruning then reads
    only the data files that hold a selected series. Use it only where each fact's
    data file is the one its series names.
    """
    check_inputs({"result_values": result_values, "series_keys": series_keys,
                  "periods": periods})
    if not collection_names or not property_names:
        raise ValueError("collection_names and property_names must be non-empty lists")
    cond = all_filters({
        "collection_name": collection_names, "property_name": property_names,
        "phase_name": phase_name, "period_type_name": period_type_name,
        "child_object_category_name": child_object_category_name,
        "child_object_name": child_object_name, "sample_name": sample_name,
        "model_name": model_name})
    keys = ["series_id", "data_file_id"] if prune_data_files else ["series_id"]
    series = series_keys.filter(cond).select(
        *keys, "phase_name", "period_type_name", "child_object_category_name",
        "child_object_name", "property_name", "sample_name", "unit_value", "model_name")
    per = periods.select("period_id", "start_date", "end_date")
    pcond = date_range_condition(start_date, end_date)
    if pcond is not None:
        per = per.filter(pcond)
    facts = clean_facts(result_values).select(*keys, "period_id", "value")
    return project_results(star_join(facts, series, per.select("period_id", "start_date"),
                                     series_keys=keys))


def extract_results_job(spark: SparkSession, root: str, output: str | None = None,
                        collection_names=("Generators", "batteries"),
                        property_names=("Generation", "price*"), codec: str = "zstd",
                        **filters) -> DataFrame:
    """Run the extract over the tables in ``root``, write it as Parquet and return
    the written table; fails when no row matches."""
    if problems := missing_inputs(spark, root, REQUIRED_COLUMNS):
        raise ValueError("; ".join(problems))
    t = Tables(spark, root)
    df = extract_results(t.result_values, t.series_keys, t.periods,
                         list(collection_names), list(property_names), **filters)
    path = output or work_path(spark, "extract_results")
    rows = write_parquet(df, path, codec)
    if rows == 0:
        raise EmptyResultError("the extract matched no rows")
    return spark.read.parquet(path)
