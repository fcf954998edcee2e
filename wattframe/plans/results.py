"""Jobs over the result star schema and the model graph: selections, joins,
catalogue exports and small utilities. Each job reads the tables under ``root``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.operators import filters, graph, star
from wattframe.operators.sizing import bounded_broadcast
from wattframe.plans.extract import project_results
from wattframe.session import work_path
from wattframe.sources.sinks import read_csv, write_csv, write_parquet
from wattframe.sources.tables import Tables

log = logging.getLogger("wattframe")

# Example selections used when a job is run without arguments.
DEFAULT_VALUE_FILTERS = {"collection_name": ["generators", "BATTERIES"],
                         "property_name": ["Generation"], "unit_value": ["MW", None]}
DEFAULT_NAME_PATTERNS = ["*wind*", "?ar*", "Søndre Sol*"]
DEFAULT_DATE_RANGE = ("2024-01-08", "2024-01-14")


def filter_values_job(spark: SparkSession, root: str, value_filters: dict | None = None):
    keys = Tables(spark, root).series_keys
    out = filters.filter_values(keys, value_filters or DEFAULT_VALUE_FILTERS)
    return out.select("series_id", "data_file_id", "child_object_id", "property_name",
                      "collection_name", "unit_value", "child_object_name")


def filter_wildcard_job(spark: SparkSession, root: str, patterns=None):
    keys = Tables(spark, root).series_keys
    out = filters.filter_wildcard(keys, patterns or DEFAULT_NAME_PATTERNS)
    return out.select("series_id", "child_object_name", "property_name")


def filter_date_range_job(spark: SparkSession, root: str, start=DEFAULT_DATE_RANGE[0],
                          end=DEFAULT_DATE_RANGE[1]):
    periods = Tables(spark, root).periods
    return filters.filter_date_range(periods, start, end).select(
        "period_id", "start_date", "end_date")


def select_series_job(spark: SparkSession, root: str, period_type: str = "Interval",
                      phase: str = "ST"):
    keys = Tables(spark, root).series_keys
    return filters.select_series(keys, period_type, phase).select(
        "series_id", "data_file_id", "child_object_id", "parent_object_id",
        "child_object_name", "property_name", "sample_name", "model_name")


def star_join_job(spark: SparkSession, root: str):
    t = Tables(spark, root)
    series = t.series_keys.select("series_id", "child_object_name", "property_name",
                                  "period_type_name")
    joined = star.star_join(star.clean_facts(t.result_values), series,
                            t.periods.select("period_id", "start_date", "end_date"))
    return joined.select("series_id", "period_id", "data_file_id", "value",
                         "child_object_name", "property_name", "period_type_name",
                         "start_date", "end_date")


def project_results_job(spark: SparkSession, root: str):
    t = Tables(spark, root)
    series = t.series_keys.select(
        "series_id", "phase_name", "period_type_name", "child_object_category_name",
        "child_object_name", "property_name", "sample_name", "unit_value", "model_name")
    facts = star.clean_facts(t.result_values).select("series_id", "period_id", "value")
    return project_results(star.star_join(facts, series,
                                          t.periods.select("period_id", "start_date")))


def semi_join_series_job(spark: SparkSession, root: str, property_name: str = "Price",
                         collection_name: str = "Nodes"):
    t = Tables(spark, root)
    selected = t.series_keys.filter((F.col("property_name") == property_name)
                                    & (F.col("collection_name") == collection_name))
    return star.semi_join_series(star.clean_facts(t.result_values), selected)


def named_edges(t: Tables) -> DataFrame:
    return graph.named_edges(t.memberships, t.objects, t.classes, t.collections)


MEMBERSHIP_SCHEMA = ("parent_class string, child_class string, collection string, "
                     "parent_object string, child_object string")


def export_memberships_job(spark: SparkSession, root: str, output: str | None = None):
    """Write the model graph's named edges as CSV with a header; return the written rows."""
    edges = named_edges(Tables(spark, root))
    path = output or work_path(spark, "memberships")
    write_csv(edges, path)
    return read_csv(spark, path, MEMBERSHIP_SCHEMA)


def distinct_edges_job(spark: SparkSession, root: str):
    return graph.distinct_edges(named_edges(Tables(spark, root)))


def map_to_zone_job(spark: SparkSession, root: str):
    return graph.map_to_zone(named_edges(Tables(spark, root)))


def write_reported_properties_job(spark: SparkSession, root: str, output: str | None = None,
                                  preview_rows: int = 20):
    """Write every series with its object, category names and property as Parquet,
    log the true written row count and a preview, and return the written table."""
    t = Tables(spark, root)
    df = star.reported_properties(t.series_keys, t.objects, t.categories)
    path = output or work_path(spark, "reported_properties")
    rows = write_parquet(df, path)
    written = spark.read.parquet(path)
    log.info("reported properties: %d rows; preview:\n%s", rows,
             "\n".join(str(r) for r in written.limit(preview_rows).collect()))
    return written


def tag_run(df: DataFrame, column: str, value) -> DataFrame:
    """Append a constant provenance column to every row."""
    return df.withColumn(column, F.lit(value))


def tag_run_job(spark: SparkSession, root: str, column: str = "simulation_id",
                value: str = "sim-2024-base"):
    return tag_run(Tables(spark, root).periods, column, value)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """At most ``n`` unchanged rows of ``df``; which rows is open."""
    return df.limit(n)


def preview_job(spark: SparkSession, root: str, n: int = 20):
    keys = Tables(spark, root).series_keys.select("series_id", "child_object_name",
                                                  "property_name")
    return preview(keys, n)


class UnknownNameError(LookupError):
    """Raised when requested names have no catalogue entry."""


def resolve_names(spark: SparkSession, catalogue: DataFrame, requests: list[str],
                  name_col: str = "name", id_col: str = "property_id") -> DataFrame:
    """Resolve names to ids ignoring case: the smallest id among case-insensitive
    matches wins. Requests are deduplicated ignoring case (first spelling kept).
    Fails naming every request without a match."""
    seen, unique = set(), []
    for r in requests:
        if r.lower() not in seen:
            seen.add(r.lower())
            unique.append(r)
    req = spark.createDataFrame([(r, r.lower()) for r in unique], "request string, key string")
    best = (catalogue.groupBy(F.lower(F.col(name_col)).alias("key"))
            .agg(F.min(id_col).alias(id_col)))
    resolved = req.join(bounded_broadcast(best), "key", "left")
    missing = [r["request"] for r in resolved.filter(F.col(id_col).isNull())
               .select("request").collect()]
    if missing:
        raise UnknownNameError(f"no catalogue entry for: {', '.join(sorted(missing))}")
    return resolved.select("request", id_col)


# Example requests used when the job is run without arguments.
DEFAULT_NAME_REQUESTS = ["Generation", "price", "GENERATION", "Load", "Units Started"]


def resolve_names_job(spark: SparkSession, root: str, requests=None):
    return resolve_names(spark, Tables(spark, root).property_names,
                         list(requests or DEFAULT_NAME_REQUESTS))


def write_parquet_job(spark: SparkSession, root: str, codec: str = "zstd",
                      output: str | None = None):
    """Write ``series_keys`` as Parquet in ``codec`` and return the rows read back."""
    keys = Tables(spark, root).series_keys
    path = output or work_path(spark, "series_keys_parquet")
    write_parquet(keys, path, codec)
    return spark.read.parquet(path).select("series_id", "child_object_name", "unit_value",
                                           "property_name")


OBJECT_SCHEMA = ("object_id bigint, class_id bigint, category_id bigint, name string, "
                 "description string")


def write_csv_job(spark: SparkSession, root: str, output: str | None = None):
    """Write ``objects`` as CSV with a header and return the rows read back typed."""
    objects = Tables(spark, root).objects.select("object_id", "class_id", "category_id",
                                                 "name", "description")
    path = output or work_path(spark, "objects_csv")
    write_csv(objects, path)
    return read_csv(spark, path, OBJECT_SCHEMA)
