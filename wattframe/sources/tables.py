"""Reading the result, model and comparison tables from a folder of Parquet files.

The tables of the data model are read with their declared schemas, so opening a
table costs no schema-inference job; any other name is read with inference.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The data model: result facts and their dimensions, the model graph and its
# dictionaries, the technology lookup, the property catalogue and the raw
# comparison lines. Times are naive wall clock.
TABLE_SCHEMAS = {
    "result_values": "series_id bigint, period_id bigint, value double, data_file_id bigint",
    "series_keys": (
        "series_id bigint, data_file_id bigint, child_object_id bigint, "
        "parent_object_id bigint, collection_name string, child_class_name string, "
        "parent_class_name string, property_name string, phase_name string, "
        "period_type_name string, timeslice_name string, sample_name string, "
        "unit_value string, model_name string, child_object_name string, "
        "child_object_category_name string"),
    "periods": "period_id bigint, start_date timestamp_ntz, end_date timestamp_ntz",
    "objects": ("object_id bigint, class_id bigint, category_id bigint, name string, "
                "description string"),
    "memberships": ("membership_id bigint, parent_class_id bigint, child_class_id bigint, "
                    "collection_id bigint, parent_object_id bigint, child_object_id bigint"),
    "categories": "category_id bigint, name string",
    "classes": "class_id bigint, name string",
    "collections": ("collection_id bigint, name string, parent_class_id bigint, "
                    "child_class_id bigint"),
    "tech_lookup": "category_name string, technology string",
    "property_names": "property_id bigint, lang_id bigint, name string",
    "node_result_values": "series_id bigint, period_id bigint, value double, data_file_id bigint",
    "comparison_inputs": ("row_no bigint, source_file string, time_text string, zone string, "
                          "generation double, price double, load double"),
}

TABLE_SCHEMAS["node_series_keys"] = TABLE_SCHEMAS["series_keys"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` (a file or a folder of part files)."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def missing_inputs(spark: SparkSession, root: str, required: dict[str, list[str]]) -> list[str]:
    """What the files under ``root`` lack: every absent table, and every absent column.

    Looks at the files' own schemas, because a declared schema reads an absent column as
    null.
    """
    problems = []
    for name, columns in required.items():
        try:
            have = set(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").columns)
        except AnalysisException:
            problems.append(f"missing input {name}")
            continue
        problems += [f"{name} lacks column {c}" for c in columns if c not in have]
    return problems


class Tables:
    """Lazy accessor for the named tables under one folder.

    ``Tables(spark, root).result_values`` reads ``root/result_values.parquet``.
    Reads are lazy, so only the columns a job selects are scanned.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}
        self._derived: dict[str, DataFrame] = {}

    def derived(self, name: str, build) -> DataFrame:
        """``build(self)``, built once per ``Tables`` and reused under ``name``."""
        if name not in self._derived:
            self._derived[name] = build(self)
        return self._derived[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
