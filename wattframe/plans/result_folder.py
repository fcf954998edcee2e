"""The zonal price report straight from a result folder, as the result writer leaves it.

Nothing has to be renamed or loaded first: columns are matched by their letters
(`SeriesId` is `series_id`), and files that store the values in other types are widened.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattframe.operators.graph import map_to_zone
from wattframe.operators.sizing import DIMENSION_ROWS, bounded_broadcast
from wattframe.plans import market
from wattframe.plans.results import MEMBERSHIP_SCHEMA
from wattframe.session import work_path
from wattframe.sources import fs
from wattframe.sources.files import union_by_name
from wattframe.sources.results import MissingResultPartError
from wattframe.sources.sinks import csv_options, read_csv, write_csv
from wattframe.sources.tables import TABLE_SCHEMAS

# Folder of each table, and the columns that the reports read.
PARTS = {
    "result_values": ("data", ("series_id", "period_id", "value", "data_file_id")),
    "series_keys": ("fullkeyinfo", (
        "series_id", "collection_name", "child_class_name", "parent_class_name", "property_name",
        "phase_name", "period_type_name", "timeslice_name", "child_object_name")),
    "periods": ("period", ("period_id", "start_date")),
}


@dataclass
class ResultTables:
    """The tables of one run under the names and types of the data model."""
    result_values: DataFrame
    series_keys: DataFrame
    periods: DataFrame
    edges: DataFrame


def _letters(name: str) -> str:
    return name.replace("_", "").strip().lower()


def open_result_folder(spark: SparkSession, folder: str, edges: str) -> ResultTables:
    """Open a result folder and the CSV file of the model's named edges beside it.

    Fails naming every missing part and every missing column.
    """
    problems, tables = [], {}
    for table, (part, columns) in PARTS.items():
        path = f"{folder.rstrip('/')}/{part}"
        if not fs.walk_files(spark, path, "*.parquet"):
            problems.append(f"{part}/ is missing")
            continue
        df = union_by_name(spark, [path])
        have = {_letters(c): c for c in df.columns}
        problems += [f"{part}/ lacks column {c}" for c in columns if _letters(c) not in have]
        types = {f.name: f.dataType for f in T._parse_datatype_string(TABLE_SCHEMAS[table]).fields}
        tables[table] = df.select([F.col(f"`{have[_letters(c)]}`").cast(types[c]).alias(c)
                                   for c in columns if _letters(c) in have])
    wanted = T._parse_datatype_string(MEMBERSHIP_SCHEMA).names
    try:
        named = spark.read.options(**csv_options()).csv(edges)
        problems += [f"{edges} lacks column {c}" for c in wanted if c not in named.columns]
    except AnalysisException:
        problems.append(f"{edges} is missing")
    if problems:
        raise MissingResultPartError(f"result folder {folder}: {'; '.join(problems)}")
    return ResultTables(edges=named.select(wanted), **tables)


def report_from_result_folder(spark: SparkSession, folder: str, edges: str, period_type: str = "Interval",
                              phase: str = "ST", output: str | None = None) -> DataFrame:
    """Write `zonal_prices` and the hourly `generation` per unit as CSV beneath `output`;
    return the zonal prices."""
    t = open_result_folder(spark, folder, edges)
    base = output or work_path(spark, "folder_report")
    zones = bounded_broadcast(map_to_zone(t.edges).select(F.col("unit").alias("name"), "zone"),
                              max_rows=DIMENSION_ROWS)
    # Both files are ordered by time, so the facts move once, to ranges of time, and the
    # unit-hours made of them are kept for both.
    properties = (market.GENERATION, market.PRICE_RECEIVED)
    reported = F.bool_or(F.col("property_name") == market.GENERATION).alias("reported")
    facts = market.unit_facts(t, period_type, phase, properties).repartitionByRange("start_date")
    units = (market.pivot_units(facts, ["child_object_name", "start_date"], properties, [reported])
             .withColumnRenamed("child_object_name", "name").persist(StorageLevel.DISK_ONLY))
    try:
        write_csv(market.sorted_report(market.zone_report(units, zones)), f"{base}/zonal_prices")
        write_csv(units.filter("reported").select("name", "start_date", "generation").orderBy("start_date", "name"),
                  f"{base}/generation")
    finally:
        units.unpersist()
    return read_csv(spark, f"{base}/zonal_prices", market.ZONAL_SCHEMA)
