"""Loading a run's raw results into clean tables, and keeping a series catalogue
up to date.

Validation is two semi/anti joins of the facts against the dimensions' key sets
(broadcast when a bounded count proves them small, shuffle joins otherwise);
exact repeats are removed with one hash aggregate over all columns. The clean
table is written partitioned by data file beside the old one, which it then
replaces at once: a rerun never appends twice, and one that stops leaves the old rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.operators.sizing import bounded_broadcast
from wattframe.operators.star import clean_facts
from wattframe.session import work_path
from wattframe.sources.tables import Tables
from wattframe.sources.versions import read_table, replace_table

log = logging.getLogger("wattframe")

FACT_COLUMNS = ["series_id", "period_id", "value", "data_file_id"]


def flag_orphans(facts: DataFrame, series: DataFrame, periods: DataFrame) -> DataFrame:
    """Facts with ``reason``: null when valid, else unknown_series, unknown_period or
    unknown_series_and_period."""
    s = bounded_broadcast(series.select("series_id").distinct().withColumn("_s", F.lit(True)))
    p = bounded_broadcast(periods.select("period_id").distinct().withColumn("_p", F.lit(True)))
    flagged = facts.join(s, "series_id", "left").join(p, "period_id", "left")
    no_s, no_p = F.col("_s").isNull(), F.col("_p").isNull()
    reason = (F.when(no_s & no_p, F.lit("unknown_series_and_period"))
              .when(no_s, F.lit("unknown_series")).when(no_p, F.lit("unknown_period")))
    return flagged.select(*FACT_COLUMNS, reason.alias("reason"))


def quarantine_orphan_facts(result_values: DataFrame, series: DataFrame,
                            periods: DataFrame) -> DataFrame:
    """Facts whose series or period is missing from the dimensions, with the reason."""
    return flag_orphans(clean_facts(result_values), series, periods).filter(
        F.col("reason").isNotNull())


def valid_distinct_facts(result_values: DataFrame, series: DataFrame,
                         periods: DataFrame) -> DataFrame:
    """Distinct facts (all four columns equal, nulls equal) with known series and period."""
    s = bounded_broadcast(series.select("series_id").distinct())
    p = bounded_broadcast(periods.select("period_id").distinct())
    return (clean_facts(result_values)
            .join(s, "series_id", "left_semi").join(p, "period_id", "left_semi")
            .dropDuplicates(FACT_COLUMNS)
            .select(*FACT_COLUMNS))


def load_result_run(spark: SparkSession, result_values: DataFrame, series: DataFrame,
                    periods: DataFrame, clean_path: str, quarantine_path: str) -> dict[str, int]:
    """Replace the run's clean facts (partitioned by ``data_file_id``) and its rejected
    facts with their reason. Both tables are read with ``read_table``. Returns
    counts read, dropped as repeats, quarantined and written."""
    flagged = flag_orphans(clean_facts(result_values), series, periods)
    bad = flagged.filter(F.col("reason").isNotNull())
    replace_table(bad, quarantine_path)
    good = flagged.filter(F.col("reason").isNull()).drop("reason").dropDuplicates(FACT_COLUMNS)
    # Rebalance by data file before the partitioned write: each data file lands in few
    # tasks (few files per partition), and AQE splits a hot data file into tasks of
    # the advisory size instead of one.
    replace_table(good.hint("rebalance", "data_file_id"), clean_path, ["data_file_id"])
    # Rows of stored files are counted from their footers.
    read, quarantined = result_values.count(), read_table(spark, quarantine_path).count()
    written = read_clean_facts(spark, clean_path).count()
    counts = {"read": read, "quarantined": quarantined, "dropped_repeats": read - quarantined - written, "written": written}
    log.info("loaded run: %s", counts)
    return counts


def read_clean_facts(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schema="series_id long, period_id long, value double, data_file_id long")


def load_result_run_job(spark: SparkSession, root: str, output: str | None = None):
    """Load the run in ``root`` into a clean table and a quarantine table; return the
    clean table as written."""
    t = Tables(spark, root)
    base = output or work_path(spark, "loaded_run")
    load_result_run(spark, t.result_values, t.series_keys, t.periods,
                    f"{base}/facts", f"{base}/quarantine")
    return read_clean_facts(spark, f"{base}/facts")


def quarantine_orphan_facts_job(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return quarantine_orphan_facts(t.result_values, t.series_keys, t.periods)


def merge_catalog(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert ``source`` into ``target`` on ``key``: matched rows take the source's
    values, new source rows are inserted, other target rows are kept."""
    cols = target.columns
    src = source.select(*cols).withColumn("_from_source", F.lit(True))
    merged = target.select(*cols).join(src.select(*[F.col(c).alias(f"_s_{c}") for c in cols],
                                                  "_from_source"),
                                       F.col(key) == F.col(f"_s_{key}"), "full")
    take = F.coalesce(F.col("_from_source"), F.lit(False))
    return merged.select(*[F.when(take, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c)
                           for c in cols])


def merge_into_table(spark: SparkSession, table_path: str, source: DataFrame, key: str) -> int:
    """Apply :func:`merge_catalog` to the table stored at ``table_path``, or store ``source``
    as a new table there.

    The merged table is written beside the old one and then replaces it at once; read it
    with ``read_table``. Returns the number of rows in the table after the merge.
    """
    old = read_table(spark, table_path)
    replace_table(source if old is None else merge_catalog(old, source, key), table_path)
    return read_table(spark, table_path).count()
