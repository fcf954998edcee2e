"""Continuous ingestion of result files as they land.

Two Structured Streaming queries read the same landing folder of Parquet fact files:

* the accepted stream appends the facts that are not accepted yet to a Parquet table
  partitioned by ``data_file_id``;
* the quarantine stream appends facts naming an unknown series or period, with the
  reason, to a second table.

Repeats are found by grouping a micro-batch with the accepted facts of the data files it
touches. The table itself is thus the memory of what was seen: no state grows in the
executors, and a repeat that lands after a restart is still recognised. For the same
reason a micro-batch that stopped midway and is run again adds only the facts still
missing. The quarantine table is written by the file sink, whose commit log makes every
micro-batch land exactly once. The dimensions are static tables joined to each
micro-batch (broadcast when their size estimate is bounded).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattframe.operators.star import clean_facts
from wattframe.plans.loading import FACT_COLUMNS, flag_orphans
from wattframe.sources import fs

FACT_SCHEMA = "series_id bigint, period_id bigint, value double, data_file_id bigint"


@dataclass(frozen=True)
class IngestPaths:
    """Where the accepted and quarantined facts go, and each query's checkpoint."""
    accepted: str
    quarantine: str
    checkpoints: str

    @property
    def accepted_checkpoint(self) -> str:
        return f"{self.checkpoints.rstrip('/')}/accepted"

    @property
    def quarantine_checkpoint(self) -> str:
        return f"{self.checkpoints.rstrip('/')}/quarantine"


def read_fact_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None,
                     schema: str = FACT_SCHEMA) -> DataFrame:
    """Fact files landing under ``landing`` as a stream (each landed drop may be a
    Parquet file or a folder of part files directly beneath ``landing``)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{landing.rstrip('/')}/*")


def valid_and_rejected(facts: DataFrame, series: DataFrame,
                       periods: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a fact stream (or table) into valid facts and rejected facts; NaN values
    become null first, so NaN and null count as the same missing value."""
    flagged = flag_orphans(clean_facts(facts), series, periods)
    return (flagged.filter(F.col("reason").isNull()).select(*FACT_COLUMNS),
            flagged.filter(F.col("reason").isNotNull()))


# Tasks that write one data file's rows in a micro-batch: a data file gets at most
# this many files per batch, and a data file holding a large share of a batch is
# still written by several tasks.
WRITERS_PER_DATA_FILE = 8


def append_new(spark: SparkSession, facts: DataFrame, accepted: str,
               writers_per_data_file: int = WRITERS_PER_DATA_FILE) -> None:
    """Append each distinct fact that the accepted table does not hold yet.

    Facts are clustered by data file (and a hash bucket of the row) once, which serves
    both the search for repeats and the partitioned write.
    """
    rows = facts.withColumn("_new", F.lit(True))
    if fs.exists(spark, accepted):
        touched = [r["data_file_id"] for r in facts.select("data_file_id").distinct().collect()]
        known = spark.read.schema(FACT_SCHEMA).parquet(accepted)
        same_file = F.col("data_file_id").isin([i for i in touched if i is not None])
        known = known.filter(same_file | F.col("data_file_id").isNull() if None in touched else same_file)
        rows = rows.unionByName(known.withColumn("_new", F.lit(False)))
    bucket = F.pmod(F.xxhash64("series_id", "period_id"), F.lit(writers_per_data_file))
    (rows.withColumn("_bucket", bucket).repartition("data_file_id", "_bucket")
     .groupBy("_bucket", *FACT_COLUMNS).agg(F.bool_and("_new").alias("_new"))
     .filter("_new").select(*FACT_COLUMNS)
     .write.mode("append").partitionBy("data_file_id").parquet(accepted))


def start_ingest(spark: SparkSession, landing: str, series: DataFrame, periods: DataFrame,
                 paths: IngestPaths, available_now: bool = True,
                 max_files_per_trigger: int | None = None,
                 processing_time: str = "1 minute",
                 writers_per_data_file: int = WRITERS_PER_DATA_FILE) -> list[StreamingQuery]:
    """Start the accepted and quarantine streams; returns both queries.

    With ``available_now`` each query processes what has landed and stops, which
    suits scheduled runs; otherwise they keep running on ``processing_time``.
    """
    facts = read_fact_stream(spark, landing, max_files_per_trigger)
    valid, rejected = valid_and_rejected(facts, series, periods)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        append_new(batch.sparkSession, batch, paths.accepted, writers_per_data_file)

    def trigger(writer):
        return (writer.trigger(availableNow=True) if available_now
                else writer.trigger(processingTime=processing_time))

    q_ok = trigger(valid.writeStream.foreachBatch(each_batch)
                   .option("checkpointLocation", paths.accepted_checkpoint)).start()
    q_bad = trigger(rejected.writeStream.format("parquet").outputMode("append")
                    .option("checkpointLocation", paths.quarantine_checkpoint)
                    .option("path", paths.quarantine)).start()
    return [q_ok, q_bad]


def run_ingest_once(spark: SparkSession, landing: str, series: DataFrame, periods: DataFrame,
                    paths: IngestPaths, max_files_per_trigger: int | None = None) -> None:
    """Process everything landed so far and stop (one scheduled run)."""
    for q in start_ingest(spark, landing, series, periods, paths, True, max_files_per_trigger):
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"ingest stream failed: {q.exception()}")


def read_accepted(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The facts accepted so far."""
    return spark.read.schema(FACT_SCHEMA).parquet(paths.accepted).select(*FACT_COLUMNS)


def read_quarantine(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return spark.read.parquet(paths.quarantine)
