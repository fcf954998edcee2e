"""Spark session defaults and the shared working folder.

Jobs that cut lineage or stage intermediate tables write beneath the folder the
cluster names in ``spark.checkpoint.dir``; nothing is written to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: naive wall-clock times are computed in UTC, AQE
# re-plans joins and coalesces small shuffle partitions at run time, skewed join
# partitions are split, and streaming state lives in RocksDB (on local disk, with
# incremental checkpoints to the shared checkpoint folder) rather than in memory,
# and checkpoint files of lineage cuts are removed once no DataFrame refers to them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wattframe",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails when it is unset."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that stage tables need a shared folder")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the configured checkpoint folder, or ``default`` when none is configured."""
    sc = spark.sparkContext
    if not (sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)):
        sc.setCheckpointDir(default)
    return checkpoint_dir(spark)


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path for one staged table or output under the shared folder."""
    return f"{checkpoint_dir(spark)}/wattframe/{name}-{uuid.uuid4().hex[:12]}"
