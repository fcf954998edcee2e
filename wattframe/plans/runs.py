"""What changed between two simulation runs, although each run numbers its series anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.functions.cleaning import nan_to_null
from wattframe.operators.sizing import bounded_broadcast
from wattframe.sources.tables import Tables

# What a series is, whatever its number.
IDENTITY = ("child_object_id", "property_name", "phase_name", "period_type_name", "timeslice_name",
            "sample_name", "model_name")


def diff_result_runs(keys_a: DataFrame, facts_a: DataFrame, keys_b: DataFrame,
                     facts_b: DataFrame) -> DataFrame:
    """One row per series of either run: whether it was removed, added or is common, how many
    periods hold values, how many of them changed and by how much.

    Several values of a series in one period count as their maximum. Facts of unknown series
    are left out. Both runs go through one aggregate, keyed by a digest of the identity.
    """
    digest = F.unhex(F.md5(F.to_json(F.struct(*IDENTITY))))
    keys = {run: df.select("series_id", *IDENTITY, digest.alias("identity"))
            for run, df in (("a", keys_a), ("b", keys_b))}

    def values(facts: DataFrame, run: str) -> DataFrame:
        series = bounded_broadcast(keys[run].select("series_id", "identity").distinct())
        return (facts.select("series_id", "period_id", nan_to_null("value").alias(run))
                .join(series, "series_id").select("identity", "period_id", run))

    change = F.col("b") - F.col("a")
    found = (values(facts_a, "a").unionByName(values(facts_b, "b"), allowMissingColumns=True)
             .groupBy("identity", "period_id").agg(F.max("a").alias("a"), F.max("b").alias("b"))
             .groupBy("identity")
             .agg(F.count("a").alias("points_a"), F.count("b").alias("points_b"),
                  F.count(change).alias("points_both"),
                  F.count_if(F.col("a") != F.col("b")).alias("points_changed"),
                  F.max(F.abs(change)).alias("max_abs_diff"), F.avg(change).alias("mean_diff")))
    runs = keys["a"].withColumn("run", F.lit("a")).unionByName(keys["b"].withColumn("run", F.lit("b")))
    status = (F.when(F.min("run") != F.max("run"), "common").when(F.min("run") == "a", "removed")
              .otherwise("added"))
    counts = ("points_a", "points_b", "points_both", "points_changed")
    return (runs.groupBy("identity", *IDENTITY).agg(status.alias("status"))
            .join(found, "identity", "left").na.fill(0, list(counts))
            .select(*IDENTITY, "status", *counts, "max_abs_diff", "mean_diff"))


def diff_result_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """Compare the unit results of a folder with its node results, two runs of one model."""
    t = Tables(spark, root)
    return diff_result_runs(t.series_keys, t.result_values, t.node_series_keys, t.node_result_values)
