"""A few days that stand for the whole horizon, so that more scenarios fit in a shorter run."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.plans.comparison import prepared
from wattframe.sources.tables import Tables

DAYS_SCHEMA = "day date, representative date, distance double"


def choose_days(distances: np.ndarray, k: int) -> list[int]:
    """Positions of `k` days with a small sum of distances to their nearest chosen day.

    Starts greedily, then exchanges single days for as long as that lowers the sum.
    """
    chosen: list[int] = []
    nearest = np.full(len(distances), np.inf)

    def best_addition(nearest: np.ndarray) -> tuple[float, int]:
        sums = np.minimum(nearest[:, None], distances).sum(axis=0)
        sums[chosen] = np.inf
        return float(sums.min()), int(sums.argmin())

    while len(chosen) < min(k, len(distances)):
        chosen.append(best_addition(nearest)[1])
        nearest = distances[:, chosen].min(axis=1)
    while len(chosen) < len(distances):
        options = []
        for place in range(len(chosen)):
            rest = np.delete(distances[:, chosen], place, axis=1).min(axis=1, initial=np.inf)
            options.append((*best_addition(rest), place))
        total, day, place = min(options)
        if total >= nearest.sum() * (1 - 1e-7):
            break
        chosen[place] = day
        nearest = distances[:, chosen].min(axis=1)
    return sorted(chosen)


def representative_days(lines: DataFrame, k: int = 6) -> DataFrame:
    """Each day of `lines` (`zone`, `ts`, `load`), the chosen day nearest to it and its distance.

    Days are compared by their average load per zone and hour. A value that a day lacks is the
    average of the other days' values; days without any load are left out. Zones are compared in
    parallel; what is gathered is one number per pair of days, however many zones there are.
    """
    if k < 1:
        raise ValueError(f"at least one day must be chosen, not {k}")
    spark = lines.sparkSession
    # Sorted before they are added, so that the order of the rows cannot change an average.
    loads = F.array_sort(F.collect_list("load"))
    hourly = (lines.filter(F.col("load").isNotNull())
              .groupBy("zone", F.to_date("ts").alias("day"), F.hour("ts").alias("hour"))
              .agg(loads.alias("loads"))
              .select("zone", "day", "hour", (F.aggregate("loads", F.lit(0.0), lambda s, x: s + x)
                                              / F.size("loads")).alias("load")))
    days = [r.day for r in lines.filter(F.col("load").isNotNull()).select(F.to_date("ts").alias("day"))
            .distinct().orderBy("day").collect()]
    if not days:
        return spark.createDataFrame([], DAYS_SCHEMA)
    first, second = np.triu_indices(len(days), 1)

    def of_zone(rows: pd.DataFrame) -> pd.DataFrame:
        squared = np.zeros((len(days), len(days)))
        for _, hour in rows.groupby("hour"):
            known = dict(zip(hour["day"], hour["load"]))
            values = np.array([known.get(day, np.nan) for day in days])
            values[np.isnan(values)] = np.nanmean(values)
            squared += np.subtract.outer(values, values) ** 2
        return pd.DataFrame({"first": first, "second": second, "squared": squared[first, second]})

    pairs = (hourly.groupBy("zone").applyInPandas(of_zone, "first int, second int, squared double")
             .groupBy("first", "second").agg(F.sum("squared").alias("squared")).toPandas())
    distances = np.zeros((len(days), len(days)))
    distances[pairs["first"], pairs["second"]] = np.sqrt(pairs["squared"])
    distances += distances.T
    # Zones are added in any order; rounding keeps that from deciding between equal choices.
    unit = (distances.max() or 1.0) * 1e-10
    rounded = np.round(distances / unit) * unit
    chosen = choose_days(rounded, k)
    nearest = [i if i in chosen else chosen[int(rounded[i, chosen].argmin())] for i in range(len(days))]
    return spark.createDataFrame([(days[i], days[j], float(distances[i, j])) for i, j in enumerate(nearest)],
                                 DAYS_SCHEMA)


def representative_days_job(spark: SparkSession, root: str, k: int = 6,
                            source: str = "base_case.csv") -> DataFrame:
    """Representative days of one source of the comparison lines."""
    return representative_days(prepared(Tables(spark, root)).filter(F.col("source_file") == source), k)
