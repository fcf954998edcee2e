"""Intermediate tables in the shared folder that all executors reach."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattframe.session import work_path


#: Most bytes of bitmaps that are sent to every executor.
LARGEST_BITMAPS = 1 << 28


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table once beneath the checkpoint folder and read it from there.

    Later steps neither compute it again nor depend on the executors that made it.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """The table with a number of its own for each row, in a column called `name`.

    Rows are numbered by their file and their place in it, so every read gives the same
    numbers, however the files are split over tasks. What is not a plain read of Parquet
    files is written first.
    """
    plan = df._jdf.queryExecution().analyzed()
    if plan.getClass().getSimpleName() != "LogicalRelation" or "row_index" not in _file_fields(df):
        df = staged(df, "numbered")
    file, place = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    paths = sorted(r.path for r in df.select(file.alias("path")).distinct().collect())  # a row per file
    files = df.sparkSession.createDataFrame(list(enumerate(paths)), "file_number long, file_path string")
    return (df.select("*", file.alias("file_path"), place.alias("file_row"))
            .join(F.broadcast(files), "file_path")
            .select(*df.columns, (F.shiftleft("file_number", 40) + F.col("file_row")).alias(name)))


def picked(df: DataFrame, place: Column, chosen: DataFrame) -> DataFrame:
    """The rows of `df` whose `place`, a whole number, occurs in the one column of `chosen`.

    The places are broadcast as bitmaps, so rows do not move, however many are chosen. Only
    where the bitmaps would take more than `LARGEST_BITMAPS` bytes are rows joined instead.
    """
    name, = chosen.columns
    bits = staged(chosen.filter(F.col(name).isNotNull())
                  .groupBy(F.shiftright(name, 15).alias("chosen_group"))
                  .agg(F.bitmap_construct_agg(F.col(name).bitwiseAND(F.lit((1 << 15) - 1))).alias("chosen_bits")), "bitmaps")
    rows = df.withColumn("chosen_place", place)
    if bits.count() * 4096 > LARGEST_BITMAPS:
        return rows.join(chosen.toDF("chosen_place").distinct(), "chosen_place", "left_semi").select(df.columns)
    byte = F.conv(F.hex(F.expr("substring(chosen_bits, int(mod(chosen_place, 32768) div 8) + 1, 1)")), 16, 10).cast("int")
    return (rows.withColumn("chosen_group", F.shiftright("chosen_place", 15)).join(F.broadcast(bits), "chosen_group")
            .filter(F.getbit(byte, (F.col("chosen_place") % 8).cast("int")) == 1).select(df.columns))


def _file_fields(df: DataFrame) -> list[str]:
    """What Spark knows of the file of each row: nothing for tables that are not files."""
    try:
        return df.select("_metadata.*").columns
    except AnalysisException:
        return []
