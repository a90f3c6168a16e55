"""Chart-ready JSON exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXPORT_SCHEMA = "x bigint, y double, o double, h double, l double, c double, volume string"


def export_records(series: DataFrame, target: str, partitions: int | None = None) -> None:
    """Writes series rows as JSON records, one folder per symbol and series, ordered by x.

    Rows are range-partitioned on ``(symbol, series, x)`` and sorted within
    each task, so a long series is spread over several files whose names
    follow the order of x; no symbol has to fit in one task.
    """
    n = partitions or series.sparkSession.sparkContext.defaultParallelism
    (series.repartitionByRange(n, "symbol", "series", "x")
     .sortWithinPartitions("symbol", "series", "x")
     .write.partitionBy("symbol", "series")
     .option("ignoreNullFields", "false").json(target))


def read_records(spark: SparkSession, target: str) -> DataFrame:
    """Reads exported records back with their declared schema."""
    df = spark.read.schema(EXPORT_SCHEMA + ", symbol string, series string").json(target)
    return df.select("symbol", "series", "x", "y", "o", "h", "l", "c", "volume")
