"""Reading stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlewise.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_store(spark: SparkSession, target: str, schema: StructType | None = None,
               fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read a stored collection as a DataFrame with a declared schema.

    Filters and projections applied to the result are pushed to the scan by
    Catalyst (Parquet row-group statistics, partition pruning on
    ``event_date`` for stores written by the ingest jobs).
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**options)
    return reader.load(target)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder with its declared schema."""
    return scan_store(spark, table_path(data_dir, name), TABLE_SCHEMAS.get(name))
