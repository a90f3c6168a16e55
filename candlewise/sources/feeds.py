"""Landed collection feeds: exchange poll responses and raw forum comments.

The collectors land what they receive as files; these readers give the same
rows as a batch table or as a stream, with the declared schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewise.schemas import KLINE_POLL, RAW_COMMENT


def _read(spark: SparkSession, path: str, schema, streaming: bool, fmt: str, glob: str | None) -> DataFrame:
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def read_candle_feed(spark: SparkSession, path: str, streaming: bool = False, fmt: str = "parquet",
                     glob: str | None = None) -> DataFrame:
    """Landed exchange polls: ``symbol, polled_at, response`` (raw JSON text)."""
    return _read(spark, path, KLINE_POLL, streaming, fmt, glob)


def read_comment_feed(spark: SparkSession, path: str, streaming: bool = False, fmt: str = "parquet",
                      glob: str | None = None) -> DataFrame:
    """Landed raw forum comments, nested as the forum client delivers them."""
    return _read(spark, path, RAW_COMMENT, streaming, fmt, glob)
