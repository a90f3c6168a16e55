"""Candles with sentiment over longer intervals, each width built from the finer one."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewise.functions.columns import bucket_from_epoch_s, floor_time

WIDTHS_MS = (300_000, 3_600_000, 86_400_000)
_PRICE, _VOLUME = "decimal(24,8)", "decimal(38,8)"


def candle_parts(candles: DataFrame) -> DataFrame:
    """Partial candles for :func:`merge_candles` from ``candles`` with one row per symbol and minute."""
    timed = lambda c: F.struct(F.col("open_time").alias("time"), F.col(c).cast(_PRICE).alias("price"))
    return candles.select(
        "symbol", F.col("open_time").alias("bucket"), F.lit(1).cast("bigint").alias("candles"), timed("open").alias("first"),
        F.col("high").cast(_PRICE).alias("h"), F.col("low").cast(_PRICE).alias("l"), timed("close").alias("last"),
        F.col("volume").cast(_VOLUME).alias("volume"), F.col("num_trade").cast("bigint").alias("num_trade"))


def merge_candles(parts: DataFrame, width_ms: int) -> DataFrame:
    """Adds up partial candles to one for each symbol and interval of ``width_ms``.

    Opening and closing prices keep their time, so that parts merge in any order.
    """
    filled = lambda c: F.when(F.col(f"{c}.price").isNotNull(), F.col(c))
    return parts.groupBy("symbol", floor_time("bucket", width_ms).alias("bucket")).agg(
        F.sum("candles").alias("candles"), F.min(filled("first")).alias("first"), F.max("h").alias("h"), F.min("l").alias("l"),
        F.max(filled("last")).alias("last"), F.sum("volume").cast(_VOLUME).alias("volume"), F.sum("num_trade").alias("num_trade"))


def _merge_sentiment(parts: DataFrame, width_ms: int) -> DataFrame:
    return parts.groupBy(floor_time("bucket", width_ms).alias("bucket")).agg(F.sum("total").alias("total"), F.sum("mentions").alias("mentions"))


def rollups(candles: DataFrame, scored: DataFrame, keep, widths_ms: Iterable[int] = WIDTHS_MS) -> dict[int, DataFrame]:
    """Tables of ``candles`` and ``scored`` comments (created_utc, polarity) by interval width.

    ``candles`` has one row per symbol and minute. ``keep`` takes a table and a name, writes it and
    returns what it wrote; each width is built from the parts of the one before, so every
    width must be a multiple of the last.
    """
    parts = candle_parts(candles)
    sentiment = scored.select(bucket_from_epoch_s("created_utc").alias("bucket"), F.col("polarity").alias("total"), F.lit(1).alias("mentions"))
    tables = {}
    for width in widths_ms:
        parts = keep(merge_candles(parts, width), f"candles-{width}")
        sentiment = keep(_merge_sentiment(sentiment, width), f"sentiment-{width}")
        tables[width] = _table(parts, sentiment, F.lit(width).cast("bigint"))
    return tables


def _table(parts: DataFrame, sentiment: DataFrame, width: Column) -> DataFrame:
    return parts.join(sentiment, "bucket", "left").select(
        "symbol", width.alias("width_ms"), "bucket", "candles", F.col("first.price").alias("o"), "h", "l", F.col("last.price").alias("c"),
        "volume", "num_trade", F.coalesce(F.col("total") / F.col("mentions"), F.lit(0.0)).alias("sentiment"),
        F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mention_count"))
