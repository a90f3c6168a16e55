"""Candle series without gaps: missing minutes from trades, else from the last close."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewise.functions.columns import floor_time
from candlewise.operators.candles import build_candles, in_range_candles
from candlewise.params import HOURS, MINUTE_MS

#: Time whose minutes one task fills.
BLOCK_MS = 1440 * MINUTE_MS
PRICES = ["open", "high", "low", "close"]
_VALUES = [*PRICES, "volume", "num_trade"]


def usable_candles(candles: DataFrame) -> DataFrame:
    """One candle with exact prices per symbol and minute: the one with the most trades among those with all prices."""
    typed = candles.select("symbol", floor_time("open_time").alias("open_time"), *(F.col(c).try_cast("decimal(24,8)").alias(c) for c in PRICES),
                           F.col("volume").try_cast("decimal(38,8)").alias("volume"), "num_trade")
    whole = typed.dropna(subset=["symbol", "open_time", *PRICES])
    # Trades decide; the other values only make the choice among equals the same each time.
    order = F.struct(F.coalesce("num_trade", F.lit(-1)), F.coalesce("volume", F.lit(-1)), "close", *PRICES[:3])
    best = whole.groupBy("symbol", "open_time").agg(F.max_by(F.struct(*_VALUES), order).alias("best"))
    return best.select("symbol", "open_time", "best.*")


def _block(time: str = "open_time"):
    return F.floor(F.col(time) / BLOCK_MS)


def _every_minute(stored: DataFrame) -> DataFrame:
    """Each minute from a symbol's first candle to its last: ``symbol, block, open_time``."""
    span = stored.groupBy("symbol").agg(F.min("open_time").alias("first"), F.max("open_time").alias("last"))
    blocks = span.withColumn("block", F.explode(F.sequence(_block("first"), _block("last")))).repartition("symbol", "block")
    begin = F.greatest(F.col("first"), F.col("block") * BLOCK_MS)
    end = F.least(F.col("last"), (F.col("block") + 1) * BLOCK_MS - MINUTE_MS)
    return blocks.select("symbol", "block", F.explode(F.sequence(begin, end, F.lit(MINUTE_MS).cast("bigint"))).alias("open_time"))


def repair_gaps(candles: DataFrame, trades: DataFrame, as_of_ms: int, hours: float = HOURS) -> DataFrame:
    """One candle for every minute of each symbol's recent series, and where it is from.

    ``source`` is ``stored`` for a candle with all prices, ``trades`` for one built
    from that minute's trade prints, and ``carried`` where there are neither: then
    all prices are the close of the minute before and nothing was traded. A series runs from the
    symbol's first stored candle to its last.

    The last close is carried by a scan in two steps, within blocks of a day and over
    the blocks' last closes, so a long series isn't ordered in one task.
    """
    stored = usable_candles(in_range_candles(candles, as_of_ms, hours))
    lo = as_of_ms - int(hours * 3_600_000)
    prints = trades.where(F.col("trade_time").between(lo - MINUTE_MS, as_of_ms + MINUTE_MS))
    traded = build_candles(prints).select("symbol", "open_time", *_VALUES)
    known = stored.withColumn("source", F.lit("stored")).unionByName(
        traded.join(stored.select("symbol", "open_time"), ["symbol", "open_time"], "left_anti").withColumn("source", F.lit("trades")))
    minutes = _every_minute(stored).join(known, ["symbol", "open_time"], "left")

    ends = minutes.where("source is not null").groupBy("symbol", "block").agg(F.max_by("close", "open_time").alias("end"))
    spans = minutes.select("symbol", "block").distinct().join(ends, ["symbol", "block"], "left")
    earlier = Window.partitionBy("symbol").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = spans.select("symbol", "block", F.last("end", ignorenulls=True).over(earlier).alias("before"))
    so_far = Window.partitionBy("symbol", "block").orderBy("open_time")
    carried = F.coalesce(F.last("close", ignorenulls=True).over(so_far), F.col("before"))
    empty = F.col("source").isNull()
    return minutes.join(before, ["symbol", "block"]).withColumn("carried", carried).select(
        "symbol", "open_time", *(F.when(empty, F.col("carried")).otherwise(F.col(c)).alias(c) for c in PRICES),
        *(F.when(empty, F.lit(0)).otherwise(F.col(c)).cast(kind).alias(c) for c, kind in (("volume", "decimal(38,8)"), ("num_trade", "int"))),
        F.coalesce("source", F.lit("carried")).alias("source"))
