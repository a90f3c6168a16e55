"""Candle operators: range filters, typing, snapshot selection, building
candles from trades, and the chart's price statistics.

Every per-key selection here is an aggregation with ``max_by`` rather than a
window. Spark sorts each task's rows by key, as the chosen values are text, and
keeps one per key before the shuffle, so a hot symbol or minute never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from candlewise.functions.columns import (
    bucket_from_epoch_ms,
    STRICT_JSON,
    candle_direction,
    event_date,
    lookback_bounds,
    only_entry,
    plain_number_text,
    to_number,
)
from candlewise.params import HOURS, MINUTE_MS
from candlewise.schemas import CANDLE_COLUMNS, KLINE_RESPONSE

TYPED_COLUMNS = ["symbol", "x", "o", "h", "l", "c", "volume", "bucket"]


def _event_date_range(df: DataFrame, lo_ms: int, hi_ms: int) -> Column | None:
    """Partition predicate for stores partitioned by ``event_date``."""
    if "event_date" not in df.columns:
        return None
    return F.col("event_date").between(event_date(F.lit(lo_ms)), event_date(F.lit(hi_ms)))


def in_range_candles(candles: DataFrame, as_of_ms: int, hours: float = HOURS) -> DataFrame:
    """Stored candles with ``as_of - hours < open_time < as_of`` (both strict)."""
    lo, hi = lookback_bounds(as_of_ms, hours)
    cond = (F.col("open_time") > F.lit(lo)) & (F.col("open_time") < F.lit(hi))
    part = _event_date_range(candles, lo, hi)
    if part is not None:
        cond = part & cond
    return candles.where(cond)


def type_candles(candles: DataFrame, strict: bool = True) -> DataFrame:
    """Numeric prices, ``x`` and the minute bucket, as the dashboard loads candles.

    Text that is not a number fails the job when ``strict``; null stays null.
    """
    return candles.select(
        "symbol",
        F.col("open_time").alias("x"),
        to_number("open", strict).alias("o"),
        to_number("high", strict).alias("h"),
        to_number("low", strict).alias("l"),
        to_number("close", strict).alias("c"),
        "volume",
        bucket_from_epoch_ms("open_time").alias("bucket"),
    )


def recent_candles(candles: DataFrame, as_of_ms: int, hours: float = HOURS) -> DataFrame:
    """Typed candles of the look-back range; repeated rows and snapshots stay."""
    return type_candles(in_range_candles(candles, as_of_ms, hours))


def _most_trades_key(extra: list[Column] | None = None) -> Column:
    """Ordering key of snapshots: more trades wins, a null count lowest.

    Equal counts go to ``extra`` first, then to the larger volume, the larger
    close and the row's other fields, so the choice among tied rows is deterministic and
    a rerun picks the same row.
    """
    fields = [F.col("num_trade").isNotNull().alias("has_trades"),
              F.coalesce(F.col("num_trade"), F.lit(0)).alias("trades")]
    for i, e in enumerate(extra or []):
        fields.append(e.alias(f"tie{i}"))
    for c in ("volume", "close"):
        fields.append(F.col(c).try_cast("double").alias(f"{c}_value"))
    for c in ("open", "high", "low", "close", "volume", "close_time"):
        fields.append(F.col(c).alias(f"row_{c}"))
    return F.struct(*fields)


def dedup_snapshots(candles: DataFrame, keys: tuple[str, ...] = ("symbol", "open_time"),
                    tie_break: list[Column] | None = None,
                    columns: list[str] | None = None) -> DataFrame:
    """One candle per key, the snapshot with the most trades.

    Rows with a null key are dropped. ``tie_break`` orders rows with equal
    trade counts (larger wins). Runs as a partial plus final hash aggregation.
    """
    columns = columns or [c for c in candles.columns if c not in ("event_date",)]
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    payload = F.struct(*[F.col(c) for c in columns if c not in keys])
    best = (candles.where(cond)
            .groupBy(*keys)
            .agg(F.max_by(payload, _most_trades_key(tie_break)).alias("best")))
    return best.select(*keys, "best.*").select(*columns)


def latest_candle(candles: DataFrame) -> DataFrame:
    """Newest stored candle of every symbol, preferring the snapshot with more trades."""
    payload = F.struct(*[F.col(c) for c in CANDLE_COLUMNS if c != "symbol"])
    key = F.struct(F.col("open_time"), _most_trades_key())
    return (candles.where(F.col("symbol").isNotNull() & F.col("open_time").isNotNull())
            .groupBy("symbol")
            .agg(F.max_by(payload, key).alias("best"))
            .select("symbol", "best.*"))


def build_candles(trades: DataFrame, width_ms: int = MINUTE_MS) -> DataFrame:
    """One-minute OHLC, volume and trade count per symbol from trade prints.

    Repeated prints of one ``(symbol, trade_id)`` count once. Prices and
    quantities are exact decimals. The first aggregation removes copies
    (combining them map-side), the second builds the candle; open and close
    come from ``min_by``/``max_by`` on ``(trade_time, trade_id)``.
    """
    t = trades.select(
        "symbol", "trade_id", "trade_time",
        F.col("price").cast("decimal(24,8)").alias("price"),
        F.col("qty").cast("decimal(24,8)").alias("qty"),
        (F.col("trade_time") - F.pmod(F.col("trade_time"), F.lit(width_ms).cast("long"))).alias("open_time"),
    )
    once = (t.groupBy("symbol", "open_time", "trade_id")
            .agg(F.first("trade_time").alias("trade_time"), F.first("price").alias("price"),
                 F.first("qty").alias("qty")))
    order = F.struct("trade_time", "trade_id")
    return (once.groupBy("symbol", "open_time")
            .agg(F.min_by("price", order).alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", order).alias("close"),
                 F.sum("qty").cast("decimal(38,8)").alias("volume"),
                 F.count(F.lit(1)).cast("int").alias("num_trade"))
            .select("symbol", "open_time", "open", "high", "low", "close", "volume",
                    (F.col("open_time") + F.lit(width_ms - 1)).alias("close_time"), "num_trade"))


def zero_filled_prices(typed: DataFrame) -> DataFrame:
    """Null o, h, l, c as 0.0, the way the chart receives them."""
    return typed.fillna(0.0, subset=["o", "h", "l", "c"])


def price_envelope(typed: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Lowest low and highest high per symbol over ``lo <= x < hi``; a missing bound is open."""
    df = zero_filled_prices(typed)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("x") >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col("x") < F.lit(hi))
    return (df.where(cond).groupBy("symbol")
            .agg(F.min("l").alias("low"), F.max("h").alias("high")))


def annotate_candles(typed: DataFrame) -> DataFrame:
    """Direction, range and body midpoints, and the O/H/L/C label of each candle."""
    df = zero_filled_prices(typed)
    label = F.concat(F.lit("O: "), plain_number_text("o"), F.lit("  H: "), plain_number_text("h"),
                     F.lit("  L: "), plain_number_text("l"), F.lit("  C: "), plain_number_text("c"))
    return df.select(
        "symbol", "x", "o", "h", "l", "c",
        candle_direction("o", "c").alias("direction"),
        ((F.col("h") + F.col("l")) / 2).alias("range_mid"),
        ((F.col("o") + F.col("c")) / 2).alias("body_mid"),
        label.alias("label"),
    )


def series_extent(typed: DataFrame) -> DataFrame:
    """First and last time and row count of each symbol's series."""
    return (typed.groupBy("symbol")
            .agg(F.min("x").alias("first_x"), F.max("x").alias("last_x"),
                 F.count(F.lit(1)).alias("candles")))


def project_kline(polls: DataFrame, response: str = "response") -> DataFrame:
    """First candle of each raw exchange response, by position.

    Positions 0 to 6 and 8 are open time, open, high, low, close, volume,
    close time and trade count; the rest are ignored. An empty array, an
    error object, broken text or a missing position gives null fields.
    String fields keep the sent text exactly.
    """
    whole = F.concat(F.lit("["), F.col(response), F.lit("]"))
    first = F.get(only_entry(F.from_json(whole, ArrayType(KLINE_RESPONSE), STRICT_JSON)), 0)

    def at(i: int) -> Column:
        return F.get(first, i)

    return polls.select(
        *[c for c in polls.columns if c != response],
        at(0).try_cast("long").alias("open_time"),
        at(1).alias("open"),
        at(2).alias("high"),
        at(3).alias("low"),
        at(4).alias("close"),
        at(5).alias("volume"),
        at(6).try_cast("long").alias("close_time"),
        at(8).try_cast("int").alias("num_trade"),
    )
