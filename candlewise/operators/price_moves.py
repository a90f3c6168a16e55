"""Forum threads that were discussed most while prices moved most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewise.functions.columns import bucket_from_epoch_s
from candlewise.operators.rollup import candle_parts, merge_candles
from candlewise.operators.sentiment import with_polarity

HOUR_MS = 3_600_000
MOVES, THREADS = 10, 5


def _first(df: DataFrame, count: int, keys: list[str], *order: Column) -> DataFrame:
    """The first ``count`` rows of each group; tasks cut their own rows to that number before the shuffle."""
    return df.withColumn("_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("_place") <= count).drop("_place")


def largest_moves(candles: DataFrame, count: int = MOVES, width_ms: int = HOUR_MS) -> DataFrame:
    """Intervals in which each symbol's price changed most: ``symbol, hour, move``; of equal ones the earlier.

    ``candles`` has one row per symbol and minute. The move is a share of the opening price.
    """
    hours = merge_candles(candle_parts(candles), width_ms).where("first.price > 0 and last.price is not null")
    move = F.col("last.price").cast("double") / F.col("first.price").cast("double") - 1
    return _first(hours.select("symbol", F.col("bucket").alias("hour"), move.alias("move")), count, ["symbol"], F.abs("move").desc(), F.col("hour"))


def explain_moves(moves: DataFrame, comments: DataFrame, lexicon: DataFrame, threads: int = THREADS, width_ms: int = HOUR_MS) -> DataFrame:
    """The threads with the most comments in the hour of each move, with their number and mean polarity.

    Copies of a comment count once; comments without id or thread don't count. Of threads
    with equally many comments, the smaller id comes first. Hours without comments give no row.
    """
    written = comments.where("id is not null and submission_id is not null").select(
        bucket_from_epoch_s("created_utc", width_ms).alias("hour"), "id", "submission_id", "submission_title", "body")
    during = written.join(moves.select("hour").distinct(), "hour", "left_semi").dropDuplicates(["id"])
    discussed = with_polarity(during, lexicon).groupBy("hour", "submission_id").agg(
        F.max("submission_title").alias("title"), F.count("*").alias("comments"), F.avg("polarity").alias("sentiment"))
    top = _first(discussed, threads, ["hour"], F.col("comments").desc(), F.col("submission_id"))
    return moves.join(top, "hour").select("symbol", "hour", "move", "submission_id", "title", "comments", "sentiment")
