"""Ordered work on long per-symbol series without putting a symbol in one task.

A series is cut into blocks: positions come from per-block row numbers plus
the running count of earlier blocks, and look-back windows are taken inside
blocks that also carry a copy of the previous block's last rows. Both are
exact and keep each task's share bounded by the block size, not by the
length of the hottest symbol's series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# One day of one-minute candles per block.
DEFAULT_BLOCK_MS = 86_400_000
# Rows per block for look-back windows.
DEFAULT_BLOCK_ROWS = 1440


def with_positions(df: DataFrame, key: str = "symbol", order: str = "x", out: str = "pos",
                   block_ms: int = DEFAULT_BLOCK_MS) -> DataFrame:
    """Adds the 1-based rank of ``order`` within ``key`` (ties broken arbitrarily).

    The per-block counts form a small table (keys x blocks) whose running sum
    gives each block's offset.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block_ms)).cast("long"))
    counts = blocked.groupBy(key, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    in_block = Window.partitionBy(key, "_blk").orderBy(order)
    return (blocked.join(offsets, [key, "_blk"])
            .withColumn(out, (F.col("_off") + F.row_number().over(in_block)).cast("int"))
            .drop("_blk", "_off"))


def lookback_arrays(df: DataFrame, value: "F.Column", look_back: int, key: str = "symbol",
                    pos: str = "pos", out: str = "window",
                    block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Adds the ``look_back`` values at positions ``pos - look_back .. pos - 1``, oldest first.

    Rows without a full window (``pos <= look_back``) are dropped. Positions
    must be dense (1, 2, 3, ...) within ``key``.
    """
    if block_rows < look_back:
        raise ValueError("block_rows must be at least look_back")
    pb = F.floor((F.col(pos) - 1) / F.lit(block_rows)).cast("long")
    tail = F.pmod(F.col(pos) - 1, F.lit(block_rows)) >= F.lit(block_rows - look_back)
    rows = (df.withColumn("_own", pb)
            .withColumn("_val", value)
            .withColumn("_blk", F.explode(F.when(tail, F.array(pb, pb + 1)).otherwise(F.array(pb)))))
    w = Window.partitionBy(key, "_blk").orderBy(pos).rowsBetween(-look_back, -1)
    return (rows.withColumn(out, F.collect_list("_val").over(w))
            .where((F.col("_blk") == F.col("_own")) & (F.col(pos) > F.lit(look_back)))
            .drop("_own", "_val", "_blk"))


def latest_rows(df: DataFrame, k: int, key: str = "symbol", order: str = "x",
                levels: tuple[int, ...] = (DEFAULT_BLOCK_MS, 32 * DEFAULT_BLOCK_MS)) -> DataFrame:
    """The ``k`` rows with the largest ``order`` of every ``key``, by tree reduction.

    Each level keeps the top ``k`` rows inside coarser and coarser time
    blocks (a day, then about a month, then the whole key), so no window
    ever sees more than ``k`` times the number of finer blocks it covers,
    however long the key's series is.
    """
    out = df
    for width in levels:
        blk = F.floor(F.col(order) / F.lit(width))
        w = Window.partitionBy(key, blk).orderBy(F.col(order).desc())
        out = out.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return out.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")
