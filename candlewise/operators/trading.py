"""Whether trading on one-step forecasts would have earned more than holding the coin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewise.operators.forecast import LinearWindowModel, attach_models, linear_prediction
from candlewise.operators.ordering import DEFAULT_BLOCK_ROWS, lookback_arrays
from candlewise.params import LOOK_BACK

#: Share of the value that each change between cash and coin costs.
FEE = 0.001
#: A forecast must rise by more than this, in scaled units.
MIN_RISE = 1e-12


def trading_signals(scaled: DataFrame, models: DataFrame | LinearWindowModel) -> DataFrame:
    """Whether to hold the coin in each window and how its price changes there: ``symbol, pos, hold, ratio``.

    The coin is held when the next scaled close is forecast above the last one. The ratio
    is 1 where either price is 0 or less.
    """
    row = F.struct(F.array("c_scaled", "s_scaled").alias("pair"), "c")
    windows = attach_models(lookback_arrays(scaled.select("symbol", "pos", "c", "c_scaled", "s_scaled"), row, LOOK_BACK, out="rows"), models)
    last = F.element_at("rows", -1)
    rises = linear_prediction(F.flatten(F.col("rows.pair"))) > last["pair"][0] + MIN_RISE
    return windows.select("symbol", "pos", rises.alias("hold"),
                          F.when((F.col("c") > 0) & (last["c"] > 0), F.col("c") / last["c"]).otherwise(1.0).alias("ratio"))


def _follow(parts: Column, fee: float) -> Column:
    """One summary of consecutive ``parts``, each a summary of a stretch of windows.

    A summary has the value at the end of the stretch, the highest and lowest on the way (for 1 put in),
    the largest fall from an earlier high, and whether the coin is held in the first and last window.
    The change into the first window isn't counted in it, as it depends on what came before.
    """
    def add(done: Column, part: Column) -> Column:
        changed = done["last"] != part["first"]
        entry = done["value"] * F.when(changed, 1 - fee).otherwise(1.0)
        return F.struct(
            (done["samples"] + part["samples"]).alias("samples"), (done["trades"] + part["trades"] + changed.cast("bigint")).alias("trades"),
            (entry * part["value"]).alias("value"), (done["hold_value"] * part["hold_value"]).alias("hold_value"),
            F.greatest(done["high"], entry * part["high"]).alias("high"), F.least(done["low"], entry * part["low"]).alias("low"),
            F.greatest(done["fall"], part["fall"], 1 - entry * part["low"] / done["high"]).alias("fall"),
            done["first"].alias("first"), part["last"].alias("last"))

    return F.aggregate(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), parts[0], add)


def backtest_trades(signals: DataFrame, fee: float = FEE, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Result of trading on ``signals`` per symbol: ``symbol, samples, trades, final_value, hold_value, max_drawdown``.

    Trading starts with 1 in cash. Blocks of windows are summed up by themselves and then
    joined in order, so no task holds a symbol's whole series.
    """
    value = F.when(F.col("hold"), F.col("ratio")).otherwise(1.0)
    window = F.struct(
        F.lit(1).cast("bigint").alias("samples"), F.lit(0).cast("bigint").alias("trades"), value.alias("value"), F.col("ratio").alias("hold_value"),
        value.alias("high"), value.alias("low"), F.lit(0.0).alias("fall"), F.col("hold").alias("first"), F.col("hold").alias("last"))
    in_order = lambda at: F.transform(F.array_sort(F.collect_list(F.struct(F.col(at).alias("at"), F.col("part")))), lambda r: r["part"])
    blocks = (signals.select("symbol", "pos", F.floor(F.col("pos") / block_rows).alias("block"), window.alias("part"))
              .groupBy("symbol", "block").agg(in_order("pos").alias("parts"))
              .select("symbol", "block", _follow(F.col("parts"), fee).alias("part")))
    start = F.struct(*(F.lit(v).cast(t).alias(n) for n, v, t in (
        ("samples", 0, "bigint"), ("trades", 0, "bigint"), ("value", 1, "double"), ("hold_value", 1, "double"), ("high", 1, "double"),
        ("low", 1, "double"), ("fall", 0, "double"), ("first", False, "boolean"), ("last", False, "boolean"))))
    whole = blocks.groupBy("symbol").agg(in_order("block").alias("parts")).select(
        "symbol", _follow(F.concat(F.array(start), F.col("parts")), fee).alias("all"))
    return whole.select("symbol", "all.samples", "all.trades", F.col("all.value").alias("final_value"), "all.hold_value",
                        F.col("all.fall").alias("max_drawdown"))
