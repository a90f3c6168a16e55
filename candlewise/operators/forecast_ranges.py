"""How far multi-step forecasts missed at earlier points, and the price ranges that follow from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewise.operators.features import minmax_unscale
from candlewise.operators.forecast import LinearWindowModel, attach_models, predicted_steps
from candlewise.operators.ordering import lookback_arrays
from candlewise.params import LOOK_BACK, N_STEPS

#: Ranks of the misses that bound a range, in twentieths of their number.
LOW, HIGH = 1, 19
# Approximate quantiles this far to either side of a rank surely enclose it.
_MARGIN, _ACCURACY = 0.001, 10_000


def forecast_misses(scaled: DataFrame, models: DataFrame | LinearWindowModel, stats: DataFrame, n_steps: int = N_STEPS) -> DataFrame:
    """Actual price minus forecast for each step from every point of the series: ``symbol, step, miss, naive_miss``.

    The naive forecast repeats the last close. Steps beyond the end of the series give no row.
    """
    rows = scaled.select("symbol", "pos", "c", "c_scaled", "s_scaled")
    # Empty places after the end let the last points have windows, too.
    after = rows.groupBy("symbol").agg(F.max("pos").alias("n")).select(
        "symbol", F.explode(F.sequence(F.col("n") + 1, F.col("n") + n_steps + 1)).alias("pos"))
    row = F.struct(F.array("c_scaled", "s_scaled").alias("pair"), "c")
    windows = lookback_arrays(rows.unionByName(after, allowMissingColumns=True), row, LOOK_BACK + n_steps, out="rows").select("symbol", "rows")
    predicted = predicted_steps(F.slice(F.col("rows.pair"), 1, LOOK_BACK), n_steps)
    steps_at = F.zip_with(predicted, F.slice(F.col("rows.c"), LOOK_BACK + 1, n_steps), lambda p, c: F.struct(p.alias("p"), c.alias("c")))
    steps = attach_models(windows, models).join(stats, "symbol").select(
        "symbol", "c_min", "c_max", F.col("rows")[LOOK_BACK - 1]["c"].alias("last"),
        F.posexplode(steps_at).alias("i", "at"))
    return steps.where("at.c is not null").select(
        "symbol", (F.col("i") + 1).cast("int").alias("step"), (F.col("at.c") - minmax_unscale(F.col("at.p"))).alias("miss"),
        (F.col("at.c") - F.col("last")).alias("naive_miss"))


def miss_ranges(misses: DataFrame) -> DataFrame:
    """Misses at the lower and upper rank and mean squared misses: ``symbol, step, samples, mse, naive_mse, low, high``.

    Ranks are exact. Approximate quantiles enclose each rank narrowly, so only a small
    share of the misses has to be sorted; equal ones are counted together.
    """
    ranks = (LOW, HIGH)
    near = F.percentile_approx("miss", [min(max(r / 20 + d, 0.0), 1.0) for r in ranks for d in (-_MARGIN, _MARGIN)], _ACCURACY)
    sums = misses.groupBy("symbol", "step").agg(
        F.count("*").alias("samples"), F.avg(F.col("miss") ** 2).alias("mse"), F.avg(F.col("naive_miss") ** 2).alias("naive_mse"), near.alias("near"))
    sides = sums.select("symbol", "step", F.inline(F.array(*(
        F.struct(F.lit(r).alias("side"), F.ceil(F.col("samples") * r / 20).alias("rank"), F.col("near")[2 * i].alias("lo"), F.col("near")[2 * i + 1].alias("hi"))
        for i, r in enumerate(ranks)))))
    # All misses below a narrow stretch count as one value at its lower end.
    counted = (misses.join(sides, ["symbol", "step"]).where("miss <= hi")
               .groupBy("symbol", "step", "side", "rank", F.when(F.col("miss") >= F.col("lo"), F.col("miss")).alias("miss")).agg(F.count("*").alias("n")))
    up_to = F.sum("n").over(Window.partitionBy("symbol", "step", "side").orderBy(F.col("miss").asc_nulls_first()))
    found = counted.withColumn("up_to", up_to).where("up_to >= rank").groupBy("symbol", "step").agg(
        *(F.min(F.when(F.col("side") == r, F.col("miss"))).alias(name) for r, name in zip(ranks, ("low", "high"))))
    return sums.drop("near").join(found, ["symbol", "step"])


def forecast_ranges(forecast: DataFrame, misses: DataFrame) -> DataFrame:
    """Each price of ``forecast`` (symbol, step, x, y) with its range: nine in ten earlier misses lie inside.

    Also gives the number of misses and their mean squares beside the naive forecast's. Steps without
    any earlier miss have null for all but their number.
    """
    return forecast.join(miss_ranges(misses), ["symbol", "step"], "left").select(
        "symbol", "step", "x", "y", (F.col("y") + F.col("low")).alias("low"), (F.col("y") + F.col("high")).alias("high"),
        F.coalesce("samples", F.lit(0)).cast("bigint").alias("samples"), "mse", "naive_mse")
