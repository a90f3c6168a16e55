"""Model features: the per-symbol modelling series, min-max scaling,
look-back windows and forecast seeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewise.operators.ordering import lookback_arrays
from candlewise.params import LOOK_BACK


def _range(lo: Column, hi: Column) -> Column:
    """Scaler range; a constant column gets range 1 so it scales to 0."""
    return F.when(hi - lo == 0, F.lit(1.0)).otherwise(hi - lo)


def scaler_stats(series: DataFrame) -> DataFrame:
    """Per-symbol min and max of close and sentiment (taken after the zero fill)."""
    return (series.groupBy("symbol")
            .agg(F.min("c").alias("c_min"), F.max("c").alias("c_max"),
                 F.min("sentiment").alias("s_min"), F.max("sentiment").alias("s_max")))


def scale_series(series: DataFrame, stats: DataFrame) -> DataFrame:
    """Adds ``c_scaled`` and ``s_scaled`` in [0, 1] with each symbol's own statistics.

    The statistics table has one row per symbol; Spark and AQE broadcast it
    when its runtime size allows.
    """
    return (series.join(stats, "symbol")
            .withColumn("c_scaled", (F.col("c") - F.col("c_min")) / _range(F.col("c_min"), F.col("c_max")))
            .withColumn("s_scaled", (F.col("sentiment") - F.col("s_min"))
                        / _range(F.col("s_min"), F.col("s_max"))))


def minmax_unscale(v: Column, lo: str = "c_min", hi: str = "c_max") -> Column:
    """Scaled value back to units: ``v * range + min``, unclipped."""
    return v * _range(F.col(lo), F.col(hi)) + F.col(lo)


def training_windows(scaled: DataFrame, look_back: int = LOOK_BACK) -> DataFrame:
    """One sample per row after the first ``look_back`` of each symbol.

    ``features`` holds the previous ``look_back`` pairs ``[c_scaled,
    s_scaled]`` oldest first, without the current row; ``label`` is the
    current scaled close and ``actual`` the current close. Windows count
    rows, not minutes.
    """
    return training_windows_with_pos(scaled, look_back).drop("pos")


def training_windows_with_pos(scaled: DataFrame, look_back: int = LOOK_BACK) -> DataFrame:
    """:func:`training_windows` keeping each sample's position in its series."""
    pair = F.array(F.col("c_scaled"), F.col("s_scaled"))
    return (lookback_arrays(scaled, pair, look_back, out="features")
            .select("symbol", "x", "pos", "features", F.col("c_scaled").alias("label"),
                    F.col("c").alias("actual")))


def seed_window(scaled: DataFrame, look_back: int = LOOK_BACK) -> DataFrame:
    """The last ``look_back`` pairs of each symbol, final row included, and its time.

    Symbols with fewer rows give no row. Only the tail rows reach the
    grouping, so every group holds at most ``look_back`` rows.
    """
    last = scaled.groupBy("symbol").agg(F.max("pos").alias("_n"))
    tail = (scaled.join(last, "symbol")
            .where((F.col("_n") >= F.lit(look_back)) & (F.col("pos") > F.col("_n") - F.lit(look_back))))
    ordered = (tail.groupBy("symbol")
               .agg(F.sort_array(F.collect_list(F.struct("pos", "x", "c_scaled", "s_scaled"))).alias("_rows")))
    return ordered.select(
        "symbol",
        F.element_at("_rows", -1)["x"].alias("last_x"),
        F.transform("_rows", lambda r: F.array(r["c_scaled"], r["s_scaled"])).alias("seed"),
    )
