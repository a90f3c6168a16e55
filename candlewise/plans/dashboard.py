"""The whole dashboard analysis for every symbol at once.

The joined series and the fitted prices are built once and written to the
run's folder; the chart series, the forecast and the error metrics are read
from these tables, so each is a short plan and a lost executor recomputes only
from what is written. Each symbol's model and
scaler are saved beside the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewise.operators import features as FE
from candlewise.operators import forecast as FC
from candlewise.operators.candles import in_range_candles
from candlewise.operators.comments import mention_comments
from candlewise.params import HOURS
from candlewise.plans.series import chart_series, model_series

DASHBOARD_SCHEMA = ("symbol string, series string, x bigint, y double, o double, h double, l double, "
                    "c double, volume string, mse double, mape double")

_NULL = {"y": "double", "o": "double", "h": "double", "l": "double", "c": "double", "volume": "string",
         "mse": "double", "mape": "double"}


def _shape(df: DataFrame, series: str) -> DataFrame:
    """Pads a partial series to the dashboard's columns."""
    cols = [F.col("symbol"), F.lit(series).alias("series"), F.col("x").cast("long").alias("x")]
    for name, kind in _NULL.items():
        cols.append(F.col(name).cast(kind).alias(name) if name in df.columns
                    else F.lit(None).cast(kind).alias(name))
    return df.select(*cols)


def dashboard(spark: SparkSession, candles: DataFrame, comments: DataFrame, lexicon: DataFrame,
              as_of_ms: int, run_dir: str, hours: float = HOURS) -> DataFrame:
    """Candle, sentiment, fitted and forecast series plus one metrics row per symbol.

    Symbols with 12 rows or fewer get only candles and sentiment. When no
    candle or no mentioning comment is in range the result is empty (see
    ``input_status`` for which).
    """
    if in_range_candles(candles, as_of_ms, hours).isEmpty() or \
            mention_comments(comments, as_of_ms, hours).isEmpty():
        return spark.createDataFrame([], DASHBOARD_SCHEMA)
    series_path = f"{run_dir}/series"
    model_series(candles, comments, lexicon, as_of_ms, hours).write.parquet(series_path)
    series = spark.read.parquet(series_path)

    stats = FE.scaler_stats(series)
    scaled = FE.scale_series(series, stats)
    windows = FE.training_windows(scaled)
    models_path = f"{run_dir}/models"
    FC.fit_forecaster(windows).join(stats, "symbol").write.parquet(models_path)
    models = spark.read.parquet(models_path)
    saved_stats = models.select("symbol", "c_min", "c_max", "s_min", "s_max")

    fitted_path = f"{run_dir}/fitted"
    FC.predict_prices(windows, models, saved_stats).write.parquet(fitted_path)
    fitted = spark.read.parquet(fitted_path)
    metrics = FC.forecast_errors(fitted)
    forecast = FC.recursive_forecast(FE.seed_window(scaled), models, saved_stats)

    chart = chart_series(series)
    parts = [chart.select(*chart.columns, F.lit(None).cast("double").alias("mse"),
                          F.lit(None).cast("double").alias("mape")),
             _shape(fitted.withColumnRenamed("fitted", "y"), "fitted"),
             _shape(forecast, "forecast"),
             _shape(metrics.withColumn("x", F.lit(None).cast("long")), "metrics")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

