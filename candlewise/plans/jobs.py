"""Batch jobs over a data folder of stored tables.

Each job takes a Spark session and the folder that holds the tables
(``candle_store``, ``comment_store``, ``lexicon``, ``trades``,
``kline_polls``, ``comment_feed``, ``topic_messages``) and returns its result
as a DataFrame. Jobs that persist something (models, stores, exports) write
under a new folder in the cluster's shared checkpoint folder and return what
they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewise.operators import candles as C
from candlewise.operators import comments as M
from candlewise.operators import features as FE
from candlewise.operators import forecast as FC
from candlewise.operators.forecast_ranges import forecast_misses, forecast_ranges
from candlewise.operators.gaps import repair_gaps
from candlewise.operators.lead_lag import lead_lag
from candlewise.operators.lexicon_words import suggest_words
from candlewise.operators.price_moves import explain_moves, largest_moves
from candlewise.operators.quarantine import faulty_messages
from candlewise.operators.rollup import rollups
from candlewise.operators.sentiment import score_comments, with_polarity
from candlewise.operators.sentiment_gain import sentiment_gain
from candlewise.operators.trading import FEE, backtest_trades, trading_signals
from candlewise.params import DEFAULT_AS_OF_MS, HOURS, MINUTE_MS
from candlewise.plans import series as S
from candlewise.plans import stores as ST
from candlewise.plans.dashboard import dashboard
from candlewise.schemas import CANDLE, COMMENT
from candlewise.sources.exports import export_records, read_records
from candlewise.sources.tables import read_table
from candlewise.sources.workspace import materialize, work_dir


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "candle_store"), read_table(spark, data_dir, "comment_store"),
            read_table(spark, data_dir, "lexicon"))


# ---- candles ---------------------------------------------------------------

def recent_candles_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                       hours: float = HOURS) -> DataFrame:
    """Typed candles of the look-back range."""
    return C.recent_candles(read_table(spark, data_dir, "candle_store"), as_of_ms, hours)


def dedup_candle_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored snapshot with the most trades for every symbol and minute."""
    return C.dedup_snapshots(read_table(spark, data_dir, "candle_store"))


def latest_candle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored candle of every symbol."""
    return C.latest_candle(read_table(spark, data_dir, "candle_store"))


def build_candles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute candles from raw trade prints."""
    return C.build_candles(read_table(spark, data_dir, "trades"))


def price_envelope_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                       hours: float = HOURS, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Price-axis range of each symbol's recent candles."""
    return C.price_envelope(recent_candles_job(spark, data_dir, as_of_ms, hours), lo, hi)


def annotate_candles_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                         hours: float = HOURS) -> DataFrame:
    """Direction, midpoints and label of each recent candle."""
    return C.annotate_candles(recent_candles_job(spark, data_dir, as_of_ms, hours))


def series_extent_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                      hours: float = HOURS) -> DataFrame:
    """First and last time and row count of each symbol's recent candles."""
    return C.series_extent(recent_candles_job(spark, data_dir, as_of_ms, hours))


# ---- comments and sentiment --------------------------------------------------

def mention_comments_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                         hours: float = HOURS) -> DataFrame:
    """Recent comments whose body and title both mention bitcoin."""
    return M.mention_comments(read_table(spark, data_dir, "comment_store"), as_of_ms, hours, mode="all")


def mention_comments_any_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                             hours: float = HOURS) -> DataFrame:
    """Recent comments whose body or title mentions bitcoin."""
    return M.mention_comments(read_table(spark, data_dir, "comment_store"), as_of_ms, hours, mode="any")


def score_comments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon polarity of every distinct stored comment."""
    return score_comments(read_table(spark, data_dir, "comment_store"), read_table(spark, data_dir, "lexicon"))


def minute_sentiment_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                         hours: float = HOURS) -> DataFrame:
    """Mean polarity and mention count per minute of the look-back range."""
    _, comments, lexicon = _inputs(spark, data_dir)
    return S.mention_sentiment(comments, lexicon, as_of_ms, hours)


def community_minute_sentiment_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                                   hours: float = HOURS) -> DataFrame:
    """Mean polarity and mention count per community and minute of the look-back range."""
    _, comments, lexicon = _inputs(spark, data_dir)
    return S.community_minute_sentiment(comments, lexicon, as_of_ms, hours)


def minute_price_sentiment_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                               hours: float = HOURS) -> DataFrame:
    """Price, sentiment and mention count of each recent candle (body and title mention)."""
    return S.minute_price_sentiment(*_inputs(spark, data_dir), as_of_ms, hours, mode="all")


def minute_price_sentiment_any_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                                   hours: float = HOURS) -> DataFrame:
    """Price and sentiment of each recent candle, counting body-or-title mentions."""
    return S.minute_price_sentiment(*_inputs(spark, data_dir), as_of_ms, hours, mode="any")


def symbol_minute_sentiment_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                                hours: float = HOURS) -> DataFrame:
    """Each symbol's candles joined to sentiment from its own keywords."""
    return S.symbol_minute_sentiment(*_inputs(spark, data_dir), as_of_ms, hours)


def input_status_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                     hours: float = HOURS) -> DataFrame:
    """Row counts of the filtered inputs and which one is empty first."""
    candles, comments, _ = _inputs(spark, data_dir)
    return S.input_status(candles, comments, as_of_ms, hours)


def compact_comment_store_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Writes the comment store with one row per id to ``target`` and returns it."""
    target = target or work_dir(spark, "comment_store")
    ST.compact_comment_store(spark, read_table(spark, data_dir, "comment_store"), target)
    return ST.read_store(spark, target, COMMENT).drop("event_date")


# ---- modelling ---------------------------------------------------------------

def model_series_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                     hours: float = HOURS) -> DataFrame:
    """One snapshot per symbol and minute with sentiment and position."""
    return S.model_series(*_inputs(spark, data_dir), as_of_ms, hours)


def scaler_stats_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                     hours: float = HOURS) -> DataFrame:
    """Per-symbol min and max of close and sentiment."""
    return FE.scaler_stats(model_series_job(spark, data_dir, as_of_ms, hours))


def _scaled(spark, data_dir, as_of_ms, hours):
    series = materialize(model_series_job(spark, data_dir, as_of_ms, hours), "model_series")
    stats = FE.scaler_stats(series)
    return FE.scale_series(series, stats), stats


def scaled_features_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                        hours: float = HOURS) -> DataFrame:
    """Close and sentiment scaled to [0, 1] per symbol."""
    scaled, _ = _scaled(spark, data_dir, as_of_ms, hours)
    return scaled.select("symbol", "x", "pos", "c_scaled", "s_scaled")


def training_windows_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                         hours: float = HOURS) -> DataFrame:
    """Look-back samples of every symbol."""
    scaled, _ = _scaled(spark, data_dir, as_of_ms, hours)
    return FE.training_windows(scaled)


def seed_window_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                    hours: float = HOURS) -> DataFrame:
    """The last 12 scaled pairs of each symbol."""
    scaled, _ = _scaled(spark, data_dir, as_of_ms, hours)
    return FE.seed_window(scaled)


def evaluate_saved_model_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                             hours: float = HOURS, model: FC.LinearWindowModel | None = None) -> DataFrame:
    """Errors of a given linear model's fitted prices per symbol."""
    scaled, stats = _scaled(spark, data_dir, as_of_ms, hours)
    fitted = FC.predict_prices(FE.training_windows(scaled), model or FC.LinearWindowModel(), stats)
    return FC.forecast_errors(fitted)


def forecast_with_saved_model_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                                  hours: float = HOURS, model: FC.LinearWindowModel | None = None,
                                  future_sentiment: str = "scaled_zero") -> DataFrame:
    """Ten-step forecast per symbol with a given linear model."""
    scaled, stats = _scaled(spark, data_dir, as_of_ms, hours)
    seeds = _forecastable(scaled, FE.seed_window(scaled))
    return FC.recursive_forecast(seeds, model or FC.LinearWindowModel(), stats,
                                 future_sentiment=future_sentiment)


def _forecastable(scaled: DataFrame, seeds: DataFrame) -> DataFrame:
    """Seeds of symbols with more rows than the look-back (those that have a model)."""
    counts = scaled.groupBy("symbol").agg(F.max("pos").alias("_n"))
    return seeds.join(counts, "symbol").where(F.col("_n") > FE.LOOK_BACK).drop("_n")


def fit_forecaster_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                       hours: float = HOURS, model_dir: str | None = None) -> DataFrame:
    """Fits and saves one model per symbol; returns samples and training error."""
    _, _, windows, models = _fitted(spark, data_dir, as_of_ms, hours, model_dir)
    return FC.training_error(windows, models).select("symbol", "samples", "train_mse")


def _fitted(spark, data_dir, as_of_ms, hours, model_dir=None):
    """Scaled series, scaler, windows, and per-symbol models fitted and saved to ``model_dir``."""
    scaled, stats = _scaled(spark, data_dir, as_of_ms, hours)
    windows = FE.training_windows(scaled)
    model_dir = model_dir or work_dir(spark, "models")
    FC.save_models(FC.fit_forecaster(windows), model_dir)
    models = FC.load_models(spark, model_dir)
    return scaled, stats, windows, models


def predict_prices_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                       hours: float = HOURS) -> DataFrame:
    """Fitted one-step prices of every window, next to the actual close."""
    _, stats, windows, models = _fitted(spark, data_dir, as_of_ms, hours)
    return FC.predict_prices(windows, models, stats)


def forecast_errors_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                        hours: float = HOURS) -> DataFrame:
    """In-sample MSE and MAPE of each symbol's fitted prices."""
    return FC.forecast_errors(predict_prices_job(spark, data_dir, as_of_ms, hours))


def recursive_forecast_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                           hours: float = HOURS) -> DataFrame:
    """Ten-step forecasts with each symbol's fitted model."""
    scaled, stats, _, models = _fitted(spark, data_dir, as_of_ms, hours)
    return FC.recursive_forecast(FE.seed_window(scaled), models, stats)


# ---- outputs -------------------------------------------------------------------

def dashboard_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                  hours: float = HOURS, run_dir: str | None = None) -> DataFrame:
    """The whole dashboard analysis; models, scalers and the series are saved in ``run_dir``."""
    run_dir = run_dir or work_dir(spark, "dashboard")
    return dashboard(spark, *_inputs(spark, data_dir), as_of_ms, run_dir, hours)


def export_series_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                      hours: float = HOURS, target: str | None = None) -> DataFrame:
    """Writes candlestick and sentiment chart records as JSON, a folder per symbol and series."""
    target = target or work_dir(spark, "export")
    export_records(S.chart_series(model_series_job(spark, data_dir, as_of_ms, hours)), target)
    return read_records(spark, target)


def price_sentiment_history_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Writes the joined series over all stored minutes, partitioned by date, and returns it."""
    target = target or work_dir(spark, "history")
    history = S.price_sentiment_history(*_inputs(spark, data_dir))
    history.repartitionByRange("event_date", "symbol").write.partitionBy("event_date").parquet(target)
    return spark.read.parquet(target).select(*S.SERIES_COLUMNS)


# ---- collection and stores --------------------------------------------------------

def collect_candles_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publishes one candle message per landed poll to a file sink and returns the messages."""
    target = target or work_dir(spark, "candle_topic")
    ST.write_topic(ST.collect_candles(read_table(spark, data_dir, "kline_polls")), target)
    return spark.read.parquet(target)


def collect_comments_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Publishes the kept, flattened comments of the raw feed to a file sink and returns them."""
    target = target or work_dir(spark, "comment_topic")
    ST.write_topic(ST.collect_comments(read_table(spark, data_dir, "comment_feed")), target)
    return spark.read.parquet(target)


def backfill_comment_store_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Loads the raw feed into a new comment store and returns its rows."""
    target = target or work_dir(spark, "comment_store")
    ST.backfill_comment_store(read_table(spark, data_dir, "comment_feed"), target)
    return ST.read_store(spark, target, COMMENT).drop("event_date")


def backfill_candle_store_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Builds a candle store from landed polls and returns its rows."""
    target = target or work_dir(spark, "candle_store")
    ST.backfill_candle_store(read_table(spark, data_dir, "kline_polls"), target)
    return ST.read_store(spark, target, CANDLE).drop("event_date")


def holdout_forecast_errors_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                                hours: float = HOURS, train_fraction: float = 0.8) -> DataFrame:
    """Out-of-sample errors of each symbol's model against the naive last-close forecast."""
    scaled, stats = _scaled(spark, data_dir, as_of_ms, hours)
    return FC.holdout_errors(FE.training_windows_with_pos(scaled), stats, train_fraction)


def forecast_backtest_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS,
                          hours: float = HOURS) -> DataFrame:
    """Rolling-origin backtest: errors per symbol and cut against the naive last-close forecast."""
    scaled, stats = _scaled(spark, data_dir, as_of_ms, hours)
    return FC.backtest_errors(FE.training_windows_with_pos(scaled), stats)


# ---- repair and analysis ---------------------------------------------------------

def repair_candle_gaps_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS, hours: float = HOURS,
                           target: str | None = None) -> DataFrame:
    """Writes a store of recent candles without missing minutes, which the modelling jobs can read, and returns it."""
    target = target or work_dir(spark, "repaired_candles")
    repaired = repair_gaps(read_table(spark, data_dir, "candle_store"), read_table(spark, data_dir, "trades"), as_of_ms, hours)
    closed = repaired.withColumn("close_time", F.col("open_time") + (MINUTE_MS - 1))
    ST.write_store(closed, target, ST.candle_event_date(), mode="errorifexists", within=ST.CANDLE_ORDER)
    return spark.read.parquet(target).select(repaired.columns)


def quarantine_messages_job(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Writes the topic messages that ingest can't store completely to a table of their own and returns it."""
    target = target or work_dir(spark, "quarantine")
    faulty = faulty_messages(read_table(spark, data_dir, "topic_messages"))
    faulty.write.partitionBy("topic").parquet(target)
    return spark.read.parquet(target).select(faulty.columns)


def sentiment_lead_lag_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS, hours: float = HOURS) -> DataFrame:
    """Correlation of each symbol's sentiment with its returns up to an hour before and after."""
    return lead_lag(materialize(model_series_job(spark, data_dir, as_of_ms, hours), "model_series"))


def sentiment_forecast_gain_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS, hours: float = HOURS) -> DataFrame:
    """Whether past sentiment helps to predict each symbol's next price."""
    return sentiment_gain(materialize(training_windows_job(spark, data_dir, as_of_ms, hours), "training_windows"))


def rollup_price_sentiment_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Writes candles with sentiment per 5 minutes, hour and day, one table each, and returns them together."""
    run_dir = run_dir or work_dir(spark, "rollup")
    candles, comments, lexicon = _inputs(spark, data_dir)
    mentioned = M.filter_keywords(comments.where("created_utc is not null")).select("created_utc", "submission_title", "body")
    out = None
    for width, table in rollups(C.dedup_snapshots(candles), with_polarity(mentioned, lexicon), materialize).items():
        table.write.parquet(f"{run_dir}/width_{width}")
        written = spark.read.parquet(f"{run_dir}/width_{width}")
        out = written if out is None else out.unionByName(written)
    return out


def suggest_lexicon_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the lexicon lacks, with the mean polarity of the comments that use them."""
    return suggest_words(read_table(spark, data_dir, "comment_store"), read_table(spark, data_dir, "lexicon"))


def export_dashboard_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS, hours: float = HOURS,
                         model: FC.LinearWindowModel | DataFrame | None = None, target: str | None = None) -> DataFrame:
    """Writes all four chart series of every symbol as JSON records and returns what was written.

    ``model`` is one linear model for all symbols or a table of each symbol's own. Without any
    candle or any mentioning comment in range there are no records.
    """
    target = target or work_dir(spark, "dashboard_export")
    candles, comments, lexicon = _inputs(spark, data_dir)
    series = materialize(S.model_series(candles, comments, lexicon, as_of_ms, hours), "model_series")
    if M.mention_comments(comments, as_of_ms, hours).isEmpty():
        series = series.limit(0)
    stats = FE.scaler_stats(series)
    scaled, model = FE.scale_series(series, stats), model or FC.LinearWindowModel()
    fitted = FC.predict_prices(FE.training_windows(scaled), model, stats).select(
        "symbol", F.lit("fitted").alias("series"), "x", F.col("fitted").alias("y"))
    forecast = FC.recursive_forecast(_forecastable(scaled, FE.seed_window(scaled)), model, stats).select(
        "symbol", F.lit("forecast").alias("series"), "x", "y")
    export_records(S.chart_series(series).unionByName(fitted.unionByName(forecast), allowMissingColumns=True), target)
    return read_records(spark, target)


def backtest_trades_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS, hours: float = HOURS,
                        model: FC.LinearWindowModel | DataFrame | None = None, fee: float = FEE) -> DataFrame:
    """What trading on each symbol's one-step forecasts would have earned, beside holding the coin."""
    scaled, _ = _scaled(spark, data_dir, as_of_ms, hours)
    return backtest_trades(trading_signals(scaled, model or FC.LinearWindowModel()), fee)


def forecast_ranges_job(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS, hours: float = HOURS,
                        model: FC.LinearWindowModel | DataFrame | None = None) -> DataFrame:
    """Ten-step forecast per symbol with the range that earlier misses suggest."""
    scaled, stats = _scaled(spark, data_dir, as_of_ms, hours)
    model = model or FC.LinearWindowModel()
    forecast = FC.recursive_forecast(_forecastable(scaled, FE.seed_window(scaled)), model, stats)
    return forecast_ranges(forecast, materialize(forecast_misses(scaled, model, stats), "forecast-misses"))


def explain_price_moves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most discussed threads in the hours of each symbol's largest price moves."""
    candles, comments, lexicon = _inputs(spark, data_dir)
    return explain_moves(materialize(largest_moves(C.dedup_snapshots(candles)), "price-moves"), comments, lexicon)
