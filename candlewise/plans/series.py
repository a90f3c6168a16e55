"""The joined price and sentiment series and everything built on it.

``minute_price_sentiment`` is the heart of the dashboard: candles of the
look-back range, each with the mean polarity and number of the comments that
mention the keywords in its minute. Comments shrink to one row per minute
before the join, and the range bounds that side to one row per minute, so it
is broadcast and the candle side is never shuffled for the join.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewise.functions.columns import event_date, keyword_pattern
from candlewise.operators.candles import dedup_snapshots, in_range_candles, recent_candles, type_candles
from candlewise.operators.comments import filter_keywords, mention_comments, recent_comments
from candlewise.operators.ordering import with_positions
from candlewise.operators.sentiment import join_sentiment, minute_sentiment, with_polarity
from candlewise.params import BTC_KEYWORDS, DEFAULT_SYMBOL_KEYWORDS, HOURS
from candlewise.schemas import CANDLE_COLUMNS
from candlewise.sources.workspace import materialize

SERIES_COLUMNS = ["symbol", "x", "o", "h", "l", "c", "volume", "sentiment", "mention_count"]

# Largest look-back, in minutes, for which the per-minute sentiment side is
# broadcast by bound; longer ranges leave the choice to Spark's runtime sizes.
MAX_BROADCAST_MINUTES = 1_000_000


def _bounded(hours: float | None) -> bool:
    return hours is not None and hours * 60 <= MAX_BROADCAST_MINUTES


def mention_sentiment(comments: DataFrame, lexicon: DataFrame, as_of_ms: int | None,
                      hours: float | None = HOURS, keywords: Iterable[str] = BTC_KEYWORDS,
                      mode: str = "all") -> DataFrame:
    """Per-minute mean polarity and count of the comments that mention the keywords.

    With ``as_of_ms`` None, all comments with a time are used.
    """
    if as_of_ms is None:
        picked = filter_keywords(comments.where(F.col("created_utc").isNotNull()), keywords, mode)
    else:
        picked = mention_comments(comments, as_of_ms, hours, keywords, mode)
    scored = with_polarity(picked.select("created_utc", "submission_title", "body"), lexicon)
    return minute_sentiment(scored)


def community_minute_sentiment(comments: DataFrame, lexicon: DataFrame, as_of_ms: int,
                               hours: float = HOURS, keywords: Iterable[str] = BTC_KEYWORDS,
                               mode: str = "all") -> DataFrame:
    """Mean polarity and mention count per community and minute of the look-back range.

    Shows which forums drive the minute sentiment; summed over communities
    the counts equal ``minute_sentiment``'s.
    """
    picked = mention_comments(comments, as_of_ms, hours, keywords, mode)
    scored = with_polarity(picked.select("subreddit", "created_utc", "submission_title", "body"), lexicon)
    return minute_sentiment(scored, keys=("subreddit",))


def minute_price_sentiment(candles: DataFrame, comments: DataFrame, lexicon: DataFrame,
                           as_of_ms: int, hours: float = HOURS,
                           keywords: Iterable[str] = BTC_KEYWORDS, mode: str = "all") -> DataFrame:
    """Each recent candle with its minute's sentiment and mention count (0.0 and 0 when silent)."""
    typed = recent_candles(candles, as_of_ms, hours)
    sentiment = mention_sentiment(comments, lexicon, as_of_ms, hours, keywords, mode)
    return join_sentiment(typed, sentiment, bounded=_bounded(hours)).select(*SERIES_COLUMNS)


def symbol_minute_sentiment(candles: DataFrame, comments: DataFrame, lexicon: DataFrame,
                            as_of_ms: int, hours: float = HOURS,
                            patterns: Mapping[str, Iterable[str]] = DEFAULT_SYMBOL_KEYWORDS,
                            mode: str = "all") -> DataFrame:
    """Each symbol's candles joined to sentiment from comments naming that symbol's keywords.

    Comments are read and scored once; each is tagged with every symbol whose
    keywords it mentions, then grouped by ``(symbol, minute)``. Symbols
    without keywords get 0.0 and 0.
    """
    typed = recent_candles(candles, as_of_ms, hours)
    patterns = {s: tuple(k) for s, k in patterns.items() if k}
    if not patterns:
        empty = typed.withColumn("sentiment", F.lit(0.0)).withColumn("mention_count", F.lit(0).cast("long"))
        return empty.fillna(0.0, subset=["o", "h", "l", "c"]).select(*SERIES_COLUMNS)
    in_range = recent_comments(comments, as_of_ms, hours)

    def hit(words):
        p = keyword_pattern(words)
        b = F.coalesce(F.col("body").rlike(p), F.lit(False))
        t = F.coalesce(F.col("submission_title").rlike(p), F.lit(False))
        return (b & t) if mode == "all" else (b | t)

    tags = F.array_compact(F.array(*[F.when(hit(w), F.lit(s)) for s, w in patterns.items()]))
    tagged = (in_range.select("created_utc", "submission_title", "body", tags.alias("_symbols"))
              .where(F.size("_symbols") > 0))
    scored = with_polarity(tagged, lexicon).select(F.explode("_symbols").alias("symbol"),
                                                   "created_utc", "polarity")
    sentiment = minute_sentiment(scored, keys=("symbol",))
    bounded = _bounded(hours) and len(patterns) * hours * 60 <= MAX_BROADCAST_MINUTES
    return join_sentiment(typed, sentiment, on=("symbol", "bucket"), bounded=bounded).select(*SERIES_COLUMNS)


def model_series(candles: DataFrame, comments: DataFrame, lexicon: DataFrame, as_of_ms: int,
                 hours: float = HOURS, keywords: Iterable[str] = BTC_KEYWORDS,
                 mode: str = "all") -> DataFrame:
    """One row per symbol and minute, ordered by ``pos``, ready for modelling.

    The snapshot with the most trades stands for each minute before the join.
    The joined rows are written once, as numbering them reads them twice.
    """
    best = dedup_snapshots(in_range_candles(candles, as_of_ms, hours), columns=CANDLE_COLUMNS)
    sentiment = mention_sentiment(comments, lexicon, as_of_ms, hours, keywords, mode)
    joined = materialize(join_sentiment(type_candles(best), sentiment, bounded=_bounded(hours)), "joined_series")
    return with_positions(joined).select("symbol", "x", "pos", "o", "h", "l", "c", "volume",
                                         "sentiment", "mention_count")


def price_sentiment_history(candles: DataFrame, comments: DataFrame, lexicon: DataFrame,
                            keywords: Iterable[str] = BTC_KEYWORDS, mode: str = "all") -> DataFrame:
    """The joined series over every stored minute, one snapshot per minute, plus ``event_date``."""
    best = dedup_snapshots(candles, columns=CANDLE_COLUMNS)
    sentiment = mention_sentiment(comments, lexicon, None, None, keywords, mode)
    joined = join_sentiment(type_candles(best), sentiment, bounded=False)
    return joined.select(*SERIES_COLUMNS).withColumn("event_date", event_date("x"))


def input_status(candles: DataFrame, comments: DataFrame, as_of_ms: int, hours: float = HOURS,
                 keywords: Iterable[str] = BTC_KEYWORDS, mode: str = "all") -> DataFrame:
    """Row counts of the two filtered inputs and the first empty one, candles first."""
    tagged = (in_range_candles(candles, as_of_ms, hours).select(F.lit(True).alias("_candle"))
              .unionByName(mention_comments(comments, as_of_ms, hours, keywords, mode)
                           .select(F.lit(False).alias("_candle"))))
    both = tagged.agg(F.count(F.when(F.col("_candle"), F.lit(1))).alias("candles"),
                      F.count(F.when(~F.col("_candle"), F.lit(1))).alias("comments"))
    first_empty = (F.when(F.col("candles") == 0, F.lit("candles"))
                   .when(F.col("comments") == 0, F.lit("comments")))
    rows = both.select(first_empty.alias("first_empty"),
                       F.explode(F.array(F.struct(F.lit("candles").alias("input"), F.col("candles").alias("rows")),
                                         F.struct(F.lit("comments").alias("input"),
                                                  F.col("comments").alias("rows")))).alias("r"))
    return rows.select(F.col("r.input").alias("input"), F.col("r.rows").alias("rows"),
                       F.when(F.col("r.rows") > 0, F.lit("ok")).otherwise(F.lit("empty")).alias("status"),
                       "first_empty")


def chart_series(series: DataFrame) -> DataFrame:
    """Candlestick and sentiment chart rows of a joined series, in one table."""
    candles = series.select("symbol", F.lit("candles").alias("series"), "x",
                            F.lit(None).cast("double").alias("y"), "o", "h", "l", "c", "volume")
    sentiment = series.select("symbol", F.lit("sentiment").alias("series"), "x",
                              F.col("sentiment").alias("y"),
                              *[F.lit(None).cast("double").alias(c) for c in ("o", "h", "l", "c")],
                              F.lit(None).cast("string").alias("volume"))
    return candles.unionByName(sentiment)
