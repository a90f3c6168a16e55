"""Sentiment operators: lexicon scoring, per-minute aggregation and the
join of minute sentiment to candles.

Scoring is a pure function of one row's text, so it runs in place inside the
scan stage with no shuffle: repeated rows get the same score without being
deduplicated first, and a stream can score rows without state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewise.functions.columns import bucket_from_epoch_s, comment_text
from candlewise.functions.polarity import LexiconTooLarge, lexicon_lookup, polarity, tokens


def score_texts_by_join(df: DataFrame, lexicon: DataFrame, text_col: str = "text",
                        out: str = "polarity") -> DataFrame:
    """Polarity by joining tokens to the lexicon, for word lists too large to inline.

    Each distinct text is scored once: its tokens are exploded with the two
    tokens before each, joined to the terms (an inner join keeps only term
    occurrences) and to the modifier and negator entries, and the scores are
    averaged per text. Spark picks the join strategy; AQE splits hot words.
    """
    lex = lexicon.select(F.lower("word").alias("word"), F.lower("kind").alias("kind"),
                         F.col("weight").cast("double").alias("weight"))
    texts = df.select(F.coalesce(F.col(text_col), F.lit("")).alias("_text")).distinct()
    toks = texts.select("_text", tokens(F.col("_text")).alias("_toks"))
    occ = toks.select("_text", "_toks", F.posexplode("_toks").alias("_pos", "_tok"))
    occ = occ.select("_text", "_tok",
                     F.get("_toks", F.col("_pos") - 1).alias("_p1"),
                     F.get("_toks", F.col("_pos") - 2).alias("_p2"),
                     "_pos")
    terms = lex.where(F.col("kind") == "term").select(F.col("word").alias("_tok"), F.col("weight").alias("_w"))
    mods = lex.where(F.col("kind") == "modifier").select(F.col("word").alias("_p1"), F.col("weight").alias("_mw"))
    negs = lex.where(F.col("kind") == "negator")
    hits = (occ.join(terms, "_tok")
            .join(mods, "_p1", "left")
            .join(negs.select(F.col("word").alias("_p1"), F.col("weight").alias("_n1")), "_p1", "left")
            .join(negs.select(F.col("word").alias("_p2"), F.col("weight").alias("_n2")), "_p2", "left"))
    modded = F.col("_mw").isNotNull()
    base = F.when(modded, F.least(F.greatest(F.col("_w") * F.col("_mw"), F.lit(-1.0)), F.lit(1.0))) \
        .otherwise(F.col("_w"))
    neg = F.when(modded, F.col("_n2")).otherwise(F.col("_n1"))
    scored = (hits.select("_text", (base * F.coalesce(neg, F.lit(1.0))).alias("_s"))
              .groupBy("_text").agg(F.avg("_s").alias("_score")))
    keyed = df.withColumn("_text", F.coalesce(F.col(text_col), F.lit("")))
    return (keyed.join(scored, "_text", "left")
            .withColumn(out, F.coalesce(F.col("_score"), F.lit(0.0)))
            .drop("_text", "_score"))


def with_polarity(comments: DataFrame, lexicon: DataFrame, out: str = "polarity") -> DataFrame:
    """Adds the polarity of ``submission_title + ' ' + body`` to every row."""
    try:
        lookup = lexicon_lookup(lexicon)
    except LexiconTooLarge:
        with_text = comments.withColumn("_comment_text", comment_text())
        return score_texts_by_join(with_text, lexicon, "_comment_text", out).drop("_comment_text")
    return comments.withColumn(out, polarity(comment_text(), lookup))


def score_comments(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Polarity of every distinct non-null comment id.

    Rows are scored in place and only ``(id, polarity)`` is shuffled to drop
    replayed copies, which share an id and therefore a score.
    """
    scored = with_polarity(comments.where(F.col("id").isNotNull()).select("id", "submission_title", "body"),
                           lexicon)
    return scored.groupBy("id").agg(F.first("polarity").alias("polarity"))


def minute_sentiment(scored: DataFrame, polarity_col: str = "polarity",
                     keys: tuple[str, ...] = ()) -> DataFrame:
    """Unweighted mean polarity and row count per minute of ``created_utc``.

    Repeated rows count each time; neutral scores count. A partial
    aggregation runs before the shuffle, so a hot minute costs one row per
    map task.
    """
    return (scored.withColumn("bucket", bucket_from_epoch_s("created_utc"))
            .groupBy(*keys, "bucket")
            .agg(F.avg(polarity_col).alias("sentiment"),
                 F.count(F.lit(1)).alias("mention_count")))


def join_sentiment(candles: DataFrame, sentiment: DataFrame, on: tuple[str, ...] = ("bucket",),
                   bounded: bool = False) -> DataFrame:
    """Left join of typed candles to minute sentiment, zero-filling misses.

    Every candle survives; sentiment of a minute with no candle is lost.
    Null prices become 0.0; text ``volume`` stays as it is. ``bounded`` tells
    that the sentiment side is limited by a look-back range (at most one row
    per minute of the range), so it is broadcast; otherwise Spark and AQE
    choose the join from runtime sizes.
    """
    right = F.broadcast(sentiment) if bounded else sentiment
    joined = candles.join(right, list(on), "left")
    return fill_zero(joined, ["o", "h", "l", "c", "sentiment", "mention_count"])


def fill_zero(df: DataFrame, cols: list[str]) -> DataFrame:
    """Missing numeric measures (null or NaN) become 0; text columns are left alone."""
    return df.fillna(0, subset=[c for c in cols if dict(df.dtypes)[c] in ("bigint", "int")]) \
        .fillna(0.0, subset=[c for c in cols if dict(df.dtypes)[c] in ("double", "float")])
