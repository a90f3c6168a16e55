"""Comment operators: range and keyword filters, flattening raw comments,
community and start filters, and compaction of the store."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewise.functions.columns import encode_json, event_date, lookback_bounds, mentions
from candlewise.params import BTC_KEYWORDS, HOURS
from candlewise.schemas import COMMENT_COLUMNS


def recent_comments(comments: DataFrame, as_of_ms: int, hours: float = HOURS) -> DataFrame:
    """Comments with ``as_of - hours < created_utc < as_of`` (seconds, both strict)."""
    lo, hi = lookback_bounds(as_of_ms, hours)
    cond = (F.col("created_utc") > F.lit(lo / 1000.0)) & (F.col("created_utc") < F.lit(hi / 1000.0))
    if "event_date" in comments.columns:
        cond = F.col("event_date").between(event_date(F.lit(lo)), event_date(F.lit(hi))) & cond
    return comments.where(cond)


def mention_condition(keywords: Iterable[str] = BTC_KEYWORDS, mode: str = "all",
                      body: str = "body", title: str = "submission_title"):
    """Keyword test on body and thread title: both (``all``) or either (``any``)."""
    keywords = tuple(keywords)
    b = mentions(body, keywords)
    t = mentions(title, keywords)
    if mode == "all":
        return b & t
    if mode == "any":
        return b | t
    raise ValueError(f"mode must be 'all' or 'any', not {mode!r}")


def filter_keywords(comments: DataFrame, keywords: Iterable[str] = BTC_KEYWORDS,
                    mode: str = "all") -> DataFrame:
    """Comments whose body and title mention a keyword (ASCII case ignored)."""
    return comments.where(mention_condition(keywords, mode))


def mention_comments(comments: DataFrame, as_of_ms: int, hours: float = HOURS,
                     keywords: Iterable[str] = BTC_KEYWORDS, mode: str = "all") -> DataFrame:
    """In-range comments that mention the keywords, all stored columns unchanged."""
    return filter_keywords(recent_comments(comments, as_of_ms, hours), keywords, mode) \
        .select(*COMMENT_COLUMNS)


def filter_communities(raw: DataFrame, communities: Iterable[str]) -> DataFrame:
    """Raw comments of the followed communities, compared ignoring case."""
    wanted = [c.lower() for c in communities]
    return raw.where(F.lower(F.col("subreddit.display_name")).isin(wanted))


def skip_existing(raw: DataFrame, started_at: float) -> DataFrame:
    """Raw comments created after the subscription started."""
    return raw.where(F.col("created_utc") > F.lit(float(started_at)))


def flatten_comment(raw: DataFrame) -> DataFrame:
    """The 13 stored fields of a raw comment; text is copied unchanged."""
    return raw.select(
        "id", "name",
        F.col("author.name").alias("author"),
        "body", "subreddit_id",
        F.col("subreddit.display_name").alias("subreddit"),
        F.col("ups").alias("upvotes"),
        F.col("downs").alias("downvotes"),
        F.col("over_18").cast("string").alias("over_18"),
        "created_utc", "permalink",
        F.col("submission.id").alias("submission_id"),
        F.col("submission.title").alias("submission_title"),
    )


def comment_message(flat: DataFrame) -> DataFrame:
    """Adds ``value``: the UTF-8 JSON of the 13 fields, ``over_18`` as a JSON boolean."""
    over_18 = F.when(F.col("over_18") == "true", F.lit(True)) \
        .when(F.col("over_18") == "false", F.lit(False)).alias("over_18")
    ordered = [over_18 if c == "over_18" else F.col(c) for c in COMMENT_COLUMNS]
    return flat.withColumn("value", encode_json(*ordered))


def compact_comments(comments: DataFrame) -> DataFrame:
    """One row per non-null comment id; replayed copies and all-null rows go.

    Rows sharing an id are identical, so any copy may be kept; the
    aggregation keeps the first it meets after a map-side combine.
    """
    return comments.where(F.col("id").isNotNull()).dropDuplicates(["id"]).select(*COMMENT_COLUMNS)
