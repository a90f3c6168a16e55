"""Removing all comments of given authors from the comment store and the stored history.

What remains of the touched dates is written aside first, comments and history
alike. Only then is the list of dates written, and their partitions are replaced.
A run that breaks off while replacing them leaves the list, and the next run starts by
finishing that work. At the end the copies are removed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewise.functions.columns import bucket_from_epoch_ms
from candlewise.operators.sentiment import join_sentiment
from candlewise.params import BTC_KEYWORDS
from candlewise.plans.history import placed_schema, write_history
from candlewise.plans.series import SERIES_COLUMNS, mention_sentiment
from candlewise.plans.stores import COMMENT_ORDER, comment_event_date, read_store, refuse_stream_sink, write_store
from candlewise.schemas import COMMENT
from candlewise.sources.workspace import make_folder, remove_folder

_DATES = "event_date date, emptied boolean"
_STORED = placed_schema(COMMENT)

#: Longest list of authors, a few megabytes, that is sent to all tasks; comments are shuffled to find those of a longer one.
MAX_BROADCAST_AUTHORS = 100_000


def _names(spark: SparkSession, authors: Iterable[str] | DataFrame) -> DataFrame:
    """The different authors of a list or of a table, whose join Spark chooses by its size."""
    if isinstance(authors, DataFrame):
        return authors.select("author").distinct()
    rows = [(a,) for a in authors]
    names = spark.createDataFrame(rows, "author string").distinct()
    return F.broadcast(names) if len(rows) <= MAX_BROADCAST_AUTHORS else names


def _of_dates(df: DataFrame, dates: list) -> DataFrame:
    """Rows of the partitions ``dates``, where None stands for rows without a date."""
    known = F.col("event_date").isin([d for d in dates if d is not None])
    return df.where(known | F.col("event_date").isNull() if None in dates else known)


def _replace(spark: SparkSession, comment_store: str, history: str, aside: str, listed: str) -> None:
    """Puts what was written aside in place of the listed dates, and empties the list."""
    make_folder(spark, listed)
    dates = spark.read.schema(_DATES).parquet(listed).collect()
    if not dates:
        return
    write_store(spark.read.schema(_STORED).parquet(f"{aside}/comments"), comment_store, comment_event_date(), mode="overwrite",
                within=COMMENT_ORDER, options={"partitionOverwriteMode": "dynamic"})
    for row in dates:
        if row.emptied:
            date = row.event_date or "__HIVE_DEFAULT_PARTITION__"
            spark.createDataFrame([], _STORED).write.mode("overwrite").parquet(f"{comment_store}/event_date={date}")
    write_history(spark.read.parquet(f"{aside}/history"), history)
    _list_dates(spark, [], listed)


def _list_dates(spark: SparkSession, dates: list, listed: str) -> None:
    spark.createDataFrame(dates, _DATES).coalesce(1).write.mode("overwrite").parquet(listed)


def erase_authors(spark: SparkSession, authors: Iterable[str] | DataFrame, lexicon: DataFrame, comment_store: str, history: str, work: str,
                  keywords: Iterable[str] = BTC_KEYWORDS, mode: str = "all") -> list:
    """Removes every comment by ``authors`` from the store and from ``history``; returns the dates it touched (None: no date).

    ``authors`` is a list or a table with the column ``author``; names must match exactly. ``work`` is a
    folder of this function's own, the same in all runs on one store. Comments by others, candles
    and all other dates stay as they are. Topic messages that are applied again afterwards bring
    their comments back, so erase them there, too. Runs on one store must follow one another.
    """
    refuse_stream_sink(spark, comment_store)
    aside, listed = f"{work}/aside", f"{work}/dates"
    _replace(spark, comment_store, history, aside, listed)

    names = _names(spark, authors)
    stored = read_store(spark, comment_store, _STORED)
    found = stored.select("event_date", "author").join(names.withColumn("erased", F.lit(True)), "author", "left").groupBy("event_date").agg(
        F.count("erased").alias("erased"), F.count(F.lit(1)).alias("stored")).where("erased > 0").collect()
    dates = [r.event_date for r in found]
    if not dates:
        return []
    # Only read back as a whole, so these rows needn't be sorted by date yet.
    kept = _of_dates(stored, dates).join(names, "author", "left_anti").select(*_STORED.names)
    kept.write.mode("overwrite").parquet(f"{aside}/comments")
    kept = spark.read.schema(_STORED).parquet(f"{aside}/comments")

    sentiment = mention_sentiment(kept, lexicon, None, None, keywords, mode)
    series = _of_dates(spark.read.parquet(history), dates).drop("sentiment", "mention_count").withColumn("bucket", bucket_from_epoch_ms("x"))
    join_sentiment(series, sentiment).select(*SERIES_COLUMNS, "event_date").write.mode("overwrite").parquet(f"{aside}/history")
    _list_dates(spark, [(r.event_date, r.erased == r.stored) for r in found], listed)
    _replace(spark, comment_store, history, aside, listed)
    remove_folder(spark, aside)
    return dates
