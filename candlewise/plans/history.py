"""Keeping the stored price and sentiment history up to date with new topic messages.

New rows go to the candle and comment stores together with the partition and offset
of their message, so the stores themselves tell which messages they hold. A message
that is already there isn't added again, even if an earlier run broke off halfway.

The history is derived from the stores, date by date. A log notes the dates that
are about to change before anything else happens, and notes the run as done at the end.
Dates of runs that never got there are computed again by the next one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from candlewise.functions.columns import decode_value, parse_json
from candlewise.params import BTC_KEYWORDS
from candlewise.plans.series import SERIES_COLUMNS, price_sentiment_history
from candlewise.plans.stores import CANDLE_ORDER, COMMENT_ORDER, candle_event_date, comment_event_date, read_store, write_store
from candlewise.schemas import CANDLE_MESSAGE, COMMENT
from candlewise.sources.workspace import make_folder, materialize

_LOG = "run string, event_date date, done boolean"
_PLACE = ["partition", "offset"]


def write_history(history: DataFrame, target: str) -> None:
    """Writes the history's dates to ``target``, replacing those that are there and leaving all others alone."""
    (history.repartitionByRange("event_date", "symbol").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date").parquet(target))


def read_history(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*SERIES_COLUMNS)


def placed_schema(schema: StructType) -> StructType:
    return StructType(list(schema.fields)).add("partition", IntegerType()).add("offset", LongType())


def new_rows(spark: SparkSession, messages: DataFrame, topic: str, schema: StructType, store: str, date: Column,
             first: int | None, last: int | None) -> DataFrame:
    """Parsed messages of ``topic`` that ``store`` doesn't hold yet, each with its place and ``event_date``; written once.

    ``first`` and ``last`` are the least and greatest offset of these messages, None if there are none.
    """
    arrived = messages.where(F.col("topic") == topic).dropDuplicates(_PLACE)
    # Offsets rise with time, so only the latest files of the store are read.
    held = read_store(spark, store, placed_schema(schema)).where(F.col("offset").between(first, last)).select(*_PLACE)
    parsed = arrived.join(held, _PLACE, "left_anti").select(*_PLACE, parse_json(decode_value("value"), schema).alias("data"))
    return materialize(parsed.select("data.*", *_PLACE).withColumn("event_date", date), f"new-{topic}")


def refresh_history(spark: SparkSession, messages: DataFrame, lexicon: DataFrame, candle_store: str, comment_store: str,
                    history: str, log: str, keywords: Iterable[str] = BTC_KEYWORDS, mode: str = "all") -> list:
    """Adds ``messages`` to both stores and brings ``history`` up to date; returns the dates written.

    ``messages`` have topic, partition, offset and value; ``log`` is a folder of this
    function's own. Only dates that a message falls on are computed and written, from all
    that the stores hold of them. Applying messages at once or in portions, again or after a
    failure gives the same tables. Runs on one history must follow one another.
    """
    make_folder(spark, log)
    ends = {"binance": (None, None), "reddit": (None, None)}
    for topic, first, last in messages.where(F.col("topic").isin(*ends)).groupBy("topic").agg(F.min("offset"), F.max("offset")).collect():
        ends[topic] = first, last
    candles = new_rows(spark, messages, "binance", CANDLE_MESSAGE, candle_store, candle_event_date(), *ends["binance"])
    comments = new_rows(spark, messages, "reddit", COMMENT, comment_store, comment_event_date(), *ends["reddit"])
    note = lambda rows: rows.coalesce(1).write.mode("append").parquet(log)
    changed = candles.select("event_date").union(comments.select("event_date")).where("event_date is not null").distinct()
    note(changed.select(F.lit(uuid.uuid4().hex).alias("run"), "event_date", F.lit(False).alias("done")))
    for rows, store, date, order in ((candles, candle_store, candle_event_date(), CANDLE_ORDER),
                                     (comments, comment_store, comment_event_date(), COMMENT_ORDER)):
        write_store(rows.drop("event_date"), store, date, within=order)

    noted = spark.read.schema(_LOG).parquet(log)
    pending = noted.where("not done").join(noted.where("done").select("run"), "run", "left_anti").select("run", "event_date").collect()
    dates = sorted({row.event_date for row in pending})
    if dates:
        of_dates = lambda store, schema: read_store(spark, store, schema).where(F.col("event_date").isin(dates))
        write_history(price_sentiment_history(of_dates(candle_store, CANDLE_MESSAGE), of_dates(comment_store, COMMENT), lexicon, keywords, mode), history)
        note(spark.createDataFrame([(run, None, True) for run in sorted({row.run for row in pending})], _LOG))
    return dates
