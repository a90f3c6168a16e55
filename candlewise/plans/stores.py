"""Collection and store maintenance: turning landed polls and feeds into
messages, backfilling stores in batch, merging new snapshots and compacting.

Stores are Parquet folders partitioned by ``event_date``. Rewrites go
through a staging folder and then replace only the touched date partitions
(dynamic partition overwrite), so a store is never read and overwritten by
the same job and reruns converge to the same content.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from candlewise.functions.columns import encode_json, event_date
from candlewise.operators.candles import dedup_snapshots, project_kline
from candlewise.operators.comments import (
    comment_message,
    compact_comments,
    filter_communities,
    flatten_comment,
    skip_existing,
)
from candlewise.params import COMMUNITIES, DEFAULT_STARTED_AT
from candlewise.schemas import CANDLE, CANDLE_COLUMNS, COMMENT

CANDLE_MESSAGE_COLUMNS = ["symbol", "polled_at"] + CANDLE_COLUMNS[1:]


def candle_event_date(open_time: str | Column = "open_time") -> Column:
    """Partition date of a candle: the UTC date of its open time."""
    c = F.col(open_time) if isinstance(open_time, str) else open_time
    return event_date(c)


def comment_event_date(created_utc: str | Column = "created_utc") -> Column:
    """Partition date of a comment: the UTC date of its creation time."""
    c = F.col(created_utc) if isinstance(created_utc, str) else created_utc
    return event_date(c * 1000)


# ---- collection ---------------------------------------------------------------

def collect_candles(polls: DataFrame) -> DataFrame:
    """One candle message per landed poll: the response's first candle and its JSON value."""
    flat = project_kline(polls).select(*CANDLE_MESSAGE_COLUMNS)
    return flat.withColumn("value", encode_json(*["symbol"] + CANDLE_COLUMNS[1:]))


def collect_comments(feed: DataFrame, communities: Iterable[str] = COMMUNITIES,
                     started_at: float = DEFAULT_STARTED_AT) -> DataFrame:
    """New comments of the followed communities, flattened, with their JSON value."""
    kept = skip_existing(filter_communities(feed, communities), started_at)
    return comment_message(flatten_comment(kept))


def write_topic(messages: DataFrame, target: str, fmt: str = "parquet", topic: str | None = None,
                options: dict | None = None) -> None:
    """Publishes each row as one unkeyed message.

    With ``fmt='kafka'`` only ``value`` is sent to ``topic`` (the Spark Kafka
    connector must be on the classpath, and ``options`` carry the broker
    settings); with a file format the rows are appended to ``target``.
    """
    if fmt == "kafka":
        (messages.select("value").write.format("kafka").option("topic", topic)
         .options(**(options or {})).save())
    else:
        messages.write.mode("append").format(fmt).save(target)


# ---- stores -------------------------------------------------------------------

#: What orders the rows of a date in each store.
CANDLE_ORDER, COMMENT_ORDER = ("symbol", "open_time"), ("created_utc", "id")


def refuse_stream_sink(spark: SparkSession, target: str) -> None:
    log = spark._jvm.org.apache.hadoop.fs.Path(target, "_spark_metadata")
    if log.getFileSystem(spark._jsc.hadoopConfiguration()).exists(log):
        raise ValueError(f"{target} belongs to a stream; build a separate store from it")


def dealt_by_date(df: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Rows with ``event_date`` range-partitioned by it and then by ``within``, or by a hash of the row if that is empty.

    Writing by date sorts a task's rows, so no task should hold a whole large date or many files.
    """
    return df.repartitionByRange("event_date", *within or [F.xxhash64(*df.columns)])


def write_store(df: DataFrame, target: str, date: Column, mode: str = "append",
                within: tuple[str, ...] = (), options: dict | None = None) -> None:
    """Writes rows to a store partitioned by ``event_date``.

    ``mode`` is Spark's save mode; the default appends, ``errorifexists``
    refuses to touch an existing folder. ``options`` are those of Spark's Parquet writer.

    The rows are range-partitioned on ``event_date`` and then on the columns
    ``within`` a date first, or on a hash of the row if none are given. So a date holds a
    few large files instead of one small file from every task, and several tasks share a
    large date.

    A stream's sink keeps a log of its files, and readers of its folder see
    only those. Batch jobs must not write there, so such a target is refused.
    """
    refuse_stream_sink(df.sparkSession, target)
    (dealt_by_date(df.withColumn("event_date", date), within).write.mode(mode).options(**(options or {}))
     .partitionBy("event_date").parquet(target))


def read_store(spark: SparkSession, target: str, schema) -> DataFrame:
    """Reads a store with its declared schema plus the ``event_date`` partition column."""
    fields = [f for f in schema.fields if f.name != "event_date"]
    full = StructType(fields + [StructField("event_date", DateType())])
    return spark.read.schema(full).parquet(target)


def backfill_comment_store(feed: DataFrame, target: str, communities: Iterable[str] = COMMUNITIES,
                           started_at: float = DEFAULT_STARTED_AT) -> None:
    """Appends the kept comments of a raw feed straight to the comment store."""
    kept = flatten_comment(skip_existing(filter_communities(feed, communities), started_at))
    write_store(kept, target, comment_event_date(), within=COMMENT_ORDER)


def newest_snapshots(polls: DataFrame) -> DataFrame:
    """First candle of each poll, one per symbol and minute: most trades, then latest poll."""
    candles = project_kline(polls).where(F.col("open_time").isNotNull())
    return dedup_snapshots(candles, tie_break=[F.col("polled_at")], columns=CANDLE_COLUMNS)


def backfill_candle_store(polls: DataFrame, target: str) -> None:
    """Writes the candle store built from landed poll responses."""
    write_store(newest_snapshots(polls), target, candle_event_date(), mode="errorifexists", within=CANDLE_ORDER)


def _replace_partitions(spark: SparkSession, staged: str, target: str, schema, within: tuple[str, ...],
                        everything: bool = False) -> None:
    """Replaces the date partitions of ``target`` that ``staged`` holds, or all of them."""
    refuse_stream_sink(spark, target)
    (dealt_by_date(read_store(spark, staged, schema), within).write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if everything else "dynamic")
     .partitionBy("event_date").parquet(target))


def upsert_candle_store(spark: SparkSession, store: str, polls: DataFrame, staging: str,
                        whole_store: bool = False) -> None:
    """Merges new poll snapshots into the candle store in place.

    For every ``(symbol, open_time)`` the row with the most trades is kept; a
    new row wins a tie with a stored one, and the latest poll wins among new
    rows. Only the date partitions that receive new rows are rewritten:
    the merged rows of those dates go to ``staging`` (a new folder) first and
    then replace the store's partitions. A store kept by this merge holds one row per
    minute; ``whole_store`` also reduces every other date of a store that
    was filled by ingest, with its replays and open snapshots, to one row
    per minute. Running the merge again with the same polls changes nothing.
    """
    new = (project_kline(polls).where(F.col("symbol").isNotNull() & F.col("open_time").isNotNull())
           .withColumn("event_date", candle_event_date()))
    stored = read_store(spark, store, CANDLE).where(F.col("symbol").isNotNull() & F.col("open_time").isNotNull())
    if not whole_store:
        stored = stored.join(new.select("event_date").distinct(), "event_date", "left_semi")
    both = (stored.select(*CANDLE_COLUMNS, F.lit(0).alias("_new"),
                          F.lit(None).cast("timestamp").alias("_polled"))
            .unionByName(new.select(*CANDLE_COLUMNS, F.lit(1).alias("_new"),
                                    F.col("polled_at").alias("_polled"))))
    merged = dedup_snapshots(both, tie_break=[F.col("_new"), F.col("_polled")],
                             columns=CANDLE_COLUMNS + ["_new", "_polled"]).select(*CANDLE_COLUMNS)
    write_store(merged, staging, candle_event_date(), mode="errorifexists", within=CANDLE_ORDER)
    _replace_partitions(spark, staging, store, CANDLE, CANDLE_ORDER, everything=whole_store)


def compact_comment_store(spark: SparkSession, source: DataFrame, target: str) -> None:
    """Writes one row per non-null comment id to ``target``, partitioned by event date."""
    write_store(compact_comments(source), target, comment_event_date(), mode="errorifexists", within=COMMENT_ORDER)


def compact_comment_store_in_place(spark: SparkSession, store: str, staging: str) -> None:
    """Replaces a comment store with its compacted rows.

    The compacted rows are written to ``staging`` first and then replace the
    whole store, so the store is never read and overwritten by one job.
    """
    compact_comment_store(spark, read_store(spark, store, COMMENT).drop("event_date"), staging)
    _replace_partitions(spark, staging, store, COMMENT, COMMENT_ORDER, everything=True)


__all__ = [
    "backfill_candle_store", "backfill_comment_store", "candle_event_date", "collect_candles",
    "collect_comments", "comment_event_date", "compact_comment_store", "compact_comment_store_in_place",
    "newest_snapshots", "read_store", "upsert_candle_store", "write_store", "write_topic",
]
