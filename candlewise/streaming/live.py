"""A live joined table of prices and sentiment, kept current from the raw feeds.

Polls and comments are published to topics, stored from there, and every stored row
then corrects the joined table, however late it comes. Minutes are never closed, so
no feed has to wait for the other.

What a batch adds is kept apart: each minute's sum and number of polarities, and the
best snapshot of each candle. Both can be merged in any order. A batch writes its own
folders, named by its number, and then rebuilds the joined rows of the hours it
touched from all batches' parts. If it fails and is run again it writes the same
folders and rows, so nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewise.functions.columns import bucket_from_epoch_s
from candlewise.operators.candles import dedup_snapshots, type_candles
from candlewise.operators.comments import filter_keywords
from candlewise.operators.sentiment import join_sentiment, with_polarity
from candlewise.params import BTC_KEYWORDS, COMMUNITIES, DEFAULT_STARTED_AT
from candlewise.plans.series import SERIES_COLUMNS
from candlewise.plans.stores import collect_candles, collect_comments
from candlewise.schemas import CANDLE, CANDLE_COLUMNS, CANDLE_MESSAGE, COMMENT
from candlewise.sources.workspace import make_folder
from candlewise.streaming.incremental import write_stream
from candlewise.streaming.ingest import IngestSpec, candle_spec, comment_spec, start_ingest
from candlewise.streaming.sources import read_landed

HOUR_MS = 3_600_000
_PLACE = "event_hour bigint, batch bigint"
_SNAPSHOTS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CANDLE.fields) + ", " + _PLACE
_SUMS = f"bucket bigint, total double, mentions bigint, {_PLACE}"
_JOINED = "symbol string, x bigint, o double, h double, l double, c double, volume string, sentiment double, mention_count bigint, event_hour bigint"


@dataclass(frozen=True)
class LiveTables:
    """Where a live run keeps its topics, stores, tables and checkpoints, and in which formats.

    With ``topic_fmt='kafka'`` the topics are on a broker and ``topic_options`` are its
    settings; otherwise they are folders of files.
    """

    root: str
    topic_fmt: str = "parquet"
    topic_options: dict = field(default_factory=dict)
    store_fmt: str = "parquet"
    store_options: dict = field(default_factory=dict)

    def folder(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def spec(self, make: Callable[..., IngestSpec], name: str, max_files_per_trigger: int | None = None) -> IngestSpec:
        return make(self.folder(f"{name}_store"), self.folder(f"checkpoints/{name}_store"), source=self.folder(f"{name}_topic"),
                    fmt=self.topic_fmt, options=self.topic_options, starting_offsets="earliest", sink_fmt=self.store_fmt,
                    sink_options=self.store_options, max_files_per_trigger=max_files_per_trigger)


def publish(messages: DataFrame, tables: LiveTables, spec: IngestSpec, trigger: dict | None = None) -> StreamingQuery:
    """Publishes a stream of ``messages`` (value) to the topic that ``spec`` reads."""
    kafka = tables.topic_fmt == "kafka"
    return write_stream(messages.select(F.lit(spec.topic).alias("topic"), "value"), spec.topic if kafka else spec.source,
                        f"{spec.checkpoint}_topic", trigger, tables.topic_fmt, options=tables.topic_options)


def _hour(ms: Column) -> Column:
    return F.floor(ms / HOUR_MS).cast("bigint")


def _write_part(rows: DataFrame, target: str, *partitions: str) -> None:
    """Replaces exactly the partitions that ``rows`` has."""
    rows.repartition(*partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(target)


def merge_batch(spark: SparkSession, tables: LiveTables, candles: DataFrame, comments: DataFrame, lexicon: DataFrame, batch: int,
                keywords: Iterable[str] = BTC_KEYWORDS, mode: str = "all") -> None:
    """Brings the joined table up to date with one batch of stored ``candles`` and ``comments``.

    A price that isn't a number counts as missing and doesn't stop the stream.
    """
    number = F.lit(batch).cast("bigint").alias("batch")
    best = dedup_snapshots(candles, columns=CANDLE_COLUMNS)
    _write_part(best.select("*", _hour(F.col("open_time")).alias("event_hour"), number), tables.folder("snapshots"), "event_hour", "batch")
    mentioned = filter_keywords(comments.where(F.col("created_utc").isNotNull()), keywords, mode)
    scored = with_polarity(mentioned.select("created_utc", "submission_title", "body"), lexicon)
    sums = scored.groupBy(bucket_from_epoch_s("created_utc").alias("bucket")).agg(
        F.sum("polarity").alias("total"), F.count("*").alias("mentions"))
    _write_part(sums.select("*", _hour(F.col("bucket")).alias("event_hour"), number), tables.folder("minute_sums"), "event_hour", "batch")

    snapshots = spark.read.schema(_SNAPSHOTS).parquet(tables.folder("snapshots"))
    minutes = spark.read.schema(_SUMS).parquet(tables.folder("minute_sums"))
    own = lambda df: df.where(F.col("batch") == batch).select("event_hour")
    # One row for each hour of the batch, so even years of history are a small table.
    touched = F.broadcast(own(snapshots).union(own(minutes)).distinct())
    of_touched = lambda df: df.join(touched, "event_hour", "left_semi")
    sentiment = of_touched(minutes).groupBy("bucket").agg(
        (F.sum("total") / F.sum("mentions")).alias("sentiment"), F.sum("mentions").alias("mention_count"))
    typed = type_candles(dedup_snapshots(of_touched(snapshots), columns=CANDLE_COLUMNS), strict=False)
    joined = join_sentiment(typed, sentiment).select(*SERIES_COLUMNS, _hour(F.col("x")).alias("event_hour"))
    _write_part(joined, tables.folder("joined"), "event_hour")


def start_joining(spark: SparkSession, tables: LiveTables, lexicon: DataFrame, trigger: dict | None = None,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keeps the joined table current with both stores, in one stream so that no two batches write at once."""
    for name in ("snapshots", "minute_sums", "joined"):
        make_folder(spark, tables.folder(name))
    store = lambda name, schema: read_landed(spark, tables.folder(f"{name}_store"), schema, tables.store_fmt,
                                             max_files_per_trigger=max_files_per_trigger).select(*schema.fieldNames())
    rows = store("candle", CANDLE_MESSAGE).select(F.struct("*").alias("candle"), F.lit(None).cast(COMMENT).alias("comment")).union(
        store("comment", COMMENT).select(F.lit(None).cast(CANDLE_MESSAGE), F.struct("*")))

    def merge(batch: DataFrame, number: int) -> None:
        merge_batch(spark, tables, batch.where("candle is not null").select("candle.*"),
                    batch.where("comment is not null").select("comment.*"), lexicon, number)

    return (rows.writeStream.foreachBatch(merge).option("checkpointLocation", tables.folder("checkpoints/joined"))
            .trigger(**(trigger or {"availableNow": True})).start())


def start_live(spark: SparkSession, polls: DataFrame, feed: DataFrame, lexicon: DataFrame, tables: LiveTables,
               trigger: dict | None = None, communities: Iterable[str] = COMMUNITIES, started_at: float = DEFAULT_STARTED_AT,
               max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Starts the whole live run over the streams ``polls`` and ``feed`` and returns its five queries.

    With a continuous ``trigger`` all run side by side until stopped. By default each
    catches up with what there is and ends before the one that reads its output begins.
    Started again on the same ``tables``, every query goes on from its checkpoint.
    """
    candles, comments = (tables.spec(make, name, max_files_per_trigger) for make, name in ((candle_spec, "candle"), (comment_spec, "comment")))
    for spec in (candles, comments):
        for path in [spec.target] + [spec.source] * (tables.topic_fmt != "kafka"):
            make_folder(spark, path)
    catching_up = trigger is None or "availableNow" in trigger
    started = []
    for step in (lambda: [publish(collect_candles(polls), tables, candles, trigger),
                          publish(collect_comments(feed, communities, started_at), tables, comments, trigger)],
                 lambda: [start_ingest(spark, spec, trigger) for spec in (candles, comments)],
                 lambda: [start_joining(spark, tables, lexicon, trigger, max_files_per_trigger)]):
        queries = step()
        started += queries
        if catching_up:
            for query in queries:
                query.awaitTermination()
    return started


def read_joined(spark: SparkSession, tables: LiveTables) -> DataFrame:
    """The joined table as it stands: the rows of ``price_sentiment_history`` over everything stored so far."""
    return spark.read.schema(_JOINED).parquet(tables.folder("joined")).select(*SERIES_COLUMNS)
