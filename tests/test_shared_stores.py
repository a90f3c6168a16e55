"""Streams over tables in several files, and stores that batch jobs and streams both feed."""

import os

import pytest
from pyspark.sql import functions as F

from candlewise.functions.columns import event_date, parse_json, to_number
from candlewise.functions.polarity import lexicon_lookup, polarity
from candlewise.operators.candles import project_kline, recent_candles
from candlewise.operators.sentiment import score_texts_by_join
from candlewise.plans import stores as ST
from candlewise.schemas import CANDLE, CANDLE_COLUMNS, COMMENT
from sample_tables import data_dir

NEEDED = ["topic_messages", "kline_polls", "comment_feed", "comment_store", "lexicon"]


@pytest.fixture(scope="module")
def in_parts(spark, tmp_path_factory):
    """The sample tables, each as a folder of three part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in NEEDED:
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_dates_do_not_depend_on_the_time_zone(spark, scratch):
    candles = spark.read.parquet(f"{data_dir('sf0.001')}/candle_store.parquet").select(*CANDLE_COLUMNS)
    nanoseconds = spark.createDataFrame([("X", 1_715_000_000_000_000_000) + (None,) * 7], CANDLE)
    ST.write_store(candles.union(nanoseconds), f"{scratch}/store", ST.candle_event_date(), within=ST.CANDLE_ORDER)
    counts, before = set(), spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Bangkok", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            counts.add(recent_candles(ST.read_store(spark, f"{scratch}/store", CANDLE), 1715472000000).count())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert counts == {recent_candles(candles, 1715472000000).count()} and counts != {0}
    assert ST.read_store(spark, f"{scratch}/store", CANDLE).where("event_date is null and symbol = 'X'").count() == 1


@pytest.mark.parametrize("within", [ST.CANDLE_ORDER, ()])
def test_several_tasks_write_one_day(spark, scratch, within):
    rows = spark.range(20000).select(F.lit("S").alias("symbol"), (F.lit(1715000000000) + F.col("id")).alias("open_time"), *(
        F.lit(None).cast(CANDLE[c].dataType).alias(c) for c in CANDLE_COLUMNS[2:]))
    # So small a day would be put together into one task again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ST.write_store(rows, f"{scratch}/day", event_date("open_time"), within=within)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len([f for f in os.listdir(f"{scratch}/day/event_date=2024-05-06") if f.endswith(".parquet")]) > 1


def test_only_one_standard_json_object_is_read(spark):
    # Made-up broken messages.
    texts = ['{"id":"a","created_utc":1.5,"more":[1]}', ' {"id":"a"} ', '{"id":"a"} trailing', "{'id':'a'}", '{"id":"a"}{"id":"b"}',
             '{"id":"a"},{"id":"b"}', '[{"id":"a"}]', "", None, '{"id":"a","created_utc":"NaN"}', '{"id":"a","upvotes":"12"}', "3"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_json("t", COMMENT).alias("m"))
    got = [(r.id, r.created_utc, r.upvotes) for r in rows.select("m.*").collect()]
    none = (None, None, None)
    assert got == [("a", 1.5, None), ("a", None, None), *[none] * 7, ("a", None, None), ("a", None, None), none]


def test_responses_keep_the_sent_text(spark):
    texts = ['[[1,"2.50","3","4","5","6",7,"8",9]]', '[[1,"2"]] x', "[['1','2']]", "[]", '{"code":1}', '[[1,"2"],[3,"4"]]']
    rows = spark.createDataFrame([(t,) for t in texts], "response string")
    assert [(r.open_time, r.open) for r in project_kline(rows).collect()] == [(1, "2.50"), *[(None, None)] * 4, (1, "2")]


def test_numbers_have_no_suffix(spark):
    texts = ["1.5", " -2e3 ", ".5", "1.5d", "2f", "NaN", "x", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(to_number("t", strict=False))
    assert [r[0] for r in rows.collect()] == [1.5, -2000.0, 0.5, *[None] * 5]


def test_a_large_lexicon_scores_like_a_joined_one(spark):
    words = spark.range(10000).select(F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij").alias("word"), F.when(
        F.col("id") % 9 == 0, "modifier").when(F.col("id") % 7 == 0, "negator").otherwise("term").alias("kind"),
        ((F.col("id") % 19 - 9) / 10.0).alias("weight"))
    texts = spark.range(200).select(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(20)), lambda i: F.translate(
        (i * (F.col("id") + 7) * 31 % 12000).cast("string"), "0123456789", "abcdefghij")), " ").alias("text"))
    joined = score_texts_by_join(texts, words).select("text", "polarity", polarity(F.col("text"), lexicon_lookup(words)).alias("inline"))
    rows = joined.collect()
    assert len({r.polarity for r in rows}) > 50 and all(abs(r.polarity - r.inline) < 1e-9 for r in rows)
