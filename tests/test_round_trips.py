"""Round trips: published messages parse back to their fields, exports read back,
streaming collection equals batch collection, stores keep what they were given."""

import os
from datetime import datetime

from candlewise.plans import jobs
from candlewise.plans import stores as ST
from candlewise.schemas import COMMENT, KLINE_POLL
from candlewise.sources.exports import export_records, read_records
from candlewise.sources.tables import read_table
from sample_tables import data_dir


def test_export_reads_back_in_order(spark, scratch):
    folder = data_dir("sf0.001")
    from candlewise.plans.series import chart_series, model_series
    series = chart_series(model_series(*[read_table(spark, folder, t)
                                         for t in ("candle_store", "comment_store", "lexicon")],
                                       jobs.DEFAULT_AS_OF_MS))
    target = os.path.join(scratch, "export")
    export_records(series, target, partitions=3)
    back = read_records(spark, target)
    assert sorted(back.collect(), key=repr) == sorted(series.collect(), key=repr)
    symbol = back.first().symbol
    leaf = os.path.join(target, f"symbol={symbol}", "series=candles")
    xs = []
    for name in sorted(os.listdir(leaf)):
        if name.endswith(".json"):
            xs += [r.x for r in spark.read.schema("x bigint").json(os.path.join(leaf, name)).collect()]
    assert xs == sorted(xs)


def test_compaction_keeps_one_row_per_id(spark, scratch):
    folder = data_dir("odd")
    out = jobs.compact_comment_store_job(spark, folder, os.path.join(scratch, "store"))
    src = read_table(spark, folder, "comment_store").where("id IS NOT NULL")
    assert out.count() == src.select("id").distinct().count()
    assert sorted(out.collect(), key=repr) == sorted(src.distinct().collect(), key=repr)


def test_upsert_is_idempotent_and_new_wins_ties(spark, scratch):
    store = os.path.join(scratch, "store")
    rows = [("BTCUSDT", 1704067200000, "1", "1", "1", "1", "1", 1704067259999, 5),
            ("BTCUSDT", 1704067260000, "2", "2", "2", "2", "2", 1704067319999, 9)]
    from candlewise.schemas import CANDLE
    ST.write_store(spark.createDataFrame(rows, CANDLE), store, ST.candle_event_date(), mode="overwrite")
    polls = spark.createDataFrame([
        ("BTCUSDT", datetime(2024, 1, 1, 0, 0, 30),
         '[[1704067200000, "7", "7", "7", "7", "7", 1704067259999, "0", 5, "0", "0", "0"]]'),
        ("BTCUSDT", datetime(2024, 1, 1, 0, 1, 30),
         '[[1704067260000, "8", "8", "8", "8", "8", 1704067319999, "0", 3, "0", "0", "0"]]'),
        ("BTCUSDT", datetime(2024, 1, 1, 0, 2, 30),
         '[[1704067320000, "9", "9", "9", "9", "9", 1704067379999, "0", 1, "0", "0", "0"]]'),
    ], KLINE_POLL)
    for i in range(2):
        ST.upsert_candle_store(spark, store, polls, os.path.join(scratch, f"staging{i}"))
        got = sorted((r.open_time, r.close, r.num_trade)
                     for r in ST.read_store(spark, store, CANDLE).collect())
        assert got == [(1704067200000, "7", 5), (1704067260000, "2", 9), (1704067320000, "9", 1)]


def test_compaction_in_place(spark, scratch):
    folder = data_dir("odd")
    store = os.path.join(scratch, "store")
    ST.backfill_comment_store(read_table(spark, folder, "comment_feed"), store)
    before = ST.read_store(spark, store, COMMENT).drop("event_date")
    want = sorted(before.where("id IS NOT NULL").distinct().collect(), key=repr)
    ST.compact_comment_store_in_place(spark, store, os.path.join(scratch, "staging"))
    after = ST.read_store(spark, store, COMMENT).drop("event_date")
    ids = [r.id for r in after.collect()]
    assert len(ids) == len(set(ids))
    # Redelivered comments may differ in votes; one delivery of each id is kept.
    assert set(ids) == {r.id for r in want}
