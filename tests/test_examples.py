"""Small worked examples with hand-computed results, including odd rows."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from candlewise.functions.columns import plain_number_text
from candlewise.operators import candles as C
from candlewise.operators import features as FE
from candlewise.operators.comments import flatten_comment
from candlewise.plans import series as S
from candlewise.schemas import CANDLE, COMMENT, LEXICON, RAW_COMMENT

T0 = 1704067200  # 2024-01-01 00:00 UTC, epoch seconds
AS_OF = (T0 + 3600) * 1000

LEXICON_ROWS = [("good", "term", 0.6), ("great", "term", 0.9), ("bad", "term", -0.6), ("slow", "term", -0.2),
                ("worthless", "term", -0.8), ("very", "modifier", 1.5), ("not", "negator", -0.5),
                ("never", "negator", -0.5)]


def lexicon(spark, rows=LEXICON_ROWS):
    from decimal import Decimal
    return spark.createDataFrame([(w, k, Decimal(str(v))) for w, k, v in rows], LEXICON)


def comment(cid, offset, title, body):
    return (cid, "t1_" + cid, "someone", body, "t5_x", "CryptoCurrency", 1, 0, "false", float(T0 + offset),
            "/c/" + cid, "s1", title)


def candle(offset, o, h, l, c, symbol="BTCUSDT", trades=5):
    t = (T0 + offset) * 1000

    def text(v):
        return None if v is None else str(v)

    return (symbol, t, text(o), text(h), text(l), text(c), "1.0", t + 59999, trades)


@pytest.fixture
def example(spark):
    comments = spark.createDataFrame([
        comment("a", 5, "BTC outlook", "bitcoin is good"),
        comment("b", 59, "Bitcoin daily", "wBTC is not good"),
        comment("c", 60, "BTC outlook", "eth is great"),
        comment("d", 130, "BTC outlook", "btc is bad"),
        comment("e", 180, "BTC outlook", "btc moved"),
        comment("f", 200, "BTC outlook", "btc is very great"),
    ], COMMENT)
    candles = spark.createDataFrame([candle(0, 100, 102, 99, 101), candle(60, 101, 103, 100, 100),
                                     candle(180, 100, 101, 98, 100)], CANDLE)
    return candles, comments, lexicon(spark)


def test_scores_follow_lexicon_rules(spark, example):
    from candlewise.operators.sentiment import score_comments
    _, comments, lex = example
    got = {r.id: round(r.polarity, 9) for r in score_comments(comments, lex).collect()}
    assert got == {"a": 0.6, "b": -0.3, "c": 0.9, "d": -0.6, "e": 0.0, "f": 1.0}


def test_join_all_and_any(spark, example):
    candles, comments, lex = example
    rows = S.minute_price_sentiment(candles, comments, lex, AS_OF, hours=2).orderBy("x").collect()
    assert [(round(r.sentiment, 9), r.mention_count) for r in rows] == [(0.15, 2), (0.0, 0), (0.5, 2)]
    rows = S.minute_price_sentiment(candles, comments, lex, AS_OF, hours=2, mode="any").orderBy("x").collect()
    assert [(round(r.sentiment, 9), r.mention_count) for r in rows][1] == (0.9, 1)
    env = C.price_envelope(C.recent_candles(candles, AS_OF, 2)).collect()
    assert [(r.low, r.high) for r in env] == [(98.0, 103.0)]
    dirs = [r.direction for r in C.annotate_candles(C.recent_candles(candles, AS_OF, 2)).orderBy("x").collect()]
    assert dirs == ["up", "down", "unchanged"]


def test_bounds_are_strict(spark, example):
    candles, comments, lex = example
    # as_of exactly on the last candle, lower bound exactly on the first.
    as_of = (T0 + 180) * 1000
    got = [r.x for r in C.recent_candles(candles, as_of, hours=180 / 3600).collect()]
    assert got == [(T0 + 60) * 1000]


def test_input_order_does_not_matter(spark, example):
    candles, comments, lex = example
    a = S.minute_price_sentiment(candles, comments, lex, AS_OF, 2).orderBy("x").collect()
    b = S.minute_price_sentiment(candles.orderBy(F.rand(3)).repartition(3),
                                 comments.orderBy(F.rand(5)).repartition(4), lex, AS_OF, 2).orderBy("x").collect()
    assert a == b


def test_input_status_reports_first_empty(spark, example):
    candles, comments, lex = example
    rows = {r.input: r for r in S.input_status(candles, comments, AS_OF, 2).collect()}
    assert rows["candles"].rows == 3 and rows["comments"].rows == 5 and rows["candles"].first_empty is None
    empty = candles.where("false")
    rows = {r.input: r for r in S.input_status(empty, comments.where("false"), AS_OF, 2).collect()}
    assert rows["candles"].status == "empty" and rows["comments"].first_empty == "candles"


def test_snapshots_and_null_close(spark):
    candles = spark.createDataFrame([candle(0, 1, 2, 1, 2, trades=3), candle(0, 1, 2, 1, 1.5, trades=7),
                                     (None,) * 9, candle(60, 1, 1, 1, None, trades=None)], CANDLE)
    best = C.dedup_snapshots(candles).orderBy("open_time").collect()
    assert [(r.open_time, r.num_trade, r.close) for r in best] == [((T0) * 1000, 7, "1.5"), ((T0 + 60) * 1000, None, None)]
    latest = C.latest_candle(candles).collect()
    assert [(r.open_time, r.num_trade) for r in latest] == [((T0 + 60) * 1000, None)]
    series = S.model_series(candles, spark.createDataFrame([], COMMENT), lexicon(spark), AS_OF, 2).orderBy("pos")
    assert [(r.pos, r.c) for r in series.collect()] == [(1, 1.5), (2, 0.0)]


def test_bad_price_fails_or_nulls(spark):
    bad = spark.createDataFrame([candle(0, "x", 1, 1, 1)], CANDLE)
    with pytest.raises(PySparkException):
        C.recent_candles(bad, AS_OF, 2).collect()
    assert C.type_candles(bad, strict=False).collect()[0].o is None


def test_plain_number_text(spark):
    values = [100.0, 0.000317, 1e-7, 12345678.9, 1e22, 0.1, 2.5e-10, 123.456, 0.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.t for r in df.select(plain_number_text("v").alias("t")).collect()]
    from decimal import Decimal
    want = []
    for v in values:
        s = format(Decimal(repr(v)), "f")
        if "." in s:
            s = s.rstrip("0").rstrip(".")
        want.append(s)
    assert got == want


def _series(spark, closes, sentiments=None, symbol="S"):
    sentiments = sentiments or [0.0] * len(closes)
    rows = [(symbol, 60000 * i, i + 1, float(c), float(s)) for i, (c, s) in enumerate(zip(closes, sentiments))]
    return spark.createDataFrame(rows, "symbol string, x bigint, pos int, c double, sentiment double")


def test_short_series_give_no_windows(spark):
    for n, want in ((12, 0), (13, 1)):
        series = _series(spark, [100 + i for i in range(n)])
        stats = FE.scaler_stats(series)
        assert FE.training_windows(FE.scale_series(series, stats)).count() == want


def test_kline_projection_and_null_author(spark):
    polls = spark.createDataFrame([
        ("BTCUSDT", '[[1704067200000, "100.00", "102.00", "99.00", "101.00", "3.50", 1704067259999, "0", 12, "0", "0", "0"]]'),
        ("BTCUSDT", "[]"), ("BTCUSDT", '{"code": -1, "msg": "made up error for the test"}'), ("BTCUSDT", "[[17040"),
    ], "symbol string, response string")
    rows = C.project_kline(polls).collect()
    assert (rows[0].open_time, rows[0].open, rows[0].close_time, rows[0].num_trade) == \
        (1704067200000, "100.00", 1704067259999, 12)
    assert all(r.open_time is None and r.open is None for r in rows[1:])
    raw = spark.createDataFrame([("x", "t1_x", None, "b", "t5", ("CryptoMarkets",), 1, 0, True, 1.0, "/p",
                                  ("s", "title"))], RAW_COMMENT)
    flat = flatten_comment(raw).collect()[0]
    assert flat.author is None and flat.over_18 == "true" and flat.subreddit == "CryptoMarkets"


def test_symbol_keywords_count_per_symbol(spark):
    comments = spark.createDataFrame([
        comment("g", 5, "BTC and ETH", "btc is good and eth is bad"),
        comment("h", 10, "ETH thread", "eth is great"),
        comment("i", 15, "nothing", "no mention at all"),
    ], COMMENT)
    candles = spark.createDataFrame([candle(0, 1, 1, 1, 1, "BTCUSDT"), candle(0, 2, 2, 2, 2, "ETHUSDT"),
                                     candle(0, 3, 3, 3, 3, "SOLUSDT")], CANDLE)
    patterns = {"BTCUSDT": ("btc", "bitcoin"), "ETHUSDT": ("eth",)}
    rows = {r.symbol: (round(r.sentiment, 9), r.mention_count) for r in
            S.symbol_minute_sentiment(candles, comments, lexicon(spark), AS_OF, 2, patterns).collect()}
    # g counts for both symbols, h only for ETHUSDT, SOLUSDT has no keywords.
    assert rows == {"BTCUSDT": (0.0, 1), "ETHUSDT": (0.45, 2), "SOLUSDT": (0.0, 0)}


def test_session_time_zone_does_not_change_results(spark, example):
    candles, comments, lex = example
    before = S.minute_price_sentiment(candles, comments, lex, AS_OF, 2).orderBy("x").collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Bangkok")
    try:
        after = S.minute_price_sentiment(candles, comments, lex, AS_OF, 2).orderBy("x").collect()
        buckets = [r.bucket for r in S.mention_sentiment(comments, lex, AS_OF, 2).orderBy("bucket").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after
    assert buckets == [T0 * 1000, (T0 + 120) * 1000, (T0 + 180) * 1000]


def test_bad_price_fails_without_ansi_mode(spark):
    bad = spark.createDataFrame([candle(0, "x", 1, 1, 1)], CANDLE)
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(PySparkException):
            C.recent_candles(bad, AS_OF, 2).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
