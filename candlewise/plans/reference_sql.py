"""Reference SQL for the batch jobs, in DuckDB's dialect.

Each statement states what a job returns, written independently of the
DataFrame code, over the stored tables registered as views under their own
names, with the default report time (2024-05-12 00:00 UTC) and a 133-hour
look-back. The tests compare each job's rows with these.
"""

AS_OF_MS = 1715472000000
LO_MS = AS_OF_MS - 133 * 3600000

# ASCII-case-insensitive match of 'btc' or 'bitcoin'.
BTC = "'[bB][tT][cC]|[bB][iI][tT][cC][oO][iI][nN]'"

RECENT_CANDLES = f"""
SELECT symbol, open_time AS x, CAST(open AS DOUBLE) AS o, CAST(high AS DOUBLE) AS h,
       CAST(low AS DOUBLE) AS l, CAST(close AS DOUBLE) AS c, volume,
       open_time - (open_time % 60000) AS bucket
FROM candle_store
WHERE open_time > {LO_MS} AND open_time < {AS_OF_MS}
"""

COMMENT_COLS = ("id, name, author, body, subreddit_id, subreddit, upvotes, downvotes, over_18, "
                "created_utc, permalink, submission_id, submission_title")

IN_RANGE_COMMENTS = f"""
SELECT * FROM comment_store
WHERE created_utc > {LO_MS} / 1000.0 AND created_utc < {AS_OF_MS} / 1000.0
"""

MENTION_COMMENTS = f"""
SELECT {COMMENT_COLS} FROM ({IN_RANGE_COMMENTS}) r
WHERE coalesce(regexp_matches(body, {BTC}), false) AND coalesce(regexp_matches(submission_title, {BTC}), false)
"""

MENTION_COMMENTS_ANY = f"""
SELECT {COMMENT_COLS} FROM ({IN_RANGE_COMMENTS}) r
WHERE coalesce(regexp_matches(body, {BTC}), false) OR coalesce(regexp_matches(submission_title, {BTC}), false)
"""


def _text_scores(texts: str) -> str:
    """Polarity of each distinct ``text`` of the relation ``texts`` (a subquery)."""
    return f"""
(WITH t AS (SELECT text, row_number() OVER () AS tid FROM (SELECT DISTINCT text FROM ({texts}) q) d),
 tok AS (SELECT tid, unnest(regexp_extract_all(lower(text), '[a-z]+')) AS tok,
                generate_subscripts(regexp_extract_all(lower(text), '[a-z]+'), 1) AS pos FROM t),
 lx AS (SELECT word, kind, CAST(weight AS DOUBLE) AS w FROM lexicon),
 tk AS (SELECT tok.tid, tok.pos, lx.kind, lx.w FROM tok LEFT JOIN lx ON lx.word = tok.tok),
 ctx AS (SELECT tid, pos, kind, w,
                lag(kind, 1) OVER (PARTITION BY tid ORDER BY pos) AS k1,
                lag(w, 1) OVER (PARTITION BY tid ORDER BY pos) AS w1,
                lag(kind, 2) OVER (PARTITION BY tid ORDER BY pos) AS k2,
                lag(w, 2) OVER (PARTITION BY tid ORDER BY pos) AS w2 FROM tk),
 sc AS (SELECT tid,
               CASE WHEN k1 = 'modifier' THEN least(greatest(w * w1, -1.0), 1.0) ELSE w END
               * CASE WHEN k1 = 'modifier' THEN (CASE WHEN k2 = 'negator' THEN w2 ELSE 1.0 END)
                      ELSE (CASE WHEN k1 = 'negator' THEN w1 ELSE 1.0 END) END AS s
        FROM ctx WHERE kind = 'term')
 SELECT t.text, coalesce(avg(sc.s), 0.0) AS polarity FROM t LEFT JOIN sc ON sc.tid = t.tid GROUP BY t.tid, t.text)
"""


SCORE_COMMENTS = f"""
WITH c AS (SELECT DISTINCT id, concat_ws(' ', submission_title, body) AS text
           FROM comment_store WHERE id IS NOT NULL)
SELECT c.id, s.polarity FROM c JOIN {_text_scores("SELECT text FROM c")} s ON s.text = c.text
"""


def _minute_sentiment(mentions: str) -> str:
    return f"""
(WITH m AS (SELECT created_utc, concat_ws(' ', submission_title, body) AS text FROM ({mentions}) q)
 SELECT CAST(floor(m.created_utc / 60) * 60000 AS BIGINT) AS bucket,
        avg(s.polarity) AS sentiment, count(*) AS mention_count
 FROM m JOIN {_text_scores("SELECT text FROM m")} s ON s.text = m.text
 GROUP BY 1)
"""


MINUTE_SENTIMENT = f"SELECT * FROM {_minute_sentiment(MENTION_COMMENTS)} ms"

COMMUNITY_MINUTE_SENTIMENT = f"""
WITH m AS (SELECT subreddit, created_utc, concat_ws(' ', submission_title, body) AS text
           FROM ({MENTION_COMMENTS}) q)
SELECT m.subreddit, CAST(floor(m.created_utc / 60) * 60000 AS BIGINT) AS bucket,
       avg(s.polarity) AS sentiment, count(*) AS mention_count
FROM m JOIN {_text_scores("SELECT text FROM m")} s ON s.text = m.text
GROUP BY 1, 2
"""


def _joined(candles: str, sentiment: str) -> str:
    return f"""
SELECT rc.symbol, rc.x, coalesce(rc.o, 0.0) AS o, coalesce(rc.h, 0.0) AS h, coalesce(rc.l, 0.0) AS l,
       coalesce(rc.c, 0.0) AS c, rc.volume, coalesce(ms.sentiment, 0.0) AS sentiment,
       coalesce(ms.mention_count, 0) AS mention_count
FROM ({candles}) rc LEFT JOIN {sentiment} ms ON ms.bucket = rc.bucket
"""


MINUTE_PRICE_SENTIMENT = _joined(RECENT_CANDLES, _minute_sentiment(MENTION_COMMENTS))
MINUTE_PRICE_SENTIMENT_ANY = _joined(RECENT_CANDLES, _minute_sentiment(MENTION_COMMENTS_ANY))

SYMBOL_MINUTE_SENTIMENT = f"""
WITH j AS ({MINUTE_PRICE_SENTIMENT})
SELECT symbol, x, o, h, l, c, volume,
       CASE WHEN symbol = 'BTCUSDT' THEN sentiment ELSE 0.0 END AS sentiment,
       CASE WHEN symbol = 'BTCUSDT' THEN mention_count ELSE 0 END AS mention_count
FROM j
"""

INPUT_STATUS = f"""
WITH n AS (SELECT (SELECT count(*) FROM ({RECENT_CANDLES}) a) AS candles,
                  (SELECT count(*) FROM ({MENTION_COMMENTS}) b) AS comments),
f AS (SELECT candles, comments,
             CASE WHEN candles = 0 THEN 'candles' WHEN comments = 0 THEN 'comments' END AS first_empty FROM n)
SELECT 'candles' AS input, candles AS rows, CASE WHEN candles > 0 THEN 'ok' ELSE 'empty' END AS status,
       first_empty FROM f
UNION ALL
SELECT 'comments', comments, CASE WHEN comments > 0 THEN 'ok' ELSE 'empty' END, first_empty FROM f
"""

PRICE_ENVELOPE = f"""
SELECT symbol, min(coalesce(l, 0.0)) AS low, max(coalesce(h, 0.0)) AS high
FROM ({RECENT_CANDLES}) rc GROUP BY symbol
"""

SERIES_EXTENT = f"""
SELECT symbol, min(x) AS first_x, max(x) AS last_x, count(*) AS candles
FROM ({RECENT_CANDLES}) rc GROUP BY symbol
"""

# Order of snapshots of one minute: most trades, then larger volume, then the row's fields.
TIE = ("num_trade DESC NULLS LAST, TRY_CAST(volume AS DOUBLE) DESC NULLS LAST, TRY_CAST(close AS DOUBLE) DESC NULLS LAST, open DESC NULLS LAST, "
       "high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST, "
       "close_time DESC NULLS LAST")

CANDLE_COLS = "symbol, open_time, open, high, low, close, volume, close_time, num_trade"

DEDUP_CANDLE_SNAPSHOTS = f"""
SELECT {CANDLE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, open_time ORDER BY {TIE}) AS rn
  FROM candle_store WHERE symbol IS NOT NULL AND open_time IS NOT NULL) t
WHERE rn = 1
"""

LATEST_CANDLE = f"""
SELECT {CANDLE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC, {TIE}) AS rn
  FROM candle_store WHERE symbol IS NOT NULL AND open_time IS NOT NULL) t
WHERE rn = 1
"""

BUILD_CANDLES = """
WITH t AS (SELECT DISTINCT symbol, trade_id, CAST(price AS DECIMAL(24, 8)) AS price,
                  CAST(qty AS DECIMAL(24, 8)) AS qty, trade_time,
                  trade_time - (trade_time % 60000) AS open_time FROM trades)
SELECT symbol, open_time,
       arg_min(price, (trade_time, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (trade_time, trade_id)) AS close, CAST(sum(qty) AS DECIMAL(38, 8)) AS volume,
       open_time + 59999 AS close_time, CAST(count(*) AS INTEGER) AS num_trade
FROM t GROUP BY symbol, open_time
"""

COMPACT_COMMENT_STORE = f"SELECT DISTINCT {COMMENT_COLS} FROM comment_store WHERE id IS NOT NULL"

MODEL_SERIES = f"""
WITH best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, open_time ORDER BY {TIE}) AS rn
    FROM candle_store
    WHERE symbol IS NOT NULL AND open_time > {LO_MS} AND open_time < {AS_OF_MS}) t WHERE rn = 1),
typed AS (
  SELECT symbol, open_time AS x, CAST(open AS DOUBLE) AS o, CAST(high AS DOUBLE) AS h,
         CAST(low AS DOUBLE) AS l, CAST(close AS DOUBLE) AS c, volume,
         open_time - (open_time % 60000) AS bucket FROM best),
j AS ({_joined("SELECT * FROM typed", _minute_sentiment(MENTION_COMMENTS))})
SELECT symbol, x, CAST(row_number() OVER (PARTITION BY symbol ORDER BY x) AS INTEGER) AS pos,
       o, h, l, c, volume, sentiment, mention_count FROM j
"""

SCALER_STATS = f"""
SELECT symbol, min(c) AS c_min, max(c) AS c_max, min(sentiment) AS s_min, max(sentiment) AS s_max
FROM ({MODEL_SERIES}) ms GROUP BY symbol
"""

SCALED = f"""
WITH ms AS ({MODEL_SERIES}),
st AS (SELECT symbol, min(c) AS c_min, max(c) AS c_max, min(sentiment) AS s_min, max(sentiment) AS s_max
       FROM ms GROUP BY symbol)
SELECT ms.symbol, ms.x, ms.pos, ms.c, st.c_min, st.c_max, st.s_min, st.s_max,
       (ms.c - st.c_min) / CASE WHEN st.c_max - st.c_min = 0 THEN 1.0 ELSE st.c_max - st.c_min END AS c_scaled,
       (ms.sentiment - st.s_min) / CASE WHEN st.s_max - st.s_min = 0 THEN 1.0 ELSE st.s_max - st.s_min END
         AS s_scaled
FROM ms JOIN st USING (symbol)
"""

SCALED_FEATURES = f"SELECT symbol, x, pos, c_scaled, s_scaled FROM ({SCALED}) s"

TRAINING_WINDOWS = f"""
SELECT symbol, x, features, label, actual FROM (
  SELECT symbol, x, pos,
         list([c_scaled, s_scaled]) OVER (PARTITION BY symbol ORDER BY pos
                                          ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS features,
         c_scaled AS label, c AS actual
  FROM ({SCALED}) s) w
WHERE pos > 12
"""

SEED_WINDOW = f"""
WITH s AS ({SCALED}),
n AS (SELECT symbol, max(pos) AS n FROM s GROUP BY symbol)
SELECT s.symbol, max(s.x) AS last_x, list([s.c_scaled, s.s_scaled] ORDER BY s.pos) AS seed
FROM s JOIN n USING (symbol)
WHERE n.n >= 12 AND s.pos > n.n - 12
GROUP BY s.symbol
"""

# The fixed linear model: 0.5 * close[t-1] + 0.25 * close[t-2] + 0.25 * sentiment[t-1].
_FIXED_PRED = "(0.5 * features[12][1] + 0.25 * features[11][1] + 0.25 * features[12][2])"

EVALUATE_SAVED_MODEL = f"""
WITH w AS ({TRAINING_WINDOWS}),
st AS (SELECT DISTINCT symbol, c_min, c_max FROM ({SCALED}) s),
f AS (SELECT w.symbol, w.actual,
             {_FIXED_PRED} * CASE WHEN st.c_max - st.c_min = 0 THEN 1.0 ELSE st.c_max - st.c_min END
             + st.c_min AS fitted
      FROM w JOIN st USING (symbol))
SELECT symbol, count(*) AS samples, avg((actual - fitted) * (actual - fitted)) AS mse,
       avg(abs(actual - fitted) / greatest(abs(actual), 2.220446049250313e-16)) AS mape
FROM f GROUP BY symbol
"""

FORECAST_WITH_SAVED_MODEL = f"""
WITH RECURSIVE s AS ({SCALED}),
n AS (SELECT symbol, max(pos) AS n, max(x) AS last_x, any_value(c_min) AS c_min, any_value(c_max) AS c_max
      FROM s GROUP BY symbol HAVING max(pos) > 12),
seed AS (SELECT s.symbol, list(s.c_scaled ORDER BY s.pos) AS cs, list(s.s_scaled ORDER BY s.pos) AS ss
         FROM s JOIN n USING (symbol) WHERE s.pos > n.n - 12 GROUP BY s.symbol),
r(symbol, step, cs, ss, p) AS (
  SELECT symbol, 1, cs, ss, 0.5 * cs[12] + 0.25 * cs[11] + 0.25 * ss[12] FROM seed
  UNION ALL
  SELECT symbol, step + 1, list_append(cs[2:12], p), list_append(ss[2:12], 0.0),
         0.5 * p + 0.25 * cs[12] + 0.25 * 0.0
  FROM r WHERE step < 10)
SELECT r.symbol, CAST(r.step AS INTEGER) AS step, n.last_x + r.step * 300000 AS x,
       r.p * CASE WHEN n.c_max - n.c_min = 0 THEN 1.0 ELSE n.c_max - n.c_min END + n.c_min AS y
FROM r JOIN n USING (symbol)
"""

ALL_MENTIONS = f"""
SELECT {COMMENT_COLS} FROM comment_store
WHERE created_utc IS NOT NULL
  AND coalesce(regexp_matches(body, {BTC}), false) AND coalesce(regexp_matches(submission_title, {BTC}), false)
"""

HISTORY_CANDLES = f"""
SELECT symbol, open_time AS x, CAST(open AS DOUBLE) AS o, CAST(high AS DOUBLE) AS h, CAST(low AS DOUBLE) AS l,
       CAST(close AS DOUBLE) AS c, volume, open_time - (open_time % 60000) AS bucket
FROM ({DEDUP_CANDLE_SNAPSHOTS}) d
"""

PRICE_SENTIMENT_HISTORY = _joined(HISTORY_CANDLES, _minute_sentiment(ALL_MENTIONS))

STREAM_MINUTE_SENTIMENT = f"SELECT * FROM {_minute_sentiment(ALL_MENTIONS)} ms"

STREAM_SCORE_COMMENTS = f"""
WITH c AS (SELECT id, created_utc, concat_ws(' ', submission_title, body) AS text
           FROM comment_store WHERE id IS NOT NULL)
SELECT c.id, c.created_utc, s.polarity FROM c JOIN {_text_scores("SELECT text FROM c")} s ON s.text = c.text
"""

COMMUNITIES_SQL = "('cryptocurrency', 'cryptomoonshots', 'cryptomarkets', 'cryptocurrencyico')"

BACKFILL_COMMENT_STORE = f"""
SELECT id, name, author.name AS author, body, subreddit_id, subreddit.display_name AS subreddit,
       ups AS upvotes, downs AS downvotes,
       CASE WHEN over_18 THEN 'true' WHEN NOT over_18 THEN 'false' END AS over_18,
       created_utc, permalink, submission.id AS submission_id, submission.title AS submission_title
FROM comment_feed
WHERE lower(subreddit.display_name) IN {COMMUNITIES_SQL} AND created_utc > 1714953600.0
"""

POLL_CANDLES = """
SELECT symbol, polled_at,
       TRY_CAST(json_extract_string(r, '$[0][0]') AS BIGINT) AS open_time,
       json_extract_string(r, '$[0][1]') AS open, json_extract_string(r, '$[0][2]') AS high,
       json_extract_string(r, '$[0][3]') AS low, json_extract_string(r, '$[0][4]') AS close,
       json_extract_string(r, '$[0][5]') AS volume,
       TRY_CAST(json_extract_string(r, '$[0][6]') AS BIGINT) AS close_time,
       TRY_CAST(json_extract_string(r, '$[0][8]') AS INTEGER) AS num_trade
FROM (SELECT symbol, polled_at, CASE WHEN json_valid(response) THEN response END AS r FROM kline_polls) p
"""

_TIE_AFTER_TRADES = TIE.split(", ", 1)[1]

BACKFILL_CANDLE_STORE = f"""
SELECT {CANDLE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, open_time
                               ORDER BY num_trade DESC NULLS LAST, polled_at DESC, {_TIE_AFTER_TRADES}) AS rn
  FROM ({POLL_CANDLES}) k WHERE symbol IS NOT NULL AND open_time IS NOT NULL) t
WHERE rn = 1
"""

UPSERT_CANDLE_STORE = f"""
WITH u AS (
  SELECT {CANDLE_COLS}, 1 AS is_new, polled_at AS polled FROM ({POLL_CANDLES}) k
  WHERE symbol IS NOT NULL AND open_time IS NOT NULL
  UNION ALL
  SELECT {CANDLE_COLS}, 0, NULL FROM candle_store WHERE symbol IS NOT NULL AND open_time IS NOT NULL)
SELECT {CANDLE_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, open_time
                               ORDER BY num_trade DESC NULLS LAST, is_new DESC, polled DESC NULLS LAST,
                                        {_TIE_AFTER_TRADES}) AS rn
  FROM u) t
WHERE rn = 1
"""

RUN_INGEST = """
SELECT topic, count(*) AS stored_rows,
       sum(CASE WHEN value IS NULL THEN 1 WHEN NOT json_valid(decode(value)) THEN 1
                WHEN json_type(decode(value)) <> 'OBJECT' THEN 1 ELSE 0 END) AS all_null_rows
FROM topic_messages WHERE topic IN ('reddit', 'binance') GROUP BY topic
"""

REPAIR_CANDLE_GAPS = f"""
WITH usable AS (
  SELECT symbol, open_time - open_time % 60000 AS open_time, TRY_CAST(open AS DECIMAL(24,8)) AS open, TRY_CAST(high AS DECIMAL(24,8)) AS high,
         TRY_CAST(low AS DECIMAL(24,8)) AS low, TRY_CAST(close AS DECIMAL(24,8)) AS close, TRY_CAST(volume AS DECIMAL(38,8)) AS volume, num_trade
  FROM candle_store WHERE open_time > {LO_MS} AND open_time < {AS_OF_MS}),
stored AS (
  SELECT * FROM usable WHERE symbol IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY num_trade DESC NULLS LAST, volume DESC NULLS LAST, close DESC,
                             open DESC, high DESC, low DESC) = 1),
minutes AS (SELECT symbol, unnest(range(min(open_time), max(open_time) + 1, 60000)) AS open_time FROM stored GROUP BY symbol),
found AS (
  SELECT m.symbol, m.open_time, coalesce(s.open, t.open) AS open, coalesce(s.high, t.high) AS high, coalesce(s.low, t.low) AS low,
         coalesce(s.close, t.close) AS close, CASE WHEN s.symbol IS NOT NULL THEN s.volume ELSE t.volume END AS volume,
         CASE WHEN s.symbol IS NOT NULL THEN s.num_trade ELSE t.num_trade END AS num_trade,
         CASE WHEN s.symbol IS NOT NULL THEN 'stored' WHEN t.symbol IS NOT NULL THEN 'trades' ELSE 'carried' END AS source
  FROM minutes m LEFT JOIN stored s USING (symbol, open_time) LEFT JOIN ({BUILD_CANDLES}) t USING (symbol, open_time)),
filled AS (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY open_time) AS carried FROM found)
SELECT symbol, open_time, coalesce(open, carried) AS open, coalesce(high, carried) AS high, coalesce(low, carried) AS low,
       coalesce(close, carried) AS close, CASE WHEN source = 'carried' THEN 0 ELSE volume END AS volume,
       CASE WHEN source = 'carried' THEN 0 ELSE num_trade END AS num_trade, source
FROM filled
"""

SENTIMENT_LEAD_LAG = f"""
WITH series AS ({MODEL_SERIES}),
returns AS (SELECT a.symbol, a.x, ln(a.c / b.c) AS value FROM series a JOIN series b ON b.symbol = a.symbol AND b.x = a.x - 60000
            WHERE a.c > 0 AND b.c > 0),
lags AS (SELECT symbol, unnest(range(-60, 61)) AS lag FROM (SELECT DISTINCT symbol FROM series) s),
pairs AS (SELECT l.symbol, l.lag, s.sentiment, r.value FROM lags l JOIN series s ON s.symbol = l.symbol AND s.mention_count > 0
          JOIN returns r ON r.symbol = l.symbol AND r.x = s.x + l.lag * 60000),
sums AS (SELECT symbol, lag, count(*) AS pairs, CASE WHEN count(*) >= 3 AND max(sentiment) - min(sentiment) >= 1e-12
                AND max(value) - min(value) >= 1e-12 THEN corr(sentiment, value) END AS correlation FROM pairs GROUP BY symbol, lag)
SELECT symbol, CAST(lag AS INTEGER) AS lag, coalesce(pairs, 0) AS pairs, correlation FROM lags LEFT JOIN sums USING (symbol, lag)
"""

_SCORED_MENTIONS = f"""
WITH m AS (SELECT created_utc, concat_ws(' ', submission_title, body) AS text FROM ({ALL_MENTIONS}) q)
SELECT m.created_utc, s.polarity FROM m JOIN {_text_scores("SELECT text FROM m")} s ON s.text = m.text
"""

ROLLUP_PRICE_SENTIMENT = f"""
WITH candles AS (SELECT symbol, open_time, CAST(open AS DECIMAL(24,8)) AS o, CAST(high AS DECIMAL(24,8)) AS h, CAST(low AS DECIMAL(24,8)) AS l,
                        CAST(close AS DECIMAL(24,8)) AS c, CAST(volume AS DECIMAL(24,8)) AS v, num_trade FROM ({DEDUP_CANDLE_SNAPSHOTS}) d),
widths AS (SELECT unnest([300000, 3600000, 86400000]) AS width_ms),
scored AS ({_SCORED_MENTIONS}),
mood AS (SELECT width_ms, CAST(floor(created_utc * 1000 / width_ms) * width_ms AS BIGINT) AS bucket, avg(polarity) AS sentiment, count(*) AS mention_count
         FROM scored, widths GROUP BY 1, 2),
bars AS (SELECT symbol, width_ms, open_time - open_time % width_ms AS bucket, count(*) AS candles,
                arg_min(o, open_time) FILTER (o IS NOT NULL) AS o, max(h) AS h, min(l) AS l, arg_max(c, open_time) FILTER (c IS NOT NULL) AS c,
                sum(v) AS volume, sum(num_trade) AS num_trade FROM candles, widths GROUP BY 1, 2, 3)
SELECT symbol, width_ms, bucket, candles, o, h, l, c, volume, CAST(num_trade AS BIGINT) AS num_trade, coalesce(sentiment, 0.0) AS sentiment,
       coalesce(mention_count, 0) AS mention_count
FROM bars LEFT JOIN mood USING (width_ms, bucket)
"""

SUGGEST_LEXICON_WORDS = f"""
WITH scored AS (SELECT DISTINCT c.id, concat_ws(' ', c.submission_title, c.body) AS text, p.polarity
                FROM comment_store c JOIN ({SCORE_COMMENTS}) p ON p.id = c.id),
words AS (SELECT DISTINCT id, polarity, unnest(regexp_extract_all(lower(text), '[a-z]+')) AS word FROM scored)
SELECT word, count(*) AS comments, avg(polarity) AS weight FROM words
WHERE id IN (SELECT id FROM words WHERE word IN (SELECT word FROM lexicon WHERE kind = 'term')) AND word NOT IN (SELECT word FROM lexicon)
GROUP BY word
"""

EXPORT_DASHBOARD = f"""
WITH series AS ({MODEL_SERIES}), windows AS ({TRAINING_WINDOWS}),
stats AS (SELECT symbol, min(c) AS lo, CASE WHEN max(c) = min(c) THEN 1.0 ELSE max(c) - min(c) END AS width FROM series GROUP BY symbol)
SELECT symbol, 'candles' AS series, x, CAST(NULL AS DOUBLE) AS y, o, h, l, c, volume FROM series
UNION ALL SELECT symbol, 'sentiment', x, sentiment, NULL, NULL, NULL, NULL, NULL FROM series
UNION ALL SELECT w.symbol, 'fitted', w.x, {_FIXED_PRED} * width + lo, NULL, NULL, NULL, NULL, NULL FROM windows w JOIN stats USING (symbol)
UNION ALL SELECT symbol, 'forecast', x, y, NULL, NULL, NULL, NULL, NULL FROM ({FORECAST_WITH_SAVED_MODEL}) f
"""

BACKTEST_TRADES = f"""
WITH series AS ({MODEL_SERIES}), windows AS ({TRAINING_WINDOWS}),
signals AS (SELECT w.symbol, w.x, {_FIXED_PRED} > features[12][1] + 1e-12 AS hold, CASE WHEN c > 0 AND before > 0 THEN c / before ELSE 1 END AS ratio
            FROM windows w JOIN (SELECT symbol, x, c, lag(c) OVER (PARTITION BY symbol ORDER BY x) AS before FROM series) s ON s.symbol = w.symbol AND s.x = w.x),
changes AS (SELECT *, hold <> lag(hold, 1, false) OVER (PARTITION BY symbol ORDER BY x) AS changed FROM signals),
vals AS (SELECT *, exp(sum(ln(CASE WHEN changed THEN 0.999 ELSE 1.0 END * CASE WHEN hold THEN ratio ELSE 1 END)) OVER (PARTITION BY symbol ORDER BY x)) AS value
         FROM changes),
highs AS (SELECT *, greatest(1, max(value) OVER (PARTITION BY symbol ORDER BY x)) AS high FROM vals)
SELECT symbol, count(*) AS samples, count(*) FILTER (changed) AS trades, arg_max(value, x) AS final_value, exp(sum(ln(ratio))) AS hold_value,
       max(1 - value / high) AS max_drawdown
FROM highs GROUP BY symbol
"""

EXPLAIN_PRICE_MOVES = f"""
WITH hours AS (SELECT symbol, bucket AS hour, CAST(c AS DOUBLE) / CAST(o AS DOUBLE) - 1 AS move FROM ({ROLLUP_PRICE_SENTIMENT}) r
               WHERE width_ms = 3600000 AND o > 0 AND c IS NOT NULL),
moves AS (SELECT * FROM hours QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY abs(move) DESC, hour) <= 10),
written AS (SELECT DISTINCT id, submission_id, submission_title, CAST(floor(created_utc / 3600) * 3600000 AS BIGINT) AS hour
            FROM comment_store WHERE id IS NOT NULL AND submission_id IS NOT NULL),
threads AS (SELECT hour, submission_id, max(submission_title) AS title, count(*) AS comments, avg(polarity) AS sentiment
            FROM written JOIN ({SCORE_COMMENTS}) p USING (id) GROUP BY hour, submission_id),
discussed AS (SELECT * FROM threads QUALIFY row_number() OVER (PARTITION BY hour ORDER BY comments DESC, submission_id) <= 5)
SELECT symbol, hour, move, submission_id, title, comments, sentiment FROM moves JOIN discussed USING (hour)
"""

QUERIES = {
    "recent_candles": RECENT_CANDLES,
    "mention_comments": MENTION_COMMENTS,
    "mention_comments_any": MENTION_COMMENTS_ANY,
    "score_comments": SCORE_COMMENTS,
    "minute_sentiment": MINUTE_SENTIMENT,
    "community_minute_sentiment": COMMUNITY_MINUTE_SENTIMENT,
    "minute_price_sentiment": MINUTE_PRICE_SENTIMENT,
    "minute_price_sentiment_any": MINUTE_PRICE_SENTIMENT_ANY,
    "symbol_minute_sentiment": SYMBOL_MINUTE_SENTIMENT,
    "input_status": INPUT_STATUS,
    "price_envelope": PRICE_ENVELOPE,
    "series_extent": SERIES_EXTENT,
    "dedup_candle_snapshots": DEDUP_CANDLE_SNAPSHOTS,
    "latest_candle": LATEST_CANDLE,
    "build_candles": BUILD_CANDLES,
    "compact_comment_store": COMPACT_COMMENT_STORE,
    "model_series": MODEL_SERIES,
    "scaler_stats": SCALER_STATS,
    "scaled_features": SCALED_FEATURES,
    "training_windows": TRAINING_WINDOWS,
    "seed_window": SEED_WINDOW,
    "evaluate_saved_model": EVALUATE_SAVED_MODEL,
    "forecast_with_saved_model": FORECAST_WITH_SAVED_MODEL,
    "price_sentiment_history": PRICE_SENTIMENT_HISTORY,
    "backfill_comment_store": BACKFILL_COMMENT_STORE,
    "backfill_candle_store": BACKFILL_CANDLE_STORE,
    "upsert_candle_store": UPSERT_CANDLE_STORE,
    "repair_candle_gaps": REPAIR_CANDLE_GAPS,
    "sentiment_lead_lag": SENTIMENT_LEAD_LAG,
    "rollup_price_sentiment": ROLLUP_PRICE_SENTIMENT,
    "suggest_lexicon_words": SUGGEST_LEXICON_WORDS,
    "export_dashboard": EXPORT_DASHBOARD,
    "backtest_trades": BACKTEST_TRADES,
    "explain_price_moves": EXPLAIN_PRICE_MOVES,
}
