"""Declared schemas of every stored and landed record.

Schemas are declared once here and passed to every reader and parser, so no
job ever infers a schema from data.
"""

from pyspark.sql import types as T

# A forum comment as the ingest job stores it. created_utc is epoch seconds.
COMMENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("subreddit_id", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("upvotes", T.IntegerType()),
    T.StructField("downvotes", T.IntegerType()),
    T.StructField("over_18", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("submission_id", T.StringType()),
    T.StructField("submission_title", T.StringType()),
])
COMMENT_COLUMNS = [f.name for f in COMMENT.fields]

# A one-minute candle as stored. Times are epoch milliseconds; prices and
# volume stay decimal text at rest so no precision is lost on ingest.
CANDLE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("open_time", T.LongType()),
    T.StructField("open", T.StringType()),
    T.StructField("high", T.StringType()),
    T.StructField("low", T.StringType()),
    T.StructField("close", T.StringType()),
    T.StructField("volume", T.StringType()),
    T.StructField("close_time", T.LongType()),
    T.StructField("num_trade", T.IntegerType()),
])
CANDLE_COLUMNS = [f.name for f in CANDLE.fields]

# A raw comment from the forum client, before flattening.
RAW_COMMENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("author", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("body", T.StringType()),
    T.StructField("subreddit_id", T.StringType()),
    T.StructField("subreddit", T.StructType([T.StructField("display_name", T.StringType())])),
    T.StructField("ups", T.IntegerType()),
    T.StructField("downs", T.IntegerType()),
    T.StructField("over_18", T.BooleanType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("submission", T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
    ])),
])

# One landed exchange poll: the raw JSON response text.
KLINE_POLL = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("response", T.StringType()),
])

# A raw response parsed positionally: an array of candles, each an array of
# mixed numbers and strings kept as their JSON text.
KLINE_RESPONSE = T.ArrayType(T.ArrayType(T.StringType()))

# One trade print.
TRADE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_id", T.LongType()),
    T.StructField("price", T.StringType()),
    T.StructField("qty", T.StringType()),
    T.StructField("trade_time", T.LongType()),
    T.StructField("is_buyer_maker", T.BooleanType()),
])

# One message on a topic, in the layout of Spark's Kafka source.
TOPIC_MESSAGE = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Sentiment word list: kind is 'term', 'modifier' or 'negator'.
LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("weight", T.DecimalType(6, 3)),
])

# Candle message as published on the candle topic (symbol plus 8 fields).
CANDLE_MESSAGE = T.StructType([T.StructField("symbol", T.StringType())] + list(CANDLE.fields[1:]))

TABLE_SCHEMAS = {
    "comment_store": COMMENT,
    "candle_store": CANDLE,
    "comment_feed": RAW_COMMENT,
    "kline_polls": KLINE_POLL,
    "trades": TRADE,
    "topic_messages": TOPIC_MESSAGE,
    "lexicon": LEXICON,
}
