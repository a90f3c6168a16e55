"""Topic messages that can't be stored completely, with the reason."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from candlewise.functions.columns import decode_value, parse_json
from candlewise.schemas import CANDLE_MESSAGE, COMMENT

TOPICS = {"reddit": COMMENT, "binance": CANDLE_MESSAGE}


def _judged(messages: DataFrame, schema: StructType) -> DataFrame:
    """Adds ``is_object`` and ``bad_fields``, the fields with a value that the schema doesn't take.

    As text, every value but a JSON null can be read. So a field that is there as text
    and missing with its own type has a bad value, and one that is missing in both
    has none. A message with all fields in their own types isn't read as text.
    """
    text = decode_value("value")
    as_text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    typed = messages.withColumn("typed", parse_json(text, schema))
    complete = reduce(and_, [F.col(f"typed.{name}").isNotNull() for name in schema.fieldNames()])
    read = typed.withColumn("complete", complete).withColumn("plain", F.when(~F.col("complete"), parse_json(text, as_text)))
    bad = [F.when(F.col(f"plain.{name}").isNotNull() & F.col(f"typed.{name}").isNull(), F.lit(name)) for name in sorted(schema.fieldNames())]
    return read.select(*messages.columns, (F.col("complete") | F.col("plain").isNotNull()).alias("is_object"), F.array_compact(F.array(*bad)).alias("bad_fields"))


def faulty_messages(messages: DataFrame, topics: Mapping[str, StructType] = TOPICS) -> DataFrame:
    """One row for each message of ``topics`` that ingest can't store completely.

    Returns ``topic, partition, offset, reason, bad_fields, value``. The reason is
    ``no_value``, ``not_object`` for anything but one JSON object, or ``bad_fields``.
    Missing fields, JSON nulls and unknown fields are no fault. The value is as it
    came, so a mended copy can be sent again.
    """
    found = None
    for topic, schema in topics.items():
        own = _judged(messages.where(F.col("topic") == topic).select("topic", "partition", "offset", "value"), schema)
        found = own if found is None else found.unionAll(own)
    reason = (F.when(F.col("value").isNull(), "no_value").when(~F.col("is_object"), "not_object")
              .when(F.size("bad_fields") > 0, "bad_fields"))
    bad = F.when(F.col("is_object"), F.col("bad_fields")).otherwise(F.array().cast("array<string>"))
    # Not a filter on the reason: Spark would move it below the parsing and parse a message again for each field in it.
    fault = F.when(reason.isNotNull(), F.array(F.struct(reason.alias("reason"), bad.alias("bad_fields"))))
    return found.select("topic", "partition", "offset", F.inline(fault), "value")
