"""Faulty messages and the test of sentiment's use, against plain Python versions."""

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewise.operators.quarantine import faulty_messages
from candlewise.operators.sentiment_gain import f_tail, sentiment_gain
from candlewise.schemas import CANDLE_MESSAGE, COMMENT, TOPIC_MESSAGE
from candlewise.sources.tables import read_table
from sample_tables import data_dir

FIELDS = {"reddit": COMMENT, "binance": CANDLE_MESSAGE}
# Made up for the test: corrupted message values.
BROKEN = [b'{"id":"a"}', b' {"id":"a"}\n', b'{"id":"a"}]x', b'{"id":"a"}]}', b'{"id":"a"},{}', b'{"id":"a"} {"id":"b"}', b"[1]", b"5", b"", b"{}", b"null",
          b"{'id':'a'}", b'{"id":"a"', b'{"upvotes":"12"}', b'{"upvotes":3000000000,"downvotes":null}', b'{"upvotes":1.5,"created_utc":"x","other":[1]}',
          b'{"created_utc":17,"over_18":true,"id":{"a":1}}', None]


def expected(topic, value):
    """Reason and bad fields by Python's own parser."""
    if value is None:
        return "no_value", []
    try:
        found = json.loads(value)
    except ValueError:
        found = None
    if not isinstance(found, dict):
        return "not_object", []
    takes = {"string": lambda v: True, "int": lambda v: type(v) is int and abs(v) < 2**31, "bigint": lambda v: type(v) is int,
             "double": lambda v: type(v) in (int, float)}
    bad = [f.name for f in FIELDS[topic].fields if found.get(f.name) is not None and not takes[f.dataType.simpleString()](found[f.name])]
    return ("bad_fields", sorted(bad)) if bad else None


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "made"])
def test_every_faulty_message_is_named(spark, scale):
    if scale == "made":
        messages = spark.createDataFrame([("reddit", 0, i, None, None, v) for i, v in enumerate(BROKEN)], TOPIC_MESSAGE)
    else:
        messages = read_table(spark, data_dir(scale), "topic_messages")
    want = {}
    for m in messages.collect():
        if fault := expected(m.topic, m.value):
            want[m.topic, m.partition, m.offset] = (*fault, m.value)
    rows = faulty_messages(messages).collect()
    assert {(r.topic, r.partition, r.offset): (r.reason, r.bad_fields, r.value) for r in rows} == want and len(rows) == len(want) > 0


def test_a_search_for_faults_parses_a_message_at_most_twice(spark):
    faulty = faulty_messages(read_table(spark, data_dir("odd"), "topic_messages"))
    steps = faulty._jdf.queryExecution().executedPlan().toString().splitlines()
    parsing = [step for step in steps if "from_json" in step]
    # Once with the fields' own types and once as text, for each of the two topics.
    assert len(parsing) == 4 and not any("Filter" in step for step in parsing)


def plain_tail(f, a, b, steps=200_000):
    """Area of the beta density beyond the value, by the trapezoid rule."""
    x = np.linspace(0, b / (b + a * f), steps + 1)[1:]
    density = np.exp((b / 2 - 1) * np.log(x) + (a / 2 - 1) * np.log1p(-np.minimum(x, 1 - 1e-12))
                     + math.lgamma((a + b) / 2) - math.lgamma(a / 2) - math.lgamma(b / 2))
    return float(np.trapezoid(density, x))


def test_tail_of_the_f_distribution(spark):
    cases = [(f, free) for f in (0.1, 0.9, 1.0, 1.7, 4.0) for free in (5, 40, 7000)]
    rows = spark.createDataFrame(cases, "f double, free bigint").select("f", "free", f_tail(F.col("f"), F.col("free"), 12).alias("p")).collect()
    for f, free, p in rows:
        assert math.isclose(p, plain_tail(f, 12, free), rel_tol=1e-3, abs_tol=1e-9), (f, free)
    assert spark.range(1).select(f_tail(F.lit(0.0), F.lit(9), 12)).first()[0] == 1.0


def test_sentiment_gain_equals_least_squares(spark):
    draw = np.random.default_rng(3)

    def windows(symbol, n, sentiment, weight):
        closes, moods = draw.random((n, 12)), sentiment(draw.random((n, 12)))
        labels = 0.7 * closes[:, -1] + weight * moods[:, -1] + 0.01 * draw.standard_normal(n)
        return [(symbol, np.stack([c, m], axis=1).tolist(), float(y)) for c, m, y in zip(closes, moods, labels)]

    rows = (windows("helps", 300, lambda m: m, 0.1) + windows("idle", 300, lambda m: m, 0.0) + windows("silent", 60, lambda m: 0 * m, 0.0)
            + windows("few", 25, lambda m: m, 0.0) + windows("repeated", 90, lambda m: np.repeat(m[:, :1], 12, axis=1), 0.1)
            + [("exact", w, w[-1][0]) for _, w, _ in windows("", 60, lambda m: m, 0.0)])
    got = {r.symbol: r for r in sentiment_gain(spark.createDataFrame(rows, "symbol string, features array<array<double>>, label double")).collect()}
    assert got.keys() == {"helps", "idle", "silent", "repeated", "exact"}
    for symbol, row in got.items():
        x = np.array([w for s, w, _ in rows if s == symbol])
        y = np.array([v for s, _, v in rows if s == symbol])
        errors = []
        for inputs in (x[:, :, 0], x.reshape(len(x), 24)):
            inputs = np.hstack([inputs, np.ones((len(x), 1))])
            errors.append(np.mean((inputs @ np.linalg.lstsq(inputs, y, rcond=None)[0] - y) ** 2))
        assert np.allclose([row.mse_price, row.mse_both], errors, rtol=1e-6, atol=1e-12)
        if row.f is not None:
            assert math.isclose(row.p_value, plain_tail(row.f, 12, len(x) - 25), rel_tol=1e-3, abs_tol=1e-6)
    assert got["helps"].p_value < 1e-6 < 0.001 < got["idle"].p_value and got["repeated"].p_value < 0.05
    assert [got[s].f for s in ("silent", "exact")] == [None, None] and got["exact"].mse_both == 0
