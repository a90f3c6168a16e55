"""Trading results and forecast ranges, against plain Python versions."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewise.operators.forecast_ranges import miss_ranges
from candlewise.operators.trading import backtest_trades
from candlewise.plans import jobs
from sample_tables import data_dir


def test_trades_are_followed_across_blocks(spark):
    draw = np.random.default_rng(5)
    series = {"many": 500, "few": 3, "one": 1}
    rows = [(s, 13 + i, bool(draw.random() < 0.5), float(np.exp(0.02 * draw.standard_normal()))) for s, n in series.items() for i in range(n)]
    signals = spark.createDataFrame(rows, "symbol string, pos int, hold boolean, ratio double").repartition(5)
    for block_rows in (7, 1440):
        got = {r.symbol: r for r in backtest_trades(signals, 0.001, block_rows).collect()}
        assert got.keys() == series.keys()
        for symbol, row in got.items():
            value = high = held_value = 1.0
            held, trades, fall = False, 0, 0.0
            for _, _, hold, ratio in (r for r in rows if r[0] == symbol):
                if hold != held:
                    held, trades, value = hold, trades + 1, value * 0.999
                value *= ratio if hold else 1
                held_value *= ratio
                high = max(high, value)
                fall = max(fall, 1 - value / high)
            assert (row.samples, row.trades) == (series[symbol], trades)
            assert np.allclose([row.final_value, row.hold_value, row.max_drawdown], [value, held_value, fall], rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("values", [
    np.random.default_rng(1).standard_normal(30_000), np.random.default_rng(2).integers(-3, 3, 30_000) / 2.0, np.zeros(500), np.arange(21.0), np.array([4.0])])
def test_ranks_of_misses_are_exact(spark, values):
    misses = spark.createDataFrame([("a", 1, float(v), 2.0) for v in values], "symbol string, step int, miss double, naive_miss double").repartition(6)
    row, = miss_ranges(misses).collect()
    n, ordered = len(values), np.sort(values)
    assert (row.samples, row.low, row.high) == (n, ordered[math.ceil(n / 20) - 1], ordered[math.ceil(19 * n / 20) - 1])
    assert math.isclose(row.mse, np.mean(values ** 2), abs_tol=1e-12) and row.naive_mse == 4


def forecasts(pairs):
    """Ten steps with the default model: half the last close, a quarter of the one before and of the last sentiment."""
    pairs, out = list(pairs), []
    for _ in range(10):
        out.append(0.5 * pairs[-1][0] + 0.25 * pairs[-2][0] + 0.25 * pairs[-1][1])
        pairs.append((out[-1], 0.0))
    return np.array(out)


@pytest.mark.parametrize("scale, hours", [("odd", 133), ("sf0.001", 133), ("odd", 0.35)])
def test_ranges_equal_forecasts_from_every_point(spark, scale, hours):
    folder = data_dir(scale)
    series = {}
    scaled = jobs.scaled_features_job(spark, folder, hours=hours).join(jobs.model_series_job(spark, folder, hours=hours).select("symbol", "pos", "x", "c"), ["symbol", "pos", "x"])
    for r in scaled.orderBy("symbol", "pos").collect():
        series.setdefault(r.symbol, []).append(r)
    want = {}
    for symbol, rows in series.items():
        if len(rows) <= 12:
            continue
        closes = np.array([r.c for r in rows])
        lo, width = closes.min(), np.ptp(closes) or 1.0
        misses, naive = [[] for _ in range(10)], [[] for _ in range(10)]
        for p in range(12, len(rows) + 1):
            y = forecasts((r.c_scaled, r.s_scaled) for r in rows[p - 12:p]) * width + lo
            for k, c in enumerate(closes[p:p + 10]):
                misses[k].append(c - y[k])
                naive[k].append(c - closes[p - 1])
        for k in range(10):
            n, m = len(misses[k]), sorted(misses[k])
            bounds = [y[k] + m[math.ceil(n / 20) - 1], y[k] + m[math.ceil(19 * n / 20) - 1], np.mean(np.square(m)), np.mean(np.square(naive[k]))] if n else [None] * 4
            want[symbol, k + 1] = (rows[-1].x + 300_000 * (k + 1), n, [y[k], *bounds])
    got = jobs.forecast_ranges_job(spark, folder, hours=hours).collect()
    assert {(r.symbol, r.step) for r in got} == want.keys() and len(got) == len(want)
    for r in got:
        x, n, numbers = want[r.symbol, r.step]
        assert (r.x, r.samples) == (x, n)
        for a, b in zip((r.y, r.low, r.high, r.mse, r.naive_mse), numbers):
            assert (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)), r
