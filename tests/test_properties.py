"""Properties and brute-force checks of operators without a SQL statement."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlewise.functions.columns import comment_text
from candlewise.operators import features as FE
from candlewise.operators.ordering import lookback_arrays, with_positions
from candlewise.operators.sentiment import score_texts_by_join, with_polarity
from candlewise.sources.tables import read_table
from sample_tables import data_dir


def test_join_scoring_equals_inline_scoring(spark):
    folder = data_dir("odd")
    comments = read_table(spark, folder, "comment_store").where(F.col("id").isNotNull())
    lexicon = read_table(spark, folder, "lexicon")
    inline = with_polarity(comments.select("id", "submission_title", "body"), lexicon)
    joined = score_texts_by_join(comments.select("id", comment_text().alias("text")), lexicon, "text")
    a = {r.id: r.polarity for r in inline.collect()}
    b = {r.id: r.polarity for r in joined.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) < 1e-12 for k in a)
    assert all(-1.0 <= v <= 1.0 for v in a.values())


def test_blocked_positions_equal_row_number(spark):
    rows = [("A" if i % 3 else "B", int(x)) for i, x in enumerate(np.random.default_rng(1).permutation(500) * 7919)]
    df = spark.createDataFrame(rows, "symbol string, x bigint")
    got = with_positions(df, block_ms=50_000)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("symbol").orderBy("x")))
    assert sorted(got.collect()) == sorted(want.collect())


def test_blocked_windows_equal_single_block(spark):
    rows = [("A", i, i + 1, float(i)) for i in range(100)] + [("B", i, i + 1, -float(i)) for i in range(30)]
    df = spark.createDataFrame(rows, "symbol string, x bigint, pos int, v double")
    small = lookback_arrays(df, F.col("v"), 12, block_rows=13).select("symbol", "pos", "window")
    big = lookback_arrays(df, F.col("v"), 12, block_rows=10_000).select("symbol", "pos", "window")
    assert sorted(small.collect()) == sorted(big.collect())
    assert small.where("symbol = 'A'").count() == 88 and small.where("symbol = 'B'").count() == 18
    first = small.where("symbol = 'A' AND pos = 13").collect()[0].window
    assert first == [float(i) for i in range(12)]


def _windows(spark, n, weights, intercept, noise=0.0, symbol="S", seed=0):
    rng = np.random.default_rng(seed)
    x = rng.random((n, 24))
    y = x @ weights + intercept + noise * rng.standard_normal(n)
    rows = [(symbol, i, [[float(a), float(b)] for a, b in zip(r[0::2], r[1::2])], float(t), float(t))
            for i, (r, t) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "symbol string, x bigint, features array<array<double>>, label double, "
                                       "actual double"), x, y


def test_unscale_undoes_scale(spark):
    rows = [("S", i, i + 1, float(v), float(s)) for i, (v, s) in enumerate([(5, 0.1), (7, -0.2), (6, 0.3), (5, 0.0)])]
    series = spark.createDataFrame(rows, "symbol string, x bigint, pos int, c double, sentiment double")
    stats = FE.scaler_stats(series)
    scaled = FE.scale_series(series, stats)
    back = scaled.select("c", FE.minmax_unscale(F.col("c_scaled")).alias("u"), "c_scaled", "s_scaled").collect()
    assert all(abs(r.c - r.u) < 1e-12 and 0 <= r.c_scaled <= 1 and 0 <= r.s_scaled <= 1 for r in back)
    const = spark.createDataFrame([("S", 1, 1, 3.0, 0.0), ("S", 2, 2, 3.0, 0.0)],
                                  "symbol string, x bigint, pos int, c double, sentiment double")
    out = FE.scale_series(const, FE.scaler_stats(const)).collect()
    assert all(r.c_scaled == 0.0 and r.s_scaled == 0.0 for r in out)


def test_latest_rows_equal_full_sort(spark):
    from candlewise.operators.ordering import latest_rows
    rng = np.random.default_rng(3)
    xs = rng.choice(10**11, size=3000, replace=False)
    rows = [("A" if i % 4 else "B", int(x), float(i)) for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "symbol string, x bigint, v double")
    got = sorted(latest_rows(df, 12, levels=(10**9, 10**10)).collect())
    want = sorted(df.withColumn("r", F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("x").desc())))
                  .where("r <= 12").drop("r").collect())
    assert got == want and len(got) == 24
