"""Whether past sentiment helps to predict prices beyond past prices: nested least squares and their F test."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewise.operators.forecast import N_FEATURES, summed_windows, unpack_sums
from candlewise.params import LOOK_BACK

# Tasks receive this module's functions by value, as those of the forecast module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A smaller mean squared error counts as 0.
EXACT = 1e-12
_CLOSES = [*range(0, N_FEATURES, 2), N_FEATURES]


def _solve_both(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Weights of all 24 values and the intercept, with those of sentiment at 0 in ``price``."""
    for pdf in batches:
        out = []
        for symbol, entries in zip(pdf["symbol"], pdf["sums"]):
            gram, xty, _, _ = unpack_sums(entries)
            both = np.linalg.lstsq(gram, xty, rcond=None)[0]
            price = np.zeros(N_FEATURES + 1)
            price[_CLOSES] = np.linalg.lstsq(gram[np.ix_(_CLOSES, _CLOSES)], xty[_CLOSES], rcond=None)[0]
            out.append((symbol, price.tolist(), both.tolist()))
        yield pd.DataFrame(out, columns=["symbol", "price", "both"])


def f_tail(f: Column, free: Column, inputs: int) -> Column:
    """Probability that an F-distributed value with ``inputs`` (even) and ``free`` degrees of freedom exceeds ``f``.

    For an even number of inputs the incomplete beta function is a finite sum of positive terms.
    """
    ratio = inputs * f / free
    rest = ratio / (1 + ratio)
    term = total = F.lit(1.0)
    for j in range(1, inputs // 2):
        term = term * (free / 2 + (j - 1)) / j * rest
        total = total + term
    return F.least(F.exp(-free / 2 * F.log1p(ratio)) * total, F.lit(1.0))


def sentiment_gain(windows: DataFrame) -> DataFrame:
    """Per symbol with more windows than weights: ``symbol, samples, mse_price, mse_both, f, p_value``.

    ``windows`` have features and label as for training. The errors are the least
    that a linear model of the closes, and one of closes and sentiment, can reach. A small
    ``p_value`` means that sentiment helps. Both ``f`` and ``p_value`` are null when the
    prediction is exact or sentiment never changes. Inputs may depend on each other.
    """
    flat = F.concat(F.flatten("features"), F.array(F.lit(1.0)))
    error = lambda w: F.pow(F.aggregate(F.zip_with(flat, F.col(w), lambda a, b: a * b), F.lit(0.0), lambda t, v: t + v) - F.col("label"), 2)
    sentiment = F.transform("features", lambda pair: pair[1])
    models = summed_windows(windows).mapInPandas(_solve_both, "symbol string, price array<double>, both array<double>")
    found = windows.join(models, "symbol").groupBy("symbol").agg(
        F.count("*").alias("samples"), F.avg(error("price")).alias("mse_price"), F.avg(error("both")).alias("mse_both"),
        (F.max(F.array_max(sentiment)) > F.min(F.array_min(sentiment))).alias("varied"))
    exact = lambda c: F.when(F.col(c) < EXACT, 0.0).otherwise(F.col(c))
    found = found.where(F.col("samples") > N_FEATURES + 1).select(
        "symbol", "samples", exact("mse_price").alias("mse_price"), "varied",
        # Rounding can't make the larger model the worse one.
        F.least(exact("mse_both"), exact("mse_price")).alias("mse_both"))
    free = F.col("samples") - (N_FEATURES + 1)
    f = F.when(F.col("varied") & (F.col("mse_both") > 0), ((F.col("mse_price") - F.col("mse_both")) / LOOK_BACK) / (F.col("mse_both") / free))
    return found.withColumn("f", f).select("symbol", "samples", "mse_price", "mse_both", "f", f_tail(F.col("f"), free, LOOK_BACK).alias("p_value"))
