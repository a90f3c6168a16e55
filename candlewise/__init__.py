"""candlewise: market candles and forum sentiment analytics on Spark.

The package ingests one-minute exchange candles and forum comments (as tables
or streams), filters and scores the comments with a word lexicon, joins the
per-minute sentiment to prices, builds look-back features, fits per-symbol
forecasters and produces fitted prices, multi-step forecasts and chart-ready
series for many symbols at once.

Every operator is a function from DataFrame to DataFrame built from Spark's
own DataFrame and Structured Streaming APIs, so Catalyst plans the work and
it scales with the cluster.
"""

__version__ = "0.1.0"
