"""Default parameters of the analysis.

These are the settings the dashboard analysis runs with unless a caller
passes others.
"""

# Symbol the candle producer follows by default.
DEFAULT_SYMBOL = "BTCUSDT"

# Keywords a comment must contain to count as a mention of bitcoin.
BTC_KEYWORDS = ("btc", "bitcoin")

# Keywords per symbol for multi-symbol sentiment.
DEFAULT_SYMBOL_KEYWORDS = {"BTCUSDT": BTC_KEYWORDS}

# Forum communities the comment collector follows.
COMMUNITIES = ("CryptoCurrency", "CryptoMoonShots", "CryptoMarkets", "CryptocurrencyICO")

# Look-back range of the dashboard, in hours; both bounds are strict.
HOURS = 133

# Candle width in milliseconds.
MINUTE_MS = 60_000

# Rows of history in each model input window.
LOOK_BACK = 12

# Forecast horizon in model steps.
N_STEPS = 10

# Time between forecast points on the chart, in milliseconds. A model step is
# one one-minute candle; the chart spaces forecasts five minutes apart.
STEP_MS = 300_000

# Floor of the denominator in the mean absolute percentage error.
MAPE_EPSILON = 2.220446049250313e-16

# The fixed linear model used for serving and checks: prediction =
# 0.5 * close[t-1] + 0.25 * close[t-2] + 0.25 * sentiment[t-1], in scaled
# units, as weights on the 24 flattened window values (pairs oldest first,
# close before sentiment).
FIXED_WEIGHTS = tuple(0.5 if i == 22 else 0.25 if i in (20, 23) else 0.0 for i in range(24))
FIXED_INTERCEPT = 0.0

# Default report time for jobs run over the stored span (2024-05-12 00:00 UTC).
DEFAULT_AS_OF_MS = 1_715_472_000_000

# Start of the comment subscription (2024-05-06 00:00 UTC), epoch seconds.
DEFAULT_STARTED_AT = 1_714_953_600.0

# Delay after which streaming windows close.
STREAM_DELAY = "10 minutes"
