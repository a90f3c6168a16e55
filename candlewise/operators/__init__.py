"""DataFrame-to-DataFrame operators over candles, comments and features."""
