"""Structured Streaming jobs: topic ingest, collection, and incremental
per-minute sentiment, candles, joins, scoring and forecasts."""
