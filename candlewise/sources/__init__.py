"""Readers and writers: stored tables, landed feeds, topics and exports."""

from candlewise.sources.feeds import read_candle_feed, read_comment_feed
from candlewise.sources.tables import read_table, scan_store, table_path
from candlewise.sources.workspace import materialize, work_dir

__all__ = ["materialize", "read_candle_feed", "read_comment_feed", "read_table", "scan_store", "table_path",
           "work_dir"]
