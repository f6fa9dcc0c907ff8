"""Spark-native engine for spotting trends in prediction markets.

Markets and hourly price candles arrive as landed JSON feed responses. The
library normalizes them, merges them into date-partitioned Parquet tables,
compares each open market with its state 24 hours earlier, turns the changes
in volume, price and liquidity plus the market's age into a 0-100 trend
score, ranks every run, and answers read queries (top trends, timelines,
search, daily category momentum). Table upkeep (retention, compaction,
integrity checks) and Structured Streaming ingest are included.

Every job is a DataFrame-in, DataFrame-out function; clocks (``now``) are
always arguments so results are reproducible.
"""

DEFAULT_NOW = "2024-12-31 00:00:00"
