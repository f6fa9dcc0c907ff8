"""Scans of flat table exports (one Parquet file or folder per table) with fixed schemas."""

from trendline import schemas


def table_path(folder, name):
    folder = folder.rstrip("/")
    return f"{folder}/{name}.parquet"


def read_table(spark, folder, name, schema=None):
    """Read table ``name`` from ``folder`` with its fixed schema (no inference)."""
    schema = schema or schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_market(spark, folder):
    return read_table(spark, folder, "market")


def read_ticks(spark, folder):
    return read_table(spark, folder, "price_tick")


def read_scores(spark, folder):
    return read_table(spark, folder, "trend_score")


def read_market_payloads(spark, folder):
    return read_table(spark, folder, "market_payloads")


def read_candle_responses(spark, folder):
    return read_table(spark, folder, "candle_responses")
