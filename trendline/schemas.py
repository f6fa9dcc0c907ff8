"""Fixed schemas of the stored tables and the landed feed tables.

Reads never infer a schema: every scan goes through one of these.
"""

from pyspark.sql import types as T

MARKET = T.StructType([
    T.StructField("market_uid", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("question", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("close_time", T.TimestampType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.StringType()),
])

PRICE_TICK = T.StructType([
    T.StructField("market_uid", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume_24h", T.DoubleType()),
    T.StructField("liquidity", T.DoubleType()),
])

TREND_SIGNAL = T.StructType([
    T.StructField("market_uid", T.StringType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("dvol_24h", T.DoubleType()),
    T.StructField("dprice_24h", T.DoubleType()),
    T.StructField("dliq_24h", T.DoubleType()),
    T.StructField("freshness", T.DoubleType()),
])

TREND_SCORE = T.StructType([
    T.StructField("market_uid", T.StringType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("trend_score", T.DoubleType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("vendor", T.StringType()),
    T.StructField("dvol_24h", T.DoubleType()),
    T.StructField("dprice_24h", T.DoubleType()),
    T.StructField("dliq_24h", T.DoubleType()),
    T.StructField("price_now", T.DoubleType()),
    T.StructField("volume_24h_now", T.DoubleType()),
    T.StructField("liquidity_now", T.DoubleType()),
])

CATEGORY_DAILY = T.StructType([
    T.StructField("day", T.TimestampType()),
    T.StructField("category", T.StringType()),
    T.StructField("avg_trend_score", T.DoubleType()),
    T.StructField("avg_dvol_24h", T.DoubleType()),
    T.StructField("avg_dprice_24h", T.DoubleType()),
])

CATEGORY_INDEX = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("momentum_7d", T.DoubleType()),
    T.StructField("avg_dvol_24h", T.DoubleType()),
    T.StructField("avg_dprice_24h", T.DoubleType()),
])

DAILY_BARS = T.StructType([
    T.StructField("market_uid", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("liquidity", T.DoubleType()),
    T.StructField("ticks", T.LongType()),
])

MARKET_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CANDLE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("payload_id", T.LongType()),
    T.StructField("vendor_id", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "market": MARKET,
    "price_tick": PRICE_TICK,
    "trend_signal": TREND_SIGNAL,
    "trend_score": TREND_SCORE,
    "category_momentum_daily": CATEGORY_DAILY,
    "trend_category_index": CATEGORY_INDEX,
    "daily_bars": DAILY_BARS,
    "market_payloads": MARKET_PAYLOADS,
    "candle_responses": CANDLE_RESPONSES,
}

# Primary keys and required (NOT NULL) columns of the stored tables.
KEYS = {
    "market": ("market_uid",),
    "price_tick": ("market_uid", "ts"),
    "trend_signal": ("market_uid", "run_at"),
    "trend_score": ("market_uid", "run_at"),
}
REQUIRED = {
    "market": ("market_uid", "vendor", "question", "created_at", "url"),
    "price_tick": ("market_uid", "ts"),
    "trend_score": ("market_uid", "run_at", "trend_score"),
}


def columns(schema):
    return [f.name for f in schema.fields]
