"""Feed records to canonical market rows and candles to price ticks, with rejects.

Market rule set (parameters have the feed's defaults):

- market_uid = prefix + id; id is required (a number gives its integer text).
- question = first of question, title that is a non-empty string, else ''.
- category = lower-cased text, '' or absent gives NULL (no trimming).
- created_at = createdAt if that key exists, else created_at, else epoch 0 (epoch ms).
- close_time = NULL unless endDate or endTime holds a truthy value; then endDate if
  that key exists, else endTime (epoch ms).
- url = url if non-empty, else url_base + id.
- status = lower-cased, '' or absent gives 'open'.

A record with no usable id or an unreadable chosen time is rejected with
the first failing reason in the order missing_id, bad_created_at,
bad_close_time.
"""

from pyspark.sql import functions as F

from trendline.functions import variant as V

MARKET_PREFIX = "aug_"
MARKET_VENDOR = "auguria"
MARKET_URL_BASE = "https://markets.auguria.example/market/"
CANDLE_URL_TEMPLATE = "https://api.auguria.example/markets/{market_id}/candlesticks?interval=1h&limit=48"

NORMALIZED_MARKET_COLUMNS = ["payload_id", "position", "market_uid", "vendor", "question", "category",
                             "created_at", "close_time", "url", "status"]
NORMALIZED_CANDLE_COLUMNS = ["response_id", "position", "market_uid", "ts", "price", "volume_24h",
                             "liquidity"]


def _market_fields(records, prefix, vendor, url_base):
    if "payload_reason" not in records.columns:
        records = records.withColumn("payload_reason", F.lit(None).cast("string"))
    r = F.col("record")
    id_v = V.field(r, "id")
    created_v = F.coalesce(V.field(r, "createdAt"), V.field(r, "created_at"))
    end_date, end_time = V.field(r, "endDate"), V.field(r, "endTime")
    close_v = F.coalesce(end_date, end_time)
    has_close = V.truthy(end_date) | V.truthy(end_time)
    vid = V.id_text(id_v)
    reason = (F.when(F.col("payload_reason").isNotNull(), F.col("payload_reason"))
              .when(vid.isNull(), F.lit("missing_id"))
              .when(created_v.isNotNull() & ~V.epoch_ms_readable(created_v), F.lit("bad_created_at"))
              .when(has_close & ~V.epoch_ms_readable(close_v), F.lit("bad_close_time")))
    return records.select(
        "*",
        vid.alias("vendor_id"),
        F.concat(F.lit(prefix), vid).alias("market_uid"),
        F.lit(vendor).alias("vendor"),
        F.coalesce(V.non_empty_string(V.field(r, "question")), V.non_empty_string(V.field(r, "title")),
                   F.lit("")).alias("question"),
        F.nullif(F.lower(V.as_text(V.field(r, "category"))), F.lit("")).alias("category"),
        F.when(created_v.isNull(), F.timestamp_micros(F.lit(0)))
         .otherwise(V.epoch_ms_to_timestamp(created_v)).alias("created_at"),
        F.when(has_close, V.epoch_ms_to_timestamp(close_v)).alias("close_time"),
        F.coalesce(F.nullif(V.as_text(V.field(r, "url")), F.lit("")),
                   F.concat(F.lit(url_base), vid)).alias("url"),
        F.coalesce(F.nullif(F.lower(V.as_text(V.field(r, "status"))), F.lit("")), F.lit("open")).alias("status"),
        reason.alias("reason"))


def normalize_markets(records, prefix=MARKET_PREFIX, vendor=MARKET_VENDOR, url_base=MARKET_URL_BASE,
                      keep_feed_columns=False):
    """Accepted records as market rows keyed by (payload_id, position).

    With keep_feed_columns the fetch time and vendor id stay on, for merging
    in feed order and for the candle request table.
    """
    rows = _market_fields(records, prefix, vendor, url_base).where(F.col("reason").isNull())
    extra = ["fetched_at", "vendor_id"] if keep_feed_columns else []
    return rows.select(*NORMALIZED_MARKET_COLUMNS, *extra)


def market_record_rejects(records, prefix=MARKET_PREFIX, vendor=MARKET_VENDOR, url_base=MARKET_URL_BASE):
    rows = _market_fields(records, prefix, vendor, url_base).where(F.col("reason").isNotNull())
    return rows.select("payload_id", "position", "reason")


def candle_requests(normalized_markets, template=CANDLE_URL_TEMPLATE):
    """One candle request per distinct vendor id among accepted market records."""
    ids = normalized_markets.select("vendor_id").distinct()
    return ids.select("vendor_id", F.replace(F.lit(template), F.lit("{market_id}"), F.col("vendor_id"))
                      .alias("request_url"))


def _candle_fields(candles, prefix):
    if "response_reason" not in candles.columns:
        candles = candles.withColumn("response_reason", F.lit(None).cast("string"))
    c = F.col("candle")
    t_v, close_v, vol_v, liq_v = (V.field(c, k) for k in ("t", "close", "volume", "liquidity"))
    reason = (F.when(F.col("response_reason").isNotNull(), F.col("response_reason"))
              .when(t_v.isNotNull() & ~V.epoch_ms_readable(t_v), F.lit("bad_t"))
              .when(~(V.number_readable(close_v) & V.number_readable(vol_v) & V.number_readable(liq_v)),
                    F.lit("bad_number")))
    return candles.select(
        "*",
        F.concat(F.lit(prefix), F.col("vendor_id")).alias("market_uid"),
        F.when(t_v.isNull(), F.timestamp_micros(F.lit(0))).otherwise(V.epoch_ms_to_timestamp(t_v)).alias("ts"),
        V.to_double(close_v).alias("price"),
        V.to_double(vol_v).alias("volume_24h"),
        V.to_double(liq_v).alias("liquidity"),
        reason.alias("reason"))


def normalize_candles(candles, prefix=MARKET_PREFIX, keep_feed_columns=False):
    """Readable candles as price ticks keyed by (response_id, position)."""
    rows = _candle_fields(candles, prefix).where(F.col("reason").isNull())
    extra = ["fetched_at"] if keep_feed_columns else []
    return rows.select(*NORMALIZED_CANDLE_COLUMNS, *extra)


def candle_rejects(candles, prefix=MARKET_PREFIX):
    rows = _candle_fields(candles, prefix).where(F.col("reason").isNotNull())
    return rows.select("response_id", "position", "reason")


def classify_markets(records, prefix=MARKET_PREFIX, vendor=MARKET_VENDOR, url_base=MARKET_URL_BASE):
    """Every record (and whole-payload reject) normalized, with ``reason`` NULL when accepted.

    Checkpoint the result once, then take accepted rows and rejects from it.
    """
    return _market_fields(records, prefix, vendor, url_base).select(
        *NORMALIZED_MARKET_COLUMNS, "fetched_at", "vendor_id", "reason")


def classify_candles(candles, prefix=MARKET_PREFIX):
    """Every candle (and unparseable response) normalized, with ``reason`` NULL when accepted."""
    return _candle_fields(candles, prefix).select(*NORMALIZED_CANDLE_COLUMNS, "fetched_at", "reason")


def accepted(classified):
    return classified.where(F.col("reason").isNull()).drop("reason")


def rejected(classified, id_col):
    return classified.where(F.col("reason").isNotNull()).select(id_col, "position", "reason")
