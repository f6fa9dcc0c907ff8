"""Upserts on Parquet: keyed merges expressed as one grouping (or one join) per batch.

Feed merges (markets, ticks) are order-independent: every row carries a
sequence ``(src, fetched_at, response or payload id, position)`` where
stored rows that predate the feed have ``src = 0``. Keeping the values of
the greatest (or, for first-write columns, the least) sequence per key
gives the same table whatever the batch boundaries, arrival order or
redeliveries, which is what lets the same code serve batch and streaming
ingest.
"""

from pyspark.sql import Window
from pyspark.sql import functions as F

from trendline import schemas

MARKET_KEPT = ("vendor", "created_at")
MARKET_UPDATED = ("question", "category", "close_time", "url", "status")
TICK_MEASURES = ("price", "volume_24h", "liquidity")
SCORE_UPDATED = ("trend_score", "dvol_24h", "dprice_24h", "dliq_24h", "price_now", "volume_24h_now",
                 "liquidity_now")
SCORE_KEPT = ("category", "vendor", "rank")


def stored_seq():
    return F.struct(F.lit(0).alias("src"), F.lit(None).cast("timestamp").alias("fetched_at"),
                    F.lit(None).cast("bigint").alias("id"), F.lit(None).cast("int").alias("position"))


def feed_seq(id_col):
    return F.struct(F.lit(1).alias("src"), F.col("fetched_at"), F.col(id_col).cast("bigint").alias("id"),
                    F.col("position").cast("int").alias("position"))


def with_market_seq(market):
    """Stored markets with first/last sequences (pre-feed rows sort before any feed record)."""
    out = market
    for c in ("_first", "_last"):
        if c not in out.columns:
            out = out.withColumn(c, stored_seq())
    return out


def with_tick_seq(ticks):
    return ticks if "_seq" in ticks.columns else ticks.withColumn("_seq", stored_seq())


def split_touched(stored, batch, key):
    """Stored rows whose key the batch names, and the rest.

    Only the touched rows need regrouping; the rest pass through without a
    shuffle. The batch's distinct keys form the join's small side, which AQE
    broadcasts when it is small.
    """
    keys = batch.select(*key).distinct()
    return stored.join(keys, key, "left_semi"), stored.join(keys, key, "left_anti")


def merge_markets(stored, batch):
    """Insert new market_uids; update question, category, close_time, url, status from the
    last record (NULLs included); keep vendor and created_at of the first."""
    cols = schemas.columns(schemas.MARKET)
    s = with_market_seq(stored).select(*cols, "_first", "_last")
    b = batch.select(*cols, feed_seq("payload_id").alias("_first"), feed_seq("payload_id").alias("_last"))
    touched, rest = split_touched(s, b, ["market_uid"])
    merged = touched.unionByName(b).groupBy("market_uid").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        *[F.min_by(c, "_first").alias(c) for c in MARKET_KEPT],
        *[F.max_by(c, "_last").alias(c) for c in MARKET_UPDATED])
    return rest.unionByName(merged.select(*cols, "_first", "_last"))


def merge_ticks(stored, batch):
    """Last write wins per (market_uid, ts) for all three measures, NULLs included."""
    return newest_ticks(tick_versions(stored, batch))


def tick_versions(stored, batch):
    """Stored and fetched ticks together; ``_new`` marks the fetched ones. Keeps a ``tick_date`` that both have."""
    cols = schemas.columns(schemas.PRICE_TICK)
    if "tick_date" in stored.columns and "tick_date" in batch.columns:
        cols = ["tick_date", *cols]
    s = with_tick_seq(stored).select(*cols, "_seq", F.lit(False).alias("_new"))
    return s.unionByName(batch.select(*cols, feed_seq("response_id").alias("_seq"), F.lit(True).alias("_new")))


def newest_ticks(versions):
    """The version of the greatest sequence per key, of all keys that have a fetched one; other rows stay as they are.

    A window, not a join against the batch's keys: rows already arranged by (date, market, time) are
    neither shuffled nor sorted again, however large the batch.
    """
    key = [c for c in ("tick_date", "market_uid", "ts") if c in versions.columns]
    same = Window.partitionBy(*key)
    return (versions.withColumn("_place", F.row_number().over(same.orderBy(F.desc("_seq"))))
            .withColumn("_fetched", F.max("_new").over(same))
            .where((F.col("_place") == 1) | ~F.col("_fetched")).drop("_place", "_fetched", "_new"))


def merge_scores(stored, batch):
    """Upsert a run's scores: stored keys take the batch's score, deltas and current values but keep
    category, vendor and rank; new keys are inserted with NULL rank."""
    cols = schemas.columns(schemas.TREND_SCORE)
    key = ["market_uid", "run_at"]
    s = stored.select(*cols).withColumn("_s", F.lit(True))
    b = batch.select(*key, *SCORE_UPDATED, "category", "vendor").withColumn("_b", F.lit(True))
    j = s.alias("s").join(b.alias("b"), key, "full_outer")
    from_b = F.col("b._b").isNotNull()
    from_s = F.col("s._s").isNotNull()
    out = {}
    for c in SCORE_UPDATED:
        out[c] = F.when(from_b, F.col(f"b.{c}")).otherwise(F.col(f"s.{c}"))
    for c in ("category", "vendor"):
        out[c] = F.when(from_s, F.col(f"s.{c}")).otherwise(F.col(f"b.{c}"))
    out["rank"] = F.when(from_s, F.col("s.rank"))
    return j.select(*key, *[out[c].alias(c) for c in cols if c not in key]).select(*cols)


def insert_if_absent(stored, batch, key=("market_uid", "run_at")):
    """Stored rows plus batch rows whose key is not stored; first write wins, nothing deleted."""
    key = list(key)
    fresh = batch.dropDuplicates(key).join(stored.select(*key), key, "left_anti")
    return stored.unionByName(fresh.select(*stored.columns))
