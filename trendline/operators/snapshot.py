"""Latest and 24-hour baseline tick per market, and the open-market snapshot.

Both ticks come out of one aggregation keyed by market: ``max_by`` keeps the
whole newest row (NULL and NaN measures included) and runs as a hash
aggregate with a map-side partial step, so a market holding a large share of
all ticks is collapsed before the shuffle.
"""

from datetime import timedelta

from pyspark.sql import functions as F

from trendline.functions.timeutil import as_instant, instant_lit

MEASURES = ("price", "volume_24h", "liquidity")


def open_markets(market):
    """Markets whose status is exactly 'open' (case and blanks matter)."""
    return market.where(F.col("status") == F.lit("open"))


def _latest_aggs(prefix, ts, cond=None):
    """Aggregates returning the newest tick's ts and measures (optionally among rows meeting cond)."""
    order = ts if cond is None else F.when(cond, ts)
    aggs = [F.max(order).alias(f"{prefix}ts")]
    for m in MEASURES:
        val = F.col(m) if cond is None else F.when(cond, F.col(m))
        aggs.append(F.max_by(val, order).alias(f"{prefix}{m}"))
    return aggs


def latest_tick(ticks):
    """Newest tick of every market over all ticks, not bounded by any clock."""
    out = ticks.groupBy("market_uid").agg(*_latest_aggs("", F.col("ts")))
    return out.select("market_uid", "ts", *MEASURES)


def baseline_tick(ticks, now, lookback_hours=24):
    """Per market, its latest tick at or before now - lookback (inclusive, unlimited look-back)."""
    cutoff = instant_lit(as_instant(now) - timedelta(hours=lookback_hours))
    out = ticks.where(F.col("ts") <= cutoff).groupBy("market_uid").agg(*_latest_aggs("", F.col("ts")))
    return out.select("market_uid", "ts", *MEASURES)


def latest_and_baseline(ticks, now, lookback_hours=24):
    """One pass over the ticks giving, per market, the newest tick and the baseline tick.

    Columns: market_uid, ts_now, price_now, vol_now, liq_now, ts_prev, price_prev, vol_prev, liq_prev.
    """
    cutoff = instant_lit(as_instant(now) - timedelta(hours=lookback_hours))
    ts = F.col("ts")
    agg = ticks.groupBy("market_uid").agg(
        *_latest_aggs("n_", ts), *_latest_aggs("p_", ts, ts <= cutoff))
    return agg.select(
        "market_uid",
        F.col("n_ts").alias("ts_now"), F.col("n_price").alias("price_now"),
        F.col("n_volume_24h").alias("vol_now"), F.col("n_liquidity").alias("liq_now"),
        F.col("p_ts").alias("ts_prev"), F.col("p_price").alias("price_prev"),
        F.col("p_volume_24h").alias("vol_prev"), F.col("p_liquidity").alias("liq_prev"))


SNAPSHOT_COLUMNS = ["market_uid", "vendor", "category", "created_at", "ts_now", "price_now", "vol_now",
                    "liq_now", "ts_prev", "price_prev", "vol_prev", "liq_prev"]


def market_snapshot(market, ticks, now, lookback_hours=24):
    """Each open market with ticks, paired with its newest and its baseline tick.

    The tick aggregate is already hash-partitioned by market_uid, so the join
    only shuffles the (filtered) market side, or broadcasts it when AQE sees
    it is small.
    """
    pair = latest_and_baseline(ticks, now, lookback_hours)
    mk = open_markets(market).select("market_uid", "vendor", "category", "created_at")
    return mk.join(pair, "market_uid", "inner").select(*SNAPSHOT_COLUMNS)


def daily_last_ticks(ticks_with_date):
    """Each market's last tick of each UTC day (input carries tick_date)."""
    return ticks_with_date.groupBy("market_uid", "tick_date").agg(
        F.max("ts").alias("ts"), *[F.max_by(m, "ts").alias(m) for m in MEASURES])


def latest_and_baseline_from_days(daily_last, cutoff_day_ticks, now, lookback_hours=24):
    """Same result as ``latest_and_baseline`` on the whole history, from a smaller input.

    ``daily_last`` holds each market's last tick per UTC day (all days);
    ``cutoff_day_ticks`` the raw ticks of the UTC day holding now - lookback.
    Days before the cutoff day lie wholly at or before the cutoff, so their
    last ticks stand in for all their ticks; only the cutoff day needs its
    raw ticks.
    """
    cutoff_at = as_instant(now) - timedelta(hours=lookback_hours)
    cutoff = instant_lit(cutoff_at)
    cutoff_day = F.lit(cutoff_at.date())
    days = daily_last.select("market_uid", "tick_date", "ts", *MEASURES).withColumn("_summary", F.lit(True))
    raw = cutoff_day_ticks.select("market_uid", "tick_date", "ts", *MEASURES).withColumn("_summary", F.lit(False))
    rows = days.unionByName(raw)
    summary = F.col("_summary")
    for_baseline = (summary & (F.col("tick_date") < cutoff_day)) | (~summary & (F.col("ts") <= cutoff))
    ts = F.col("ts")
    agg = rows.groupBy("market_uid").agg(*_latest_aggs("n_", ts, summary), *_latest_aggs("p_", ts, for_baseline))
    return agg.select(
        "market_uid",
        F.col("n_ts").alias("ts_now"), F.col("n_price").alias("price_now"),
        F.col("n_volume_24h").alias("vol_now"), F.col("n_liquidity").alias("liq_now"),
        F.col("p_ts").alias("ts_prev"), F.col("p_price").alias("price_prev"),
        F.col("p_volume_24h").alias("vol_prev"), F.col("p_liquidity").alias("liq_prev"))


def market_snapshot_from_days(market, daily_last, cutoff_day_ticks, now, lookback_hours=24):
    pair = latest_and_baseline_from_days(daily_last, cutoff_day_ticks, now, lookback_hours)
    mk = open_markets(market).select("market_uid", "vendor", "category", "created_at")
    return mk.join(pair, "market_uid", "inner").select(*SNAPSHOT_COLUMNS)


def stale_open_markets(market, ticks, now, lookback_hours=24):
    """Open markets whose newest tick is at or before now - lookback (scored as unchanged).

    hours_stale is the fractional age of that tick at now.
    """
    cutoff = instant_lit(as_instant(now) - timedelta(hours=lookback_hours))
    latest = latest_tick(ticks).where(F.col("ts") <= cutoff)
    age = (F.unix_micros(instant_lit(now)) - F.unix_micros(F.col("ts"))).cast("double") / F.lit(3.6e9)
    return (open_markets(market).select("market_uid", "category", "vendor")
            .join(latest, "market_uid", "inner")
            .select("market_uid", "category", "vendor", F.col("ts").alias("ts_last"), age.alias("hours_stale")))
