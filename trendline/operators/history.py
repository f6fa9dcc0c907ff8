"""What changed over time: versions of markets, missing hours of ticks, and stays at the top of the ranking."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from trendline.functions.timeutil import MICROS_PER_HOUR, instant_lit, utc_hour_start
from trendline.operators.merge import MARKET_UPDATED, feed_seq, stored_seq

HISTORY_COLUMNS = ["market_uid", "version", "valid_from", "valid_to", "vendor", "question", "category", "created_at",
                   "close_time", "url", "status"]


def market_history(market, records):
    """Every version of every market: the stored row, then each fetch at which an updated column changed.

    records are normalized feed records. Of those fetched together only the last counts, except that vendor
    and created_at are always those of the first record, or of the stored row where there is one. The versions
    with valid_to NULL are the table that merging all records gives.
    """
    state = F.struct(*MARKET_UPDATED)
    stored = market.select("market_uid", "vendor", "created_at", state.alias("state"), stored_seq().alias("seq"))
    feed = records.select("market_uid", "vendor", "created_at", state.alias("state"),
                          feed_seq("payload_id").alias("seq"))
    fetches = stored.unionByName(feed).groupBy("market_uid", F.col("seq.fetched_at").alias("valid_from")).agg(
        F.max_by("state", "seq").alias("state"), F.min(F.struct("seq", "vendor", "created_at")).alias("first"))
    in_order = Window.partitionBy("market_uid").orderBy(F.col("valid_from").asc_nulls_first())
    before = F.lag("state").over(in_order)
    versions = (fetches.withColumn("first", F.min("first").over(in_order))
                .withColumn("new", F.row_number().over(in_order).eqNullSafe(1) | ~F.col("state").eqNullSafe(before))
                .where("new"))
    return versions.select(
        "market_uid", F.row_number().over(in_order).alias("version"), "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"), "first.vendor", "first.created_at", "state.*",
    ).select(*HISTORY_COLUMNS)


def candle_gaps(ticks, now):
    """Unbroken ranges of full UTC hours without a tick, between a market's first and last tick up to now.

    Ticks at the epoch, the time given to candles without one, don't count. Hours are made distinct before
    the shuffle, so each market is a short list, however many ticks it has.
    """
    seen = ticks.where((F.col("ts") <= instant_lit(now)) & (F.unix_micros("ts") != 0))
    hours = seen.select("market_uid", utc_hour_start(F.col("ts")).alias("hour")).distinct()
    gap_end = F.lead("hour").over(Window.partitionBy("market_uid").orderBy("hour"))
    gap_start = F.timestamp_micros(F.unix_micros("hour") + F.lit(MICROS_PER_HOUR))
    hour = F.lit(MICROS_PER_HOUR)
    return (hours.select("market_uid", gap_start.alias("gap_start"), gap_end.alias("gap_end"))
            .where(F.col("gap_end") > F.col("gap_start"))
            .withColumn("hours", F.call_function("div", F.unix_micros("gap_end") - F.unix_micros("gap_start"), hour)))


def trend_episodes(scores, n=10, gap_hours=24):
    """When each market was among the n best of its runs, appearances at most gap_hours apart taken together.

    Ranks come from the scores. Limiting row_number keeps only each task's n best rows of a run before the shuffle.
    """
    place = F.row_number().over(Window.partitionBy("run_at").orderBy(F.col("trend_score").desc(), "market_uid"))
    top = scores.select("market_uid", "run_at", "trend_score").withColumn("place", place).where(F.col("place") <= n)
    in_order = Window.partitionBy("market_uid").orderBy("run_at")
    apart = F.unix_micros("run_at") - F.unix_micros(F.lag("run_at").over(in_order))
    starts = F.when(apart > F.lit(int(gap_hours * MICROS_PER_HOUR)), 1).otherwise(0)
    episodes = top.withColumn("starts", starts).withColumn("episode", F.sum("starts").over(in_order))
    peak = F.max(F.struct("trend_score", (-F.unix_micros("run_at")).alias("before")))
    return (episodes.groupBy("market_uid", "episode").agg(
        F.min("run_at").alias("started_at"), F.max("run_at").alias("ended_at"), F.count(F.lit(1)).alias("runs"),
        F.min("place").alias("best_rank"), peak.alias("peak"))
        .select("market_uid", "started_at", "ended_at", "runs", "best_rank",
                F.col("peak.trend_score").alias("peak_score"),
                F.timestamp_micros(-F.col("peak.before")).alias("peak_at")))
