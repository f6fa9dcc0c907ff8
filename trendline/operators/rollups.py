"""Daily category momentum, the seven-day category index, and the trailing-days read."""

from datetime import timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from trendline.functions.timeutil import as_date, as_instant, instant_lit, utc_date, utc_day_start

DAILY_COLUMNS = ["day", "category", "avg_trend_score", "avg_dvol_24h", "avg_dprice_24h"]
INDEX_COLUMNS = ["category", "date", "momentum_7d", "avg_dvol_24h", "avg_dprice_24h"]
INDEX_DAYS = 7


def scores_with_current_category(scores, market):
    """Score rows of known markets, carrying the market's current category."""
    sc = scores.select("market_uid", "run_at", "trend_score", "dvol_24h", "dprice_24h")
    return sc.join(market.select("market_uid", "category"), "market_uid", "inner")


def category_daily(scores, market):
    """Mean score and deltas per UTC day and current category (NULL category is its own group)."""
    rows = scores_with_current_category(scores, market)
    return rows.groupBy(utc_day_start(F.col("run_at")).alias("day"), "category").agg(
        F.avg("trend_score").alias("avg_trend_score"),
        F.avg("dvol_24h").alias("avg_dvol_24h"),
        F.avg("dprice_24h").alias("avg_dprice_24h"))


def category_index(daily):
    """Per category and date: mean of daily average scores over the date and the six days before.

    Dates without rows do not count. One window partition per category holds
    one row per day, so the frame stays small at any data size.
    """
    d = daily.where(F.col("category").isNotNull()).withColumn("date", utc_date(F.col("day")))
    w = Window.partitionBy("category").orderBy(F.unix_date("date")).rangeBetween(1 - INDEX_DAYS, 0)
    return d.select("category", "date", F.avg("avg_trend_score").over(w).alias("momentum_7d"),
                    "avg_dvol_24h", "avg_dprice_24h")


def daily_bars(ticks):
    """One price bar per market and UTC day: first, greatest, least and last price, summed volume, last liquidity.

    NULL, NaN and infinite measures are skipped, each measure on its own; ticks counts every row.
    """
    price, volume, liquidity = (F.when(F.abs(c) < F.lit(float("inf")), F.col(c))
                                for c in ("price", "volume_24h", "liquidity"))
    priced = F.when(price.isNotNull(), F.col("ts"))
    return ticks.groupBy("market_uid", utc_date(F.col("ts")).alias("day")).agg(
        F.min_by(price, priced).alias("open"), F.max(price).alias("high"), F.min(price).alias("low"),
        F.max_by(price, priced).alias("close"), F.sum(volume).alias("volume"),
        F.max_by(liquidity, F.when(liquidity.isNotNull(), F.col("ts"))).alias("liquidity"),
        F.count(F.lit(1)).alias("ticks"))


def _first_date(days, today):
    if isinstance(days, bool) or not isinstance(days, int) or not 1 <= days <= 90:
        raise ValueError(f"days must be an integer from 1 to 90, got {days!r}")
    return as_date(today) - timedelta(days=days)


def first_run_needed(days, today):
    """Earliest run time that category_momentum depends on: its first date's index looks six days back."""
    return instant_lit(_first_date(days, today) - timedelta(days=INDEX_DAYS - 1))


def category_momentum(index, days=7, today="2024-12-31"):
    """Index rows with date >= today - days (days + 1 dates, no upper bound), newest first."""
    return (index.where(F.col("date") >= F.lit(_first_date(days, today)))
            .orderBy(F.col("date").desc(), F.col("category").asc()))


def refresh_window_days(now, start_offset_hours=7 * 24, end_offset_hours=1):
    """UTC day starts lying wholly inside [now - start_offset, now - end_offset]."""
    lo = as_instant(now) - timedelta(hours=start_offset_hours)
    hi = as_instant(now) - timedelta(hours=end_offset_hours)
    first = lo.replace(hour=0, minute=0, second=0, microsecond=0)
    if first < lo:
        first += timedelta(days=1)
    days = []
    d = first
    while d + timedelta(days=1) <= hi:
        days.append(d)
        d += timedelta(days=1)
    return days


def refresh_rollup(stored_daily, scores, market, now, start_offset_hours=7 * 24, end_offset_hours=1):
    """Replace the rollup rows of days wholly inside the refresh window; keep every other day.

    Only score rows of the refreshed days are read and aggregated. A refreshed
    day without rows any more disappears.
    """
    days = refresh_window_days(now, start_offset_hours, end_offset_hours)
    if not days:
        return stored_daily.select(*DAILY_COLUMNS)
    lo, hi = days[0], days[-1] + timedelta(days=1)
    in_window = (F.col("run_at") >= instant_lit(lo)) & (F.col("run_at") < instant_lit(hi))
    fresh = category_daily(scores.where(in_window), market)
    kept = stored_daily.where(~((F.col("day") >= instant_lit(lo)) & (F.col("day") < instant_lit(hi))))
    return kept.select(*DAILY_COLUMNS).unionByName(fresh.select(*DAILY_COLUMNS))
