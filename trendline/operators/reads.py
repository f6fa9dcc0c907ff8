"""Read queries over the stored score history and the market table."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from trendline.functions.timeutil import utc_date

TOP_COLUMNS = ["rank", "market", "trend_score", "dvol_24h", "dprice_24h", "dliq_24h", "price_now",
               "volume_24h_now", "liquidity_now", "category", "vendor", "url", "created_at", "market_uid"]
SEARCH_COLUMNS = ["market_uid", "vendor", "market", "category", "url", "created_at", "status"]
TIMELINE_COLUMNS = ["timestamp", "trend_score", "dvol_24h", "dprice_24h", "dliq_24h"]

def latest_run(scores):
    """One row: the greatest run_at over the whole table (NULL when empty)."""
    return scores.agg(F.max("run_at").alias("run_at"))

def latest_run_rows(scores):
    """Score rows of the table-wide latest run.

    The latest instant is a scalar subquery evaluated before the scan: it is
    pushed into the Parquet reader as a filter (row-group skipping), and on
    a date-partitioned store it also prunes every other date partition.
    """
    latest = scores.select(F.max("run_at")).scalar()
    rows = scores
    if "run_date" in scores.columns:
        rows = rows.where(F.col("run_date") == utc_date(latest))
    return rows.where(F.col("run_at") == latest)


def with_market_details(score_rows, market):
    """Join scores to the current market row; current category, vendor, url and question win."""
    mk = market.select("market_uid", F.col("question").alias("market"), "category", "vendor", "url",
                       "created_at")
    sc = score_rows.drop("category", "vendor")
    return sc.join(mk, "market_uid", "inner")

def latest_run_scores(scores, market):
    """Every stored score of the latest run with the markets' current details."""
    return with_market_details(latest_run_rows(scores), market).select(*TOP_COLUMNS)

def _check_range(name, value, lo, hi):
    if isinstance(value, bool) or not isinstance(value, int) or not lo <= value <= hi:
        raise ValueError(f"{name} must be an integer from {lo} to {hi}, got {value!r}")

def rank_order():
    return [F.col("rank").asc_nulls_last(), F.col("market_uid").asc()]

def top_trends(scores, market, n=10, category=None):
    """First n rows of the latest run by stored rank (NULL last), optionally in one current category.

    Ranks stay global, so a category filter leaves gaps.
    """
    _check_range("n", n, 1, 100)
    rows = latest_run_scores(scores, market)
    if category is not None:
        rows = rows.where(F.col("category") == F.lit(category))
    return rows.orderBy(*rank_order()).limit(n)

def category_leaders(scores, market, per_category=3):
    """For every non-NULL current category, its best-ranked markets of the latest run.

    row_number with a small limit becomes a WindowGroupLimit before and after
    the shuffle, so a large category sends only its leaders.
    """
    rows = latest_run_scores(scores, market).where(F.col("category").isNotNull())
    w = Window.partitionBy("category").orderBy(*rank_order())
    return (rows.withColumn("place", F.row_number().over(w))
            .where(F.col("place") <= per_category)
            .select("category", F.col("place").cast("int").alias("place"), "rank", "market_uid",
                    "trend_score"))

def market_timeline(scores, market_uid):
    """One market's whole score history, oldest run first."""
    return (scores.where(F.col("market_uid") == F.lit(market_uid))
            .select(F.col("run_at").alias("timestamp"), "trend_score", "dvol_24h", "dprice_24h", "dliq_24h")
            .orderBy("timestamp"))

def like_pattern(q):
    """'%' + q + '%' with backslash escapes kept only where Spark accepts them.

    A backslash makes the next character literal; before an ordinary
    character it is dropped (Spark rejects that escape), and a trailing
    backslash stands for itself.
    """
    out = []
    i = 0
    while i < len(q):
        ch = q[i]
        if ch == "\\":
            if i + 1 < len(q):
                nxt = q[i + 1]
                out.append("\\" + nxt if nxt in "%_\\" else nxt)
                i += 2
                continue
            out.append("\\\\")
        else:
            out.append(ch)
        i += 1
    return "%" + "".join(out) + "%"

def search_markets(market, q, limit=50):
    """Markets whose question contains q case-insensitively, newest first, at most ``limit``."""
    # ilike lower-cases whole strings, where these two letters depend on context or grow; fold them first.
    folded = F.translate("question", "İΣ", "iσ")
    pattern = like_pattern(q.translate(str.maketrans("İΣ", "iσ")))
    rows = market if q == "" else market.where(folded.ilike(pattern))
    return (rows.select("market_uid", "vendor", F.col("question").alias("market"), "category", "url",
                        "created_at", "status")
            .orderBy(F.col("created_at").desc(), F.col("market_uid").asc())
            .limit(limit))



def market_movers(scores, market, per_category=3):
    """Per current category, the latest run's markets with the largest absolute 24-hour price change.

    Complements the score ranking: the score caps price moves at 0.25, so
    big movers tie there. NULL changes are left out; ties go to market_uid.
    """
    rows = latest_run_scores(scores, market).where(
        F.col("category").isNotNull() & F.col("dprice_24h").isNotNull())
    w = Window.partitionBy("category").orderBy(F.abs("dprice_24h").desc(), F.col("market_uid").asc())
    return (rows.withColumn("place", F.row_number().over(w)).where(F.col("place") <= per_category)
            .select("category", F.col("place").cast("int").alias("place"), "market_uid", "market",
                    "dprice_24h", "price_now", "rank", "trend_score"))


def score_rank_drift(scores):
    """Per market and run, the change of stored rank since the market's previous run.

    rank_change > 0 means the market climbed. The window per market holds
    one row per run, so even the busiest market stays small.
    """
    w = Window.partitionBy("market_uid").orderBy("run_at")
    prev_rank = F.lag("rank").over(w)
    return scores.select(
        "market_uid", "run_at", "rank", prev_rank.alias("previous_rank"),
        F.lag("run_at").over(w).alias("previous_run_at"),
        (prev_rank - F.col("rank")).alias("rank_change"))
