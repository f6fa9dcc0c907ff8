"""Read-only jobs over the flat tables of one folder: snapshot, scoring, reads, rollups, checks.

Each function takes (spark, folder) plus keyword parameters with their
documented defaults, and returns a lazy DataFrame.
"""

from pyspark.sql import functions as F

from trendline import DEFAULT_NOW
from trendline.functions.timeutil import instant_lit
from trendline.operators import backtest, history, integrity, reads, repair, rollups, scoring, snapshot, vendors
from trendline.operators.normalize import normalize_markets
from trendline.operators.ranking import rank_runs, top_of_run
from trendline.plans.feeds import parse_market_payloads
from trendline.sources.tables import read_market, read_scores, read_ticks

RANKED_COLUMNS = scoring.SCORE_COLUMNS + ["rank"]


def open_markets(spark, folder):
    return snapshot.open_markets(read_market(spark, folder))


def latest_tick(spark, folder):
    return snapshot.latest_tick(read_ticks(spark, folder))


def baseline_tick(spark, folder, now=DEFAULT_NOW):
    return snapshot.baseline_tick(read_ticks(spark, folder), now)


def market_snapshot(spark, folder, now=DEFAULT_NOW):
    return snapshot.market_snapshot(read_market(spark, folder), read_ticks(spark, folder), now)


def trend_signals(spark, folder, now=DEFAULT_NOW):
    return scoring.trend_signals(market_snapshot(spark, folder, now), now)


def trend_scores(spark, folder, now=DEFAULT_NOW):
    return scoring.trend_scores(market_snapshot(spark, folder, now), now)


def liquidity_gate(spark, folder, now=DEFAULT_NOW, min_liq=300.0):
    return scoring.liquidity_gate(trend_scores(spark, folder, now), min_liq)


def ranked_run(market, ticks, now, min_liq=0.0):
    """Snapshot, signals, scores, gate and rank of one run at ``now``."""
    scored = scoring.trend_scores(snapshot.market_snapshot(market, ticks, now), now)
    gated = scoring.liquidity_gate(scored, min_liq)
    return rank_runs(gated).select(*RANKED_COLUMNS)


def rank_run(spark, folder, now=DEFAULT_NOW, min_liq=0.0):
    return ranked_run(read_market(spark, folder), read_ticks(spark, folder), now, min_liq)


def point_in_time_run(spark, folder, at="2024-12-15 12:00:00"):
    """The run as it would have been at ``at``: ticks after it are invisible."""
    ticks = read_ticks(spark, folder).where(F.col("ts") <= instant_lit(at))
    return ranked_run(read_market(spark, folder), ticks, at, 0.0)


def trending_now(spark, folder, now=DEFAULT_NOW, n=10):
    """Which n open markets are trending most right now (ranked run joined to market)."""
    market = read_market(spark, folder)
    scored = scoring.trend_scores(snapshot.market_snapshot(market, read_ticks(spark, folder), now), now)
    top = top_of_run(scoring.liquidity_gate(scored, 0.0), n).select(*RANKED_COLUMNS)
    return reads.with_market_details(top, market).select(*reads.TOP_COLUMNS).orderBy("rank")


def latest_run(spark, folder):
    return reads.latest_run(read_scores(spark, folder))


def latest_run_scores(spark, folder):
    return reads.latest_run_scores(read_scores(spark, folder), read_market(spark, folder))


def top_trends(spark, folder, n=10, category=None):
    return reads.top_trends(read_scores(spark, folder), read_market(spark, folder), n, category)


def top_trends_in_category(spark, folder, n=10, category="sports"):
    return reads.top_trends(read_scores(spark, folder), read_market(spark, folder), n, category)


def category_leaders(spark, folder):
    return reads.category_leaders(read_scores(spark, folder), read_market(spark, folder))


def market_timeline(spark, folder, market_uid="aug_8800001"):
    return reads.market_timeline(read_scores(spark, folder), market_uid)


def search_markets(spark, folder, q="cup"):
    return reads.search_markets(read_market(spark, folder), q)


def category_daily(spark, folder):
    return rollups.category_daily(read_scores(spark, folder), read_market(spark, folder))


def category_index(spark, folder):
    return rollups.category_index(category_daily(spark, folder))


def category_momentum(spark, folder, days=7, today="2024-12-31"):
    """The category index of the last days, from the scores of those days and the six before them."""
    recent = read_scores(spark, folder).where(F.col("run_at") >= rollups.first_run_needed(days, today))
    daily = rollups.category_daily(recent, read_market(spark, folder))
    return rollups.category_momentum(rollups.category_index(daily), days, today)


def orphan_rows(spark, folder):
    return integrity.orphan_rows(read_market(spark, folder), read_ticks(spark, folder),
                                 read_scores(spark, folder))


def key_violations(spark, folder):
    return integrity.key_violations(read_market(spark, folder), read_ticks(spark, folder),
                                    read_scores(spark, folder))


def null_violations(spark, folder):
    return integrity.null_violations(read_market(spark, folder), read_ticks(spark, folder),
                                     read_scores(spark, folder))


def integrity_report(spark, folder):
    return integrity.integrity_report(read_market(spark, folder), read_ticks(spark, folder),
                                      read_scores(spark, folder))



REPLAY_START = "2024-12-21 06:00:00"
REPLAY_END = "2024-12-31 00:00:00"
REPLAY_STEP_HOURS = 6


def score_replay(spark, folder, start=REPLAY_START, end=REPLAY_END, step_hours=REPLAY_STEP_HOURS):
    """Score history that runs every step_hours from start to end would have produced."""
    from trendline.functions.timeutil import run_times
    from trendline.operators import replay
    return replay.score_replay(read_market(spark, folder), read_ticks(spark, folder),
                               run_times(start, end, step_hours))


def replayed_category_momentum(spark, folder, days=7, today="2024-12-31"):
    """Category momentum over a replayed score history instead of the stored one."""
    market = read_market(spark, folder)
    history = score_replay(spark, folder).where(F.col("run_at") >= rollups.first_run_needed(days, today))
    daily = rollups.category_daily(history, market)
    return rollups.category_momentum(rollups.category_index(daily), days, today)


def stale_open_markets(spark, folder, now=DEFAULT_NOW):
    """Open markets whose newest tick is 24 hours old or more at now."""
    return snapshot.stale_open_markets(read_market(spark, folder), read_ticks(spark, folder), now)


def market_movers(spark, folder):
    """Per category, the latest run's three largest absolute price movers."""
    return reads.market_movers(read_scores(spark, folder), read_market(spark, folder))


def score_rank_drift(spark, folder):
    """Change of every market's stored rank since its previous run."""
    return reads.score_rank_drift(read_scores(spark, folder))


def market_history(spark, folder):
    """Every version of every market that the feed has shown, with the time each was valid."""
    records = normalize_markets(parse_market_payloads(spark, folder), keep_feed_columns=True)
    return history.market_history(read_market(spark, folder), records)


def candle_gaps(spark, folder, now=DEFAULT_NOW):
    """Hours missing from each market's ticks, as ranges to request from the candle feed again."""
    return history.candle_gaps(read_ticks(spark, folder), now)


def trend_episodes(spark, folder, n=10, gap_hours=24):
    """When each market entered and left the top n over the whole score history."""
    return history.trend_episodes(read_scores(spark, folder), n, gap_hours)


def cross_vendor_gaps(spark, folder):
    """Questions that several vendors list at once and how far apart their current prices are."""
    return vendors.cross_vendor_gaps(read_market(spark, folder), read_ticks(spark, folder))


def score_backtest(spark, folder, now=DEFAULT_NOW):
    """How well each run's scores and signals foretold the next day's changes."""
    return backtest.score_backtest(read_scores(spark, folder), read_ticks(spark, folder), now)


def price_shocks(spark, folder, now=DEFAULT_NOW):
    """Sudden price moves in the whole tick history."""
    return repair.price_shocks(read_ticks(spark, folder), now)
