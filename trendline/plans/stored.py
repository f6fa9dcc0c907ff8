"""Cycles and reads on a lasting store: tables under one root folder that every run adds to.

``cycle`` creates the store on first use and afterwards works on the tables as the last run left them. Each
function takes (spark, root); the reads return lazy DataFrames.
"""

from datetime import timedelta

from pyspark.sql import functions as F

from trendline.functions.timeutil import as_date, as_instant, instant_lit, micros
from trendline.operators import reads, rollups
from trendline.plans import maintain
from trendline.sources.store import TableStore
from trendline.sources.tables import read_candle_responses, read_market_payloads


def open_store(spark, root):
    """The store at root; an error if there is none."""
    store = TableStore(spark, root)
    if store.market_version() is None:
        raise FileNotFoundError(f"no market table in the store at {root}")
    return store


def cycle(spark, root, landed, now, since=None, until=None, min_liq=0.0):
    """Merge the responses in folder ``landed``, fetched from since up to before until, and score a run at now.

    Returns the run's rows. Repeating a cycle changes nothing.
    """
    store = TableStore(spark, root)
    if not store.exists(""):
        store = TableStore.create(spark, root)

    def wanted(rows):
        if since is not None:
            rows = rows.where(F.col("fetched_at") >= instant_lit(since))
        return rows if until is None else rows.where(F.col("fetched_at") < instant_lit(until))

    return maintain.trend_cycle(store, wanted(read_market_payloads(spark, landed)),
                                wanted(read_candle_responses(spark, landed)), now, min_liq)


def top_trends(spark, root, n=10, category=None):
    """The first n markets of the latest run, by stored rank. Only the newest date of scores is read."""
    store = open_store(spark, root)
    return reads.top_trends(store.read_latest_date("trend_score"), store.read("market"), n, category)


def run_scores(spark, root, runs):
    """All stored scores of the given runs with the markets' current details."""
    store = open_store(spark, root)
    dates = sorted({as_date(as_instant(r)) for r in runs})
    rows = (store.read_raw("trend_score").where(F.col("run_date").isin(dates))
            .where(F.col("run").isin(0, *map(micros, runs)))
            .where(F.col("run_at").isin([as_instant(r) for r in runs])))
    return reads.with_market_details(rows, store.read("market")).select("run_at", *reads.TOP_COLUMNS)


def category_momentum(spark, root, days=7, today="2024-12-31"):
    """The category index of the trailing days, from the dates of scores that it depends on."""
    store = open_store(spark, root)
    first = as_date(today) - timedelta(days=days + rollups.INDEX_DAYS - 1)
    scores = store.read_raw("trend_score").where(F.col("run_date") >= F.lit(first))
    return rollups.category_momentum(
        rollups.category_index(rollups.category_daily(scores, store.read("market"))), days, today)


def market_timeline(spark, root, market_uid):
    """One market's whole score history, oldest run first."""
    return reads.market_timeline(open_store(spark, root).read("trend_score"), market_uid)


def search_markets(spark, root, q):
    """Markets whose question contains q, newest first."""
    return reads.search_markets(open_store(spark, root).read("market"), q)
