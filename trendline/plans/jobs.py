"""Jobs that write tables, each run against a fresh store under the shared checkpoint folder.

Each takes (spark, folder) where folder holds flat exports of the tables;
the job copies what it needs into a new store (market version, dated
partitions), performs its writes there, and returns the resulting table as
a DataFrame read back from storage.
"""

from pyspark.sql import functions as F

from trendline import DEFAULT_NOW, schemas
from trendline.functions.timeutil import run_times
from trendline.operators import normalize as N
from trendline.operators import scoring, snapshot
from trendline.plans import maintain
from trendline.plans.reads import REPLAY_END, REPLAY_START, REPLAY_STEP_HOURS
from trendline.session import new_run_folder
from trendline.sources import feeds
from trendline.sources.store import TableStore
from trendline.sources.tables import read_candle_responses, read_market, read_market_payloads, read_ticks

TICK_COLUMNS = schemas.columns(schemas.PRICE_TICK)


def new_store(spark, job_name, folder=None, tables=()):
    """A fresh store for one job run, loaded with the named flat tables of ``folder``."""
    store = TableStore.create(spark, new_run_folder(spark, job_name))
    if tables:
        maintain.import_tables(store, folder, tables)
    return store


def partitioned_tick_write(spark, folder):
    """Ticks stored partitioned by UTC date; returns them read back with tick_date."""
    store = new_store(spark, "partitioned_tick_write", folder, ("price_tick",))
    return store.read_raw("price_tick").select(*TICK_COLUMNS, "tick_date")


def upsert_markets(spark, folder):
    """Market table after merging every accepted feed record."""
    store = new_store(spark, "upsert_markets", folder, ("market",))
    maintain.ingest_market_payloads(store, read_market_payloads(spark, folder))
    return store.read("market")


def market_feed_ingest(spark, folder):
    """Whole market ingest: payloads to a new market version, rejects written aside."""
    return upsert_markets(spark, folder)


def upsert_ticks(spark, folder):
    """price_tick after merging every readable candle (last write wins)."""
    store = new_store(spark, "upsert_ticks", folder, ("price_tick",))
    maintain.ingest_candle_responses(store, read_candle_responses(spark, folder))
    return store.read("price_tick")


def candle_feed_ingest(spark, folder):
    """Whole candle ingest, including the candle request table built from the market feed."""
    store = new_store(spark, "candle_feed_ingest", folder, ("price_tick",))
    normalized = N.normalize_markets(feeds.parse_market_payloads(read_market_payloads(spark, folder)),
                                     keep_feed_columns=True)
    maintain.ingest_candle_responses(store, read_candle_responses(spark, folder),
                                     requests=N.candle_requests(normalized))
    return store.read("price_tick")


def upsert_scores(spark, folder, now=DEFAULT_NOW):
    """Score history after upserting the scores of a run at now (min_liq 0)."""
    store = new_store(spark, "upsert_scores", folder, ("trend_score",))
    snap = snapshot.market_snapshot(read_market(spark, folder), read_ticks(spark, folder), now)
    batch = scoring.trend_scores(snap, now).checkpoint()
    maintain._merge_run_partitions(store, batch)
    return store.read("trend_score")


def scoring_run(spark, folder, now=DEFAULT_NOW, min_liq=0.0):
    """A whole run at now written into the stored history; returns that run's rows."""
    store = new_store(spark, "scoring_run", folder, ("market", "price_tick", "trend_score"))
    return maintain.scoring_run(store, now, min_liq)


def trend_cycle(spark, folder, now=DEFAULT_NOW, min_liq=0.0):
    """Market ingest, then candle ingest, then a scoring run at now."""
    store = new_store(spark, "trend_cycle", folder, ("market", "price_tick", "trend_score"))
    return maintain.trend_cycle(store, read_market_payloads(spark, folder), read_candle_responses(spark, folder),
                                now, min_liq)


def rebuild_from_feeds(spark, folder, step_minutes=30):
    """The score history that a cycle every step_minutes would have written into an empty store."""
    store = new_store(spark, "rebuild_from_feeds")
    maintain.rebuild_from_feeds(store, read_market_payloads(spark, folder), read_candle_responses(spark, folder),
                                step_minutes)
    return store.read("trend_score").select(*scoring.SCORE_COLUMNS, "rank")


def daily_bars(spark, folder, now=DEFAULT_NOW, days=90):
    """One price bar per market and day, still there after ticks older than ``days`` were removed."""
    store = new_store(spark, "daily_bars", folder, ("price_tick",))
    maintain.refresh_daily_bars(store)
    maintain.retention(store, "price_tick", now, days)
    return store.read("daily_bars")


def rescore_late_candles(spark, folder):
    """Stored scores corrected where late or revised candles changed the ticks they rest on."""
    store = new_store(spark, "rescore_late_candles", folder, ("market", "price_tick", "trend_score"))
    return maintain.rescore_late_candles(store, read_candle_responses(spark, folder))


def tick_repair(spark, folder, now=DEFAULT_NOW):
    """Every tick after repair: prices as probabilities, impossible ticks quarantined with a reason."""
    return maintain.repair_ticks(new_store(spark, "tick_repair", folder, ("price_tick",)), now)


def rerank_runs(spark, folder):
    """Ranks of every stored run recomputed and written back."""
    store = new_store(spark, "rerank_runs", folder, ("trend_score",))
    return maintain.rerank_all_runs(store)


def score_backfill(spark, folder, start=REPLAY_START, end=REPLAY_END, step_hours=REPLAY_STEP_HOURS):
    """Replayed runs written into the stored score history with ranks."""
    store = new_store(spark, "score_backfill", folder, ("market", "price_tick", "trend_score"))
    return maintain.backfill_scores(store, run_times(start, end, step_hours))


def cascade_delete_markets(spark, folder, market_uids=None):
    """Delete markets (default: status exactly 'closed') with their ticks, signals and scores."""
    store = new_store(spark, "cascade_delete_markets", folder, ("market", "price_tick", "trend_score"))
    if market_uids is None:
        doomed = store.read("market").where(F.col("status") == F.lit("closed")).select("market_uid")
    else:
        doomed = spark.createDataFrame([(u,) for u in market_uids], "market_uid string")
    return maintain.cascade_delete(store, doomed)


def tick_retention(spark, folder, now=DEFAULT_NOW, days=90):
    store = new_store(spark, "tick_retention", folder, ("price_tick",))
    maintain.retention(store, "price_tick", now, days)
    return store.read("price_tick")


def score_retention(spark, folder, now=DEFAULT_NOW, days=180):
    store = new_store(spark, "score_retention", folder, ("trend_score",))
    maintain.retention(store, "trend_score", now, days)
    return store.read("trend_score")


def tick_compaction(spark, folder, now=DEFAULT_NOW, days=7):
    store = new_store(spark, "tick_compaction", folder, ("price_tick",))
    maintain.compaction(store, "price_tick", now, days)
    return store.read("price_tick")


def score_compaction(spark, folder, now=DEFAULT_NOW, days=14):
    store = new_store(spark, "score_compaction", folder, ("trend_score",))
    maintain.compaction(store, "trend_score", now, days)
    return store.read("trend_score")


def table_maintenance(spark, folder, now=DEFAULT_NOW, tick_days=90, score_days=180, tick_cold_days=7,
                      score_cold_days=14):
    """Retention then compaction of ticks and scores; row counts before and after."""
    store = new_store(spark, "table_maintenance", folder, ("price_tick", "trend_score"))
    out = []
    for name, keep, cold in (("price_tick", tick_days, tick_cold_days), ("trend_score", score_days, score_cold_days)):
        before = store.read_raw(name).count()
        maintain.retention(store, name, now, keep)
        maintain.compaction(store, name, now, cold)
        out.append((name, before, store.read_raw(name).count()))
    return spark.createDataFrame(out, "table_name string, rows_before bigint, rows_after bigint")


def category_index_build(spark, folder):
    """Daily category rollup and category index materialized from the whole score history."""
    store = new_store(spark, "category_index_build", folder, ("market", "trend_score"))
    return maintain.build_category_tables(store)


