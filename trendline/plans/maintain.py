"""Jobs over a TableStore: ingest, scoring runs, ranks, deletes, retention, compaction, rollups.

Every job is safe to repeat: merges are idempotent and each write replaces
whole date partitions (or writes a new market version), so rerunning after
a failure converges to the same tables. Intermediate results that feed a
rewrite of the partitions they were read from are written to the shared
folder first, as compressed Parquet, which also cuts lineage if executors
are lost mid-job. Merged ticks are not: they are read once, and their old files
are replaced when all new ones are written.
"""

import uuid
from datetime import timedelta

from pyspark.sql import functions as F

from trendline import schemas
from trendline.functions.timeutil import EPOCH, as_instant, day_start, instant_lit, micros, utc_date
from trendline.operators import merge as M
from trendline.operators import normalize as N
from trendline.operators import repair, replay, rollups, scoring, snapshot
from trendline.operators.asof import latest_at
from trendline.operators.ranking import rank_runs
from trendline.session import staged
from trendline.sources import feeds
from trendline.sources.tables import read_table

SCORE_COLUMNS = schemas.columns(schemas.TREND_SCORE)
TICK_COLUMNS = schemas.columns(schemas.PRICE_TICK)


def import_tables(store, folder, names=("market", "price_tick", "trend_score")):
    """Load flat table exports into the store's layout (market version, dated partitions)."""
    spark = store.spark
    for name in names:
        df = read_table(spark, folder, name)
        if name == "market":
            store.write_market(M.with_market_seq(df))
        elif name == "price_tick":
            store.overwrite_partitions("price_tick", M.with_tick_seq(df))
            refresh_daily_last(store)
        else:
            store.overwrite_partitions(name, df)


def _dates(df, col):
    """Distinct partition dates, as text, of a (small, staged) batch: at most one per day.

    Text, because Python's dates end with the year 9999 and stored ones do not.
    """
    return [r[0] for r in df.select(F.col(col).cast("string")).distinct().collect()]


def _is_before(day, limit):
    """Whether a partition date comes before a date of the years 0000-9999; later years begin with +."""
    return day.startswith("-") or not day.startswith("+") and day < limit.isoformat()


def _write_rejects(store, name, rejects, batch_id):
    """Keep a batch's rejects: a named batch replaces its own earlier ones, an unnamed one replaces none."""
    (rejects.withColumn("batch_id", F.lit(str(batch_id or uuid.uuid4().hex)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(store.path(name)))


# ---------------- ingest ----------------

def ingest_market_payloads(store, payloads, batch_id=None):
    """Merge accepted market records into the market buckets they touch; rejects are written aside.

    Returns the normalized accepted records (with vendor ids) of this batch.
    """
    classified = staged(N.classify_markets(feeds.market_records_with_rejects(payloads)), "classified")
    normalized = N.accepted(classified)
    _write_rejects(store, "market_feed_rejects", N.rejected(classified, "payload_id"), batch_id)
    buckets = [r[0] for r in normalized.select(store.market_bucket()).distinct().collect()]
    if buckets:
        stored = store.read_raw("market").where(store.market_bucket().isin(buckets))
        store.write_market(M.merge_markets(stored, normalized), buckets)
    return normalized


def upsert_tick_batch(store, batch, pinned=False):
    """Merge normalized candles into price_tick, rewriting only the UTC dates they touch.

    ``pinned`` says the batch is already staged (so it is not computed twice).
    """
    b = store.with_partition("price_tick", batch)
    if not pinned:
        b = staged(b, "batch")
    dates = _dates(b, "tick_date")
    if not dates:
        return []
    stored = store.read_raw("price_tick").where(F.col("tick_date").isin(dates))
    versions = store.arranged("price_tick", M.tick_versions(stored, b))
    store.overwrite_partitions("price_tick", M.newest_ticks(versions), keys=dates)
    merged = store.read_partitions("price_tick", dates)
    refresh_daily_last(store, merged)
    if store.exists("daily_bars"):
        refresh_daily_bars(store, merged)
    return dates


def refresh_daily_bars(store, ticks=None):
    """Bring the stored price bars up to the given ticks (default: all stored ones).

    A market's bar of a day is replaced unless it was made from more ticks than are left: so bars stay when
    retention removes the ticks, also if a late candle then arrives for such a day.
    """
    source = store.read_raw("price_tick") if ticks is None else ticks
    fresh = staged(rollups.daily_bars(source).withColumn("bar_date", F.col("day")), "fresh")
    stored = store.read_partitions("daily_bars", _dates(fresh, "bar_date"))
    key, values = ["bar_date", "market_uid"], [c for c in fresh.columns if c not in ("bar_date", "market_uid", "ticks")]
    rows = fresh.withColumn("new", F.lit(1)).unionByName(stored.withColumn("new", F.lit(0)))
    best = F.max_by(F.struct("ticks", *values), F.struct("ticks", "new")).alias("bar")
    store.overwrite_partitions("daily_bars", staged(rows.groupBy(*key).agg(best).select(*key, "bar.*"), "bars"))


def refresh_daily_last(store, ticks=None):
    """Rewrite the daily last-tick summary for the dates of ``ticks`` (default: every date)."""
    source = store.read_raw("price_tick") if ticks is None else ticks
    source = source if "tick_date" in source.columns else store.with_partition("price_tick", source)
    store.overwrite_partitions("tick_daily_last", snapshot.daily_last_ticks(source))


def run_snapshot(store, now, lookback_hours=24):
    """Open markets with newest and baseline ticks, read from the daily summary plus one raw day."""
    if not store.exists("tick_daily_last"):
        return snapshot.market_snapshot(store.read("market"), store.read("price_tick"), now, lookback_hours)
    cutoff_day = (as_instant(now) - timedelta(hours=lookback_hours)).date()
    day_ticks = store.read_raw("price_tick").where(F.col("tick_date") == F.lit(cutoff_day))
    return snapshot.market_snapshot_from_days(store.read("market"), store.read_raw("tick_daily_last"),
                                              day_ticks, now, lookback_hours)


def ingest_candle_responses(store, responses, requests=None, batch_id=None):
    """Candle responses to price_tick; unreadable responses and candles go to the reject table.

    Returns the normalized readable candles of this batch.

    ``requests`` (the candle request table) is written beside the rejects when given.
    """
    if requests is not None:
        requests.write.mode("overwrite").parquet(store.path("candle_requests"))
    classified = staged(N.classify_candles(feeds.candles_with_rejects(responses)), "classified")
    _write_rejects(store, "candle_feed_rejects", N.rejected(classified, "response_id"), batch_id)
    ticks = N.accepted(classified)
    upsert_tick_batch(store, ticks, pinned=True)
    return ticks


# ---------------- scoring ----------------

def _merge_run_partitions(store, batch, rank_at=None, dates=None, bulk=False):
    """Upsert score rows into the partitions of their runs and rank the given run instants.

    Runs that the store does not know yet get a partition each, or with ``bulk`` one for all runs of a day.
    """
    if dates is None:
        dates = _dates(batch.withColumn("_d", utc_date(F.col("run_at"))), "_d")
    if not dates:
        return dates
    stored, run = _stored_runs(store, "trend_score", batch, dates, bulk)
    merged = M.merge_scores(stored.select(*SCORE_COLUMNS), batch)
    if rank_at:
        fresh = F.col("run_at").isin([as_instant(r) for r in rank_at])
        ranked = rank_runs(merged.where(fresh).drop("rank")).select(*SCORE_COLUMNS)
        merged = merged.where(~fresh).unionByName(ranked)
    store.overwrite_partitions("trend_score", staged(merged.withColumn("run", run), "runs"))
    return dates


def _stored_runs(store, name, batch, dates, bulk):
    """(stored rows of the partitions that batch will rewrite, the partition of any of their rows)."""
    run = store.run_folder(name, dates, bulk)
    touched = store.with_partition(name, batch.select("run_at").distinct()).withColumn("run", run)
    keys = [r[0] for r in touched.select(store.partition_key(name)).distinct().collect()]   # at most one per run
    return store.read_partitions(name, keys), run


def append_signal_batch(store, signals, dates=None, bulk=False):
    """Insert-if-absent of signal rows into the partitions of their runs (first write wins)."""
    sig_cols = schemas.columns(schemas.TREND_SIGNAL)
    if dates is None:
        dates = _dates(signals.withColumn("_d", utc_date(F.col("run_at"))), "_d")
    if not dates:
        return
    stored, run = _stored_runs(store, "trend_signal", signals, dates, bulk)
    merged = M.insert_if_absent(stored.select(*sig_cols), signals.select(*sig_cols))
    store.overwrite_partitions("trend_signal", staged(merged.withColumn("run", run), "runs"))


def scoring_run(store, now, min_liq=0.0):
    """Snapshot, signals, gated scores and ranks of one run, written under run_at = now.

    Returns the stored rows of that run. A run with no rows writes nothing.
    """
    now = as_instant(now)
    snap = run_snapshot(store, now)
    rows = scoring.with_scores(scoring.with_signals(snap, now))
    gated = staged(scoring.liquidity_gate(rows, min_liq), "gated")
    dates = _dates(gated.withColumn("_d", utc_date(F.col("run_at"))), "_d")
    if dates:
        append_signal_batch(store, gated.select(*schemas.columns(schemas.TREND_SIGNAL)), dates)
        _merge_run_partitions(store, gated.select(*scoring.SCORE_COLUMNS), rank_at=[now], dates=dates)
    return run_rows(store, now)


def trend_cycle(store, payloads, responses, now, min_liq=0.0):
    """One recurring cycle on a store: merge what has landed into the tables as they stand, then score a run.

    Returns the stored rows of that run. Rejects are kept per cycle; repeating a cycle changes nothing.
    """
    cycle = as_instant(now).strftime("cycle-%Y%m%dT%H%M%S.%f")
    normalized = ingest_market_payloads(store, payloads, batch_id=cycle)
    ingest_candle_responses(store, responses, requests=N.candle_requests(normalized), batch_id=cycle)
    return scoring_run(store, now, min_liq)


def run_rows(store, run_at):
    """The stored scores of one run, read from its own partition or from those stored with other runs."""
    cols = scoring.SCORE_COLUMNS + ["rank"]
    day = day_start(run_at).date()
    return (store.read_raw("trend_score").where(F.col("run_date") == F.lit(day))
            .where(F.col("run").isin(0, micros(run_at)))
            .where(F.col("run_at") == instant_lit(run_at)).select(*cols))


def backfill_scores(store, run_times, min_liq=0.0):
    """Write replayed runs into the score history: signals if absent, score upserts, ranks per run."""
    runs = sorted(as_instant(r) for r in run_times)
    _write_runs(store, replay.replay_snapshot(store.read("market"), replay_ticks(store, runs), runs), runs, min_liq)
    return store.read("trend_score")


def rebuild_from_feeds(store, payloads, responses, step_minutes=30, min_liq=0.0):
    """Fill an empty store as a cycle every step_minutes would have done while the feeds' responses landed.

    Cycles run at full steps, from the first at or after the earliest fetch to the first at or after the latest.
    Each sees only the versions of markets and candles fetched by its time. Rerunning gives the same tables.
    """
    markets = ingest_market_payloads(store, payloads, batch_id="rebuild")
    ticks = ingest_candle_responses(store, responses, batch_id="rebuild")
    fetched = payloads.select("fetched_at").unionByName(responses.select("fetched_at"))
    span = fetched.agg(F.unix_micros(F.min("fetched_at")), F.unix_micros(F.max("fetched_at"))).first()
    if span[0] is None:
        return store.read("trend_score")
    step = timedelta(minutes=step_minutes)
    first, last = (EPOCH + step * -(-t // (step_minutes * 60_000_000)) for t in span)
    snap = replay.feed_snapshots(markets, ticks, first, last, step_minutes)
    _write_runs(store, snap, [first + step * i for i in range((last - first) // step + 1)], min_liq)
    return store.read("trend_score")


def _write_runs(store, snapshots, runs, min_liq):
    """Signals (if absent), scores and ranks of many runs at once, from their snapshots."""
    rows = scoring.with_scores(scoring.with_signals(snapshots, run_at_col="run_at"))
    gated = staged(scoring.liquidity_gate(rows, min_liq), "gated")
    dates = _dates(gated.withColumn("_d", utc_date(F.col("run_at"))), "_d")
    append_signal_batch(store, gated.select(*schemas.columns(schemas.TREND_SIGNAL)), dates, bulk=True)
    _merge_run_partitions(store, gated.select(*scoring.SCORE_COLUMNS), rank_at=runs, dates=dates, bulk=True)


def replay_ticks(store, runs, lookback_hours=24):
    """Ticks that replaying ``runs`` can see: daily last ticks before the earliest cutoff day, raw
    ticks from that day to the last run's day. Later ticks are invisible to every run."""
    tick_cols = schemas.columns(schemas.PRICE_TICK)
    first = (min(runs) - timedelta(hours=lookback_hours)).date()
    last = max(runs).date()
    raw = store.read_raw("price_tick")
    if not store.exists("tick_daily_last"):
        return raw.where(F.col("tick_date") <= F.lit(last)).select(*tick_cols)
    recent = raw.where((F.col("tick_date") >= F.lit(first)) & (F.col("tick_date") <= F.lit(last)))
    older = store.read_raw("tick_daily_last").where(F.col("tick_date") < F.lit(first))
    return older.select(*tick_cols).unionByName(recent.select(*tick_cols))


def rerank_all_runs(store):
    """Recompute every run's ranks from its scores and write them back; other columns unchanged."""
    ranked = rank_runs(store.read_raw("trend_score").drop("rank"))
    store.overwrite_partitions("trend_score", ranked)
    return store.read("trend_score").select("market_uid", "run_at", "rank")


def rescore_late_candles(store, responses):
    """Merge candle responses and correct the stored scores that rest on ticks they add or revise.

    A score rests on its market's latest tick at run_at and a day before. Where either changes, the score, deltas and
    current values are computed anew, and the run is ranked again; category, vendor and all signals
    stay. Returns the corrected rows with their old_score. Scores are written before the ticks, so a
    run that breaks off finds the same corrections when repeated, and a finished one finds none.
    """
    classified = staged(N.classify_candles(feeds.candles_with_rejects(responses)), "classified")
    batch = N.accepted(classified)
    markets = staged(store.read("market").join(batch.select("market_uid").distinct(), "market_uid", "left_semi"), "markets")
    key = ["market_uid", "run_at"]
    scores = store.read("trend_score").join(markets.select("market_uid"), "market_uid", "left_semi")
    day = F.lit(timedelta(hours=24))
    instants = scores.select("market_uid", F.explode(F.array("run_at", F.col("run_at") - day)).alias("at"))
    before = store.read_raw("price_tick").join(markets, "market_uid", "left_semi")
    versions = M.tick_versions(before, batch).where(F.unix_micros("ts") != 0)
    changes = latest_at(versions, instants, {"old": ~F.col("_new"), "new": F.lit(True)}).withColumn(
        "differs", ~F.col("old").eqNullSafe(F.col("new"))).drop("old")
    now = changes.select("market_uid", F.col("at").alias("run_at"), F.col("new").alias("now"), "differs")
    prev = changes.select("market_uid", (F.col("at") + day).alias("run_at"), F.col("new").alias("prev"),
                          F.col("differs").alias("prev_differs"))
    snap = (scores.select(*key, F.col("trend_score").alias("old_score")).join(now, key).join(prev, key)
            .where(F.col("differs") | F.col("prev_differs"))
            .join(markets.select("market_uid", "vendor", "category", "created_at"), "market_uid")
            .select("run_at", "old_score", *replay.snapshot_columns()))
    rows = staged(scoring.with_scores(scoring.with_signals(snap, run_at_col="run_at")), "rows")
    runs = [r[0] for r in rows.select("run_at").distinct().collect()]            # one value per corrected run
    if runs:
        _merge_run_partitions(store, rows.select(*scoring.SCORE_COLUMNS), rank_at=runs)
    _write_rejects(store, "candle_feed_rejects", N.rejected(classified, "response_id"), "late-candles")
    upsert_tick_batch(store, batch, pinned=True)
    return store.read("trend_score").join(rows.select(*key, "old_score"), key).select(*SCORE_COLUMNS, "old_score")


def repair_ticks(store, now):
    """Turn all stored prices into probabilities and move impossible ticks to the table ``quarantined_ticks``.

    Returns every tick with the reason of its quarantine, NULL for the ticks that stay.
    """
    repaired = staged(repair.repaired_ticks(store.read_raw("price_tick"), now), "repaired")
    good, bad = repaired.where("reason is null"), repaired.where("reason is not null")
    (bad.select(*TICK_COLUMNS, "reason", F.lit(as_instant(now).strftime("%Y%m%dT%H%M%S")).alias("repair"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("repair")
     .parquet(store.path("quarantined_ticks")))
    emptied = set(store.dates("price_tick")) - set(_dates(good, "tick_date"))
    store.overwrite_partitions("price_tick", good.drop("reason"))
    refresh_daily_last(store, good.drop("reason"))
    for name in ("price_tick", "tick_daily_last"):
        store.drop_partitions(name, emptied)
    quarantined = (store.spark.read.schema(bad.select(*TICK_COLUMNS, "reason").schema)
                   .parquet(store.path("quarantined_ticks")).select(*TICK_COLUMNS, "reason"))
    return store.read("price_tick").withColumn("reason", F.lit(None).cast("string")).unionByName(quarantined)


# ---------------- deletes and upkeep ----------------

def cascade_delete(store, doomed_uids):
    """Delete markets and every tick, signal and score naming them.

    Only partitions holding affected rows are rewritten; partitions left
    empty are removed. Returns (table_name, removed, remaining) rows.
    """
    spark = store.spark
    doomed = staged(doomed_uids.select("market_uid").distinct(), "doomed")
    counts = []
    market = store.read_raw("market")
    before = market.count()
    kept = market.join(doomed, "market_uid", "left_anti")
    store.write_market(kept)
    after = store.read("market").count()
    counts.append(("market", before - after, after))
    for name in ("price_tick", "trend_signal", "trend_score"):
        if not store.exists(name):
            continue
        raw = store.read_raw(name)
        before = raw.count()
        # (partition, market) pairs first: a partial aggregation, so a hot market does not skew the join.
        pairs = raw.groupBy(store.partition_key(name).alias("part"), "market_uid").agg(F.count(F.lit(1)).alias("_n"))
        hit = _dates(pairs.join(doomed, "market_uid", "left_semi"), "part")
        if hit:
            rest = staged(store.read_partitions(name, hit).join(doomed, "market_uid", "left_anti"), "rest")
            left = set(_dates(rest.select(store.partition_key(name).alias("part")), "part"))
            store.overwrite_partitions(name, rest)
            store.drop_partitions(name, [d for d in hit if d not in left])
            if name == "price_tick" and store.exists("tick_daily_last"):
                refresh_daily_last(store, rest)
                store.drop_partitions("tick_daily_last", [d for d in hit if d not in left])
        after = store.read_raw(name).count()
        if name != "trend_signal":
            counts.append((name, before - after, after))
    return spark.createDataFrame(counts, "table_name string, removed bigint, remaining bigint")


def retention(store, name, now, days):
    """Drop every UTC date partition lying wholly before now - days."""
    cutoff_day = day_start(as_instant(now) - timedelta(days=days)).date()
    expired = [k for k in store.partitions(name) if _is_before(k.split("~")[0], cutoff_day)]
    store.drop_partitions(name, expired)
    if name == "price_tick" and store.exists("tick_daily_last"):
        store.drop_partitions("tick_daily_last", expired)
    return sorted({k.split("~")[0] for k in expired})


def compaction(store, name, now, days):
    """Rewrite date partitions wholly before now - days into few files sorted by market and time.

    Rows do not change. Recent partitions are not touched, nor are those unchanged since they were last
    compacted. Returns the dates rewritten.
    """
    limit = day_start(as_instant(now) - timedelta(days=days)).date()
    cold = [k for k in store.partitions(name) if _is_before(k.split("~")[0], limit)]
    compact = store.compact(name, cold)
    cold = [k for k in cold if k not in compact]
    if cold:
        store.overwrite_partitions(name, staged(store.read_partitions(name, cold), "cold"))
        store.record_compact(name, cold)
    return sorted({k.split("~")[0] for k in cold})


# ---------------- rollup tables ----------------

def build_category_tables(store):
    """Materialize the daily category rollup and the category index from the whole history."""
    daily = staged(rollups.category_daily(store.read("trend_score"), store.read("market")), "daily")
    store.overwrite_partitions("category_momentum_daily", daily, whole_table=True)
    index = rollups.category_index(store.read("category_momentum_daily"))
    store.replace_table("trend_category_index", index)
    return store.read("trend_category_index")


def refresh_category_daily(store, now, start_offset_hours=7 * 24, end_offset_hours=1):
    """Recompute the stored daily rollup for days wholly inside [now - 7 d, now - 1 h] only."""
    days = rollups.refresh_window_days(now, start_offset_hours, end_offset_hours)
    if not days:
        return store.read("category_momentum_daily")
    lo, hi = days[0], days[-1] + timedelta(days=1)
    window = (F.col("run_at") >= instant_lit(lo)) & (F.col("run_at") < instant_lit(hi))
    fresh = staged(rollups.category_daily(store.read_raw("trend_score").where(
        F.col("run_date").isin([d.date() for d in days])).where(window), store.read("market")), "fresh")
    present = set(_dates(store.with_partition("category_momentum_daily", fresh), "day_date"))
    store.overwrite_partitions("category_momentum_daily", fresh)
    stale = [d.date().isoformat() for d in days if d.date().isoformat() not in present]
    store.drop_partitions("category_momentum_daily", stale)
    return store.read("category_momentum_daily")
