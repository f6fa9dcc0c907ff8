"""Score history replay: many runs at once, each seeing only ticks up to its own time.

For a set of cutoff instants (every run time and every run time minus 24
hours) each tick is assigned to the first cutoff at or after it, by arithmetic
where the cutoffs are evenly spaced and by binary search elsewhere. A grouped
``max_by`` per (market, cutoff bucket) keeps the newest tick of each bucket;
that aggregation has a map-side partial step, so even a market holding a
large share of all ticks leaves each map task as at most one row per bucket.
Carrying each bucket's tick forward to later cutoffs (a window over at most
as many rows per market as there are cutoffs) gives the as-of tick for
every (market, cutoff) without pairing runs with ticks.

``feed_snapshots`` does the same with two clocks: the time of a tick, and the
time at which the feed showed this version of it.
"""

from datetime import timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from trendline.functions.timeutil import as_instant, instant_lit, micros
from trendline.operators import scoring, snapshot
from trendline.operators.ranking import rank_runs

MEASURES = snapshot.MEASURES


def first_cutoff(ts, cutoffs):
    """Place (from 0) of the first of some ascending instants at or after ts; their number if none is."""
    at = [micros(c) for c in cutoffs]
    time = F.unix_micros(ts)
    steps = {b - a for a, b in zip(at, at[1:])}
    if len(steps) == 1:
        past = F.greatest(time, F.lit(at[0])) - F.lit(at[0])
        step = steps.pop()
        return F.least(F.call_function("div", past + F.lit(step - 1), F.lit(step)), F.lit(len(at))).cast("int")

    def search(low, high):
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(time <= F.lit(at[middle]), search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(at))


def asof_ticks(ticks, cutoffs):
    """Per market and cutoff c: the newest tick with ts <= c (markets with no such tick omitted).

    Columns: market_uid, cutoff, ts, price, volume_24h, liquidity.
    """
    cut = sorted({as_instant(c) for c in cutoffs})
    arr = F.array(*[instant_lit(c) for c in cut])
    bucket = first_cutoff(F.col("ts"), cut)
    visible = ticks.where(F.col("ts") <= instant_lit(cut[-1]))
    per = (visible.withColumn("_b", bucket).where(F.col("_b") < F.lit(len(cut)))
           .groupBy("market_uid", "_b")
           .agg(F.max("ts").alias("ts"), *[F.max_by(m, "ts").alias(m) for m in MEASURES]))
    w = Window.partitionBy("market_uid").orderBy("_b")
    per = per.withColumn("_next", F.lead("_b", 1, len(cut)).over(w))
    spread = per.withColumn("_ci", F.explode(F.sequence(F.col("_b"), F.col("_next") - F.lit(1))))
    return spread.select("market_uid", F.element_at(arr, F.col("_ci") + F.lit(1)).alias("cutoff"), "ts",
                         *MEASURES)


def replay_snapshot(market, ticks, run_times, lookback_hours=24):
    """market_snapshot for every run time, each bounded to ticks with ts <= run time."""
    runs = [as_instant(r) for r in run_times]
    back = timedelta(hours=lookback_hours)
    tick = F.struct("ts", *MEASURES)
    # Each tick serves the run at its cutoff as the newest one and the run a day later as the baseline.
    roles = F.explode(F.array(
        F.struct(F.col("cutoff").alias("run_at"), tick.alias("now"), F.lit(None).alias("prev")),
        F.struct((F.col("cutoff") + F.lit(back)).alias("run_at"), F.lit(None).alias("now"), tick.alias("prev"))))
    pairs = (asof_ticks(ticks, runs + [r - back for r in runs]).select("market_uid", roles.alias("r"))
             .where(F.col("r.run_at").isin(runs)).groupBy("market_uid", "r.run_at")
             .agg(F.max("r.now").alias("now"), F.max("r.prev").alias("prev")).where(F.col("now").isNotNull()))
    mk = snapshot.open_markets(market).select("market_uid", "vendor", "category", "created_at")
    return mk.join(pairs, "market_uid").select("run_at", *snapshot_columns())


def snapshot_columns():
    """The snapshot's columns from the tick structs ``now`` and ``prev``."""
    short = {"ts": "ts", "price": "price", "volume_24h": "vol", "liquidity": "liq"}
    return ["market_uid", "vendor", "category", "created_at",
            *[F.col(f"{when}.{c}").alias(f"{name}_{when}") for when in ("now", "prev") for c, name in short.items()]]


def _cycle(ts, step):
    """Number of the first cycle at or after ts; cycle n runs n steps (of microseconds) after 1970."""
    time = F.unix_micros(ts)
    return F.call_function("div", time + F.pmod(-time, F.lit(step)), F.lit(step))


def feed_snapshots(markets, candles, first, last, step_minutes=30, lookback_hours=24):
    """Snapshots of every cycle from ``first`` to ``last``, each seeing only what the feeds had shown by then.

    markets and candles are normalized feed records with their fetch times. A cycle at R knows the versions
    fetched by R: of each tick the last of them, and of each market the last, with the vendor and creation
    time of the first. A tick becomes the newest one once fetched, and can be a baseline once it is also a
    day old. From then on only a greater tick replaces it, so running maxima over the few cycles at which a
    market changed give every cycle's state, and no cycle is paired with the feeds' records.
    """
    step = step_minutes * 60_000_000
    seq = F.struct("fetched_at", F.col("id"), "position")
    ends = F.lit(as_instant(last))
    m = markets.withColumn("id", F.col("payload_id")).select(
        "market_uid", _cycle(F.col("fetched_at"), step).alias("cycle"),
        F.struct(seq.alias("seq"), "vendor", "created_at").alias("first"),
        F.struct(seq.alias("seq"), "category", "status").alias("last"))
    c = candles.withColumn("id", F.col("response_id")).select(
        "market_uid", _cycle(F.col("fetched_at"), step).alias("cycle"), "ts",
        F.struct("ts", seq.alias("seq"), *MEASURES).alias("tick"))
    day_old = F.greatest("cycle", _cycle(F.col("ts") + F.lit(timedelta(hours=lookback_hours)), step))
    changes = (m.unionByName(c.select("market_uid", "cycle", F.col("tick").alias("now")), allowMissingColumns=True)
               .unionByName(c.where(F.col("ts") <= ends).select("market_uid", day_old.alias("cycle"),
                                                                F.col("tick").alias("prev")), allowMissingColumns=True)
               .where(F.col("cycle") <= _cycle(ends, step)))
    kinds = {"first": F.min, "last": F.max, "now": F.max, "prev": F.max}
    changes = changes.groupBy("market_uid", "cycle").agg(*[f(c).alias(c) for c, f in kinds.items()])
    so_far = Window.partitionBy("market_uid").orderBy("cycle")
    until = F.lead("cycle", 1).over(so_far)
    states = changes.select("market_uid", "cycle", F.coalesce(until - 1, _cycle(ends, step)).alias("until"),
                            *[f(c).over(so_far).alias(c) for c, f in kinds.items()])
    cycles = F.explode(F.sequence(F.greatest("cycle", _cycle(F.lit(as_instant(first)), step)), "until"))
    return (states.where((F.col("last.status") == "open") & F.col("now").isNotNull())
            .withColumn("run_at", cycles).withColumn("run_at", F.timestamp_micros(F.col("run_at") * F.lit(step)))
            .select("run_at", "now", "prev", "market_uid", "first.vendor", "last.category", "first.created_at")
            .select("run_at", *snapshot_columns()))


def score_replay(market, ticks, run_times, min_liq=0.0):
    """Ranked scores of every run time, as independent runs would have produced them."""
    snap = replay_snapshot(market, ticks, run_times)
    scored = scoring.trend_scores(snap, run_at_col="run_at")
    gated = scoring.liquidity_gate(scored, min_liq)
    return rank_runs(gated).select(*scoring.SCORE_COLUMNS, "rank")
