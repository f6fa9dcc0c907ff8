"""Replay of many runs equals independent single runs on ticks truncated at each run time."""

from pyspark.sql import functions as F

from compare import rows_match
from trendline.functions.timeutil import instant_lit, run_times
from trendline.operators import replay
from trendline.plans import reads
from trendline.sources.tables import read_market, read_ticks


def test_replay_equals_independent_runs(spark, sf001):
    runs = run_times("2024-12-28 06:00:00", "2024-12-31 00:00:00", 6)
    market, ticks = read_market(spark, sf001), read_ticks(spark, sf001)
    got = replay.score_replay(market, ticks, runs).collect()
    expected = []
    for r in runs:
        expected += reads.ranked_run(market, ticks.where(F.col("ts") <= instant_lit(r)), r).collect()
    ok, msg = rows_match(got, expected)
    assert ok, msg


def test_asof_ticks_brute_force(spark, sf001):
    ticks = read_ticks(spark, sf001).where(F.col("market_uid").isin("aug_8800001", "aug_10000009"))
    cuts = run_times("2024-12-01 00:00:00", "2024-12-31 00:00:00", 72)
    got = {(r.market_uid, r.cutoff): r.ts for r in replay.asof_ticks(ticks, cuts).collect()}
    rows = ticks.select("market_uid", "ts").collect()
    for c in cuts:
        naive = c.replace(tzinfo=None)
        for uid in ("aug_8800001", "aug_10000009"):
            before = [r.ts for r in rows if r.market_uid == uid and r.ts <= naive]
            assert got.get((uid, naive)) == (max(before) if before else None)
