"""Repair, price shocks, rescoring after late candles and streamed category averages; all rows are made up."""

import math
import random
from datetime import datetime, timedelta

from compare import rows_match
from trendline import schemas
from trendline.operators import repair, rollups
from trendline.plans import maintain
from trendline.session import new_run_folder
from trendline.sources.store import TableStore
from trendline.streaming import jobs as streaming

T0 = datetime(2024, 12, 20)
NAN, INF = float("nan"), float("inf")


def hour(h):
    return T0 + timedelta(hours=h)


def tick_store(spark, name, ticks):
    store = TableStore.create(spark, new_run_folder(spark, name))
    store.overwrite_partitions("price_tick", maintain.M.with_tick_seq(spark.createDataFrame(ticks, schemas.PRICE_TICK)))
    maintain.refresh_daily_last(store)
    return store


def test_repair_quarantines_and_rescales_once(spark):
    ticks = [("a", hour(0), 0.5, NAN, 1.0), ("a", hour(1), INF, 2.0, 1.0), ("a", hour(2), -0.1, 2.0, INF),
             ("b", hour(0), 40.0, 2.0, 1.0), ("b", hour(1), 0.5, 2.0, 1.0), ("b", hour(2), 101.0, 2.0, 1.0),
             ("b", datetime(1970, 1, 1), 50.0, 2.0, 1.0), ("c", hour(0), 1.0, 2.0, 1.0),
             ("c", hour(99), 50.0, 2.0, 1.0)]
    expected = [("a", hour(0), 0.5, None, 1.0, None), ("a", hour(1), None, 2.0, 1.0, None),
                ("a", hour(2), -0.1, 2.0, INF, "bad_price"), ("b", hour(0), 0.4, 2.0, 1.0, None),
                ("b", hour(1), 0.005, 2.0, 1.0, None), ("b", hour(2), 101.0, 2.0, 1.0, "bad_price"),
                ("b", datetime(1970, 1, 1), 50.0, 2.0, 1.0, "no_time"), ("c", hour(0), 1.0, 2.0, 1.0, None),
                ("c", hour(99), 50.0, 2.0, 1.0, "future")]
    store = tick_store(spark, "repair", ticks)
    for _ in range(2):                                        # repairing again changes nothing
        ok, said = rows_match(maintain.repair_ticks(store, hour(50)).collect(), expected)
        assert ok, said
    assert store.read("price_tick").count() == 5 and "1970-01-01" not in store.dates("price_tick")


def test_shocks_equal_a_plain_scan(spark):
    rng = random.Random(7)
    ticks, expected = [], set()
    for market, step in (("busy", 0.7), ("slow", 9.0)):
        price, past = 0.5, []
        for i in range(700 if step < 1 else 150):
            before, ts = price, hour(i * step)
            price = round(price + rng.choice([0, 0.001, -0.001] * 20 + [0.2, -0.2]), 4)
            ticks.append((market, ts, price, None, None))
            if i:
                recent = [c for t, c in past if t >= ts - timedelta(days=7)]
                usual = math.sqrt(sum(c * c for c in recent) / len(recent)) if recent else 0
                if len(recent) >= 24 and round(abs(price - before), 9) > round(3 * usual, 9):
                    expected.add((market, ts))
                past.append((ts, price - before))
        ticks.append((market, hour(i * step + 0.1), NAN, None, None))
    got = repair.price_shocks(spark.createDataFrame(ticks, schemas.PRICE_TICK), "2026-01-01 00:00:00")
    assert {(r.market_uid, r.ts) for r in got.collect()} == expected and len(expected) > 5
    # frames that begin at a value are summed anew for every tick
    assert "RangeFrame, -" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_late_candles_correct_the_runs_they_touch(spark):
    store = tick_store(spark, "late", [(u, hour(h), 0.5, 10.0, 10.0)
                                       for u in ("aug_1", "aug_2") for h in range(0, 72, 6)])
    store.write_market(spark.createDataFrame(
        [(u, "v", "q", "now", hour(0), None, "u", "open") for u in ("aug_1", "aug_2")], schemas.MARKET))
    runs = [hour(h) for h in (30, 48, 66)]
    maintain.backfill_scores(store, runs)
    before = {(r.market_uid, r.run_at): r for r in store.read("trend_score").collect()}
    body = f'[{{"t": {int(hour(47).timestamp()) * 1000}, "close": 0.7, "volume": 20, "liquidity": 10}}]'
    late = spark.createDataFrame([(1, 1, "1", hour(70), 200, body)], schemas.CANDLE_RESPONSES)
    late_run = maintain.rescore_late_candles(store, late).collect()
    assert late_run == []                                     # hour 48 has a tick of its own, so nothing rests on 47
    body = f'[{{"t": {int(hour(42).timestamp()) * 1000}, "close": 0.7, "volume": 20, "liquidity": 10}}]'
    revised = spark.createDataFrame([(2, 1, "1", hour(71), 200, body)], schemas.CANDLE_RESPONSES)
    rows = maintain.rescore_late_candles(store, revised).collect()
    assert [(r.market_uid, r.run_at, r["rank"]) for r in rows] == [("aug_1", hour(66), 2)]
    assert rows[0].old_score == before["aug_1", hour(66)].trend_score > rows[0].trend_score
    after = {(r.market_uid, r.run_at): r for r in store.read("trend_score").collect()}
    assert {k for k in after if after[k].trend_score != before[k].trend_score} == {("aug_1", hour(66))}
    assert after["aug_2", hour(66)]["rank"] == 1 and maintain.rescore_late_candles(store, revised).collect() == []


def test_streamed_averages_follow_a_change_of_category(spark):
    store = TableStore.create(spark, new_run_folder(spark, "stream"))
    landing, seen = store.path("_landing"), None
    for day, category in ((0, "old"), (1, "new")):
        rows = [(u, hour(h), 10.0 * i + h, None if i else 0.5)
                for i, u in enumerate("ab") for h in (24 * day, 3, 5 + day)]
        scores = spark.createDataFrame(rows, "market_uid string, run_at timestamp, trend_score double, dvol_24h double")
        scores = spark.createDataFrame([], schemas.TREND_SCORE).unionByName(scores, allowMissingColumns=True)
        scores.write.mode("append").parquet(landing)
        seen = scores if seen is None else seen.unionByName(scores)
        market = spark.createDataFrame([("a", category), ("b", "new")], "market_uid string, category string")
        streaming.category_daily_stream(spark, landing, store, store.path("_checkpoint"))
        ok, said = rows_match(streaming.read_category_daily(store, market).collect(),
                              rollups.category_daily(seen, market).collect())
        assert ok, said
