"""Versions, gaps, bars, episodes, vendor gaps and backtests on small tables made up for the tests."""

import math
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from compare import rows_match
from trendline import schemas
from trendline.operators import asof, backtest, history, replay, rollups, vendors

DAY = datetime(2024, 12, 1)


def hour(h):
    return DAY + timedelta(hours=h)


@pytest.fixture(scope="module")
def ticks(spark):
    nan, inf = float("nan"), float("inf")
    rows = [("a", hour(0), 0.5, 1.0, 9.0), ("a", hour(0.9), None, 2.0, None), ("a", hour(3), nan, None, 7.0),
            ("a", hour(4), 0.9, inf, None), ("a", hour(30), 0.2, 4.0, 5.0), ("a", datetime(1970, 1, 1), 0.1, 1.0, 1.0),
            ("b", hour(1), 0.3, 1.0, 1.0), ("b", hour(900), 0.4, 1.0, 1.0)]
    return spark.createDataFrame(rows, schemas.PRICE_TICK)


def test_gaps_are_whole_missing_hours(ticks):
    got = {tuple(r) for r in history.candle_gaps(ticks, hour(48)).collect()}
    assert got == {("a", hour(1), hour(3), 2), ("a", hour(5), hour(30), 25)}


def test_bars_skip_missing_measures_one_by_one(ticks):
    got = {(r.market_uid, r.day): tuple(r)[2:] for r in rollups.daily_bars(ticks).collect()}
    assert got["a", date(2024, 12, 1)] == (0.5, 0.9, 0.5, 0.9, 3.0, 7.0, 4)
    assert got["a", date(2024, 12, 2)] == (0.2, 0.2, 0.2, 0.2, 4.0, 5.0, 1)
    assert len(got) == 5


def test_versions_begin_where_a_record_differs(spark):
    stored = [("a", "v", "old", None, hour(0), None, "u", "open")]
    feed = [  # uid, question, fetched hour, payload, position
        ("a", "old", 1, 1, 0), ("a", "new", 2, 2, 0), ("a", "newer", 2, 2, 1), ("a", "newer", 3, 3, 0),
        ("a", "old", 4, 4, 0), ("b", "first", 5, 5, 0), ("b", "second", 5, 5, 1), ("b", "second", 6, 6, 0)]
    records = spark.createDataFrame(
        [(u, f"from {q}", q, None, hour(h), None, "u", "open", p, i, hour(h)) for u, q, h, p, i in feed],
        "market_uid string, vendor string, question string, category string, created_at timestamp, "
        "close_time timestamp, url string, status string, payload_id long, position int, fetched_at timestamp")
    got = history.market_history(spark.createDataFrame(stored, schemas.MARKET), records)
    assert {(r.market_uid, r.version, r.valid_from, r.valid_to, r.question, r.vendor) for r in got.collect()} == {
        ("a", 1, None, hour(2), "old", "v"), ("a", 2, hour(2), hour(4), "newer", "v"),
        ("a", 3, hour(4), None, "old", "v"), ("b", 1, hour(5), None, "second", "from first")}


def test_episodes_join_appearances_close_in_time(spark):
    runs = {0: "ab", 24: "ab", 49: "ba", 60: "cb"}                     # best first; only one market counts
    rows = [(u, hour(h), 90.0 - i - h / 100) for h, order in runs.items() for i, u in enumerate(order)]
    scores = spark.createDataFrame(rows, "market_uid string, run_at timestamp, trend_score double")
    assert {tuple(r) for r in history.trend_episodes(scores, n=1).collect()} == {
        ("a", hour(0), hour(24), 2, 1, 90.0, hour(0)), ("b", hour(49), hour(49), 1, 1, 89.51, hour(49)),
        ("c", hour(60), hour(60), 1, 1, 89.4, hour(60))}
    both = history.trend_episodes(scores, n=2, gap_hours=25).collect()
    assert sum(r.runs for r in both) == len(rows) and len(both) == 3


def test_widest_gap_between_vendors_equals_comparing_all_pairs(spark):
    rng = random.Random(1)
    market, tick, asked = [], [], {}
    for i in range(300):
        question, vendor = rng.randrange(40), rng.choice("xyz"[:1 + i % 3])
        price = rng.choice([None, float("nan"), 1.5] + [round(rng.random(), 3)] * 9)
        status = rng.choice(["open"] * 9 + ["open "])
        text = rng.choice(["Will it  be {}?", " will IT be {}?\n", "WILL\tit be {}?"]).format(question)
        market.append((f"m{i:03}", vendor, text, None, hour(0), None, "u", status))
        tick += [(f"m{i:03}", hour(0), 0.0, 1.0, 1.0), (f"m{i:03}", hour(1), price, 1.0, 1.0)]
        if status == "open" and price is not None and 0 <= price <= 1:
            asked.setdefault(question, []).append((f"m{i:03}", vendor, price))
    market.append(("blank", "x", " \n", None, hour(0), None, "u", "open"))
    expected = {}
    for offers in asked.values():
        gaps = [abs(p - q) for _, v, p in offers for _, w, q in offers if v != w]
        if gaps:
            expected[min(offers)[0]] = (len({v for _, v, _ in offers}), len(offers), max(gaps))
    got = vendors.cross_vendor_gaps(spark.createDataFrame(market, schemas.MARKET),
                                    spark.createDataFrame(tick, schemas.PRICE_TICK)).collect()
    assert {r.first_uid: (r.vendors, r.markets, r.gap) for r in got} == expected
    price = {u: p for offers in asked.values() for u, _, p in offers}
    assert all(price[r.high_uid] - price[r.low_uid] == r.gap for r in got)


def test_latest_tick_at_any_instant(spark, ticks):
    rows = sorted(ticks.collect(), key=lambda t: t.ts)
    asked = [(u, hour(h)) for u in "abz" for h in (-9, 0, 0.5, 1, 29, 30, 31, 2000)]
    got = asof.latest_at(ticks, spark.createDataFrame(asked * 2, "market_uid string, at timestamp")).collect()
    found = {(r.market_uid, r.at): r.tick and r.tick.ts for r in got}
    assert len(got) == len(asked) and found == {
        (u, at): max((t.ts for t in rows if t.market_uid == u and t.ts <= at), default=None) for u, at in asked}


def mean_ranks(values):
    ordered = sorted(values)
    return [ordered.index(v) + (ordered.count(v) - 1) / 2 for v in values]


def spearman(pairs):
    pairs = [p for p in pairs if all(v is not None and math.isfinite(v) for v in p)]
    x, y = (mean_ranks(side) for side in zip(*pairs)) if pairs else ([], [])
    if len(set(x)) < 2 or len(set(y)) < 2:
        return None
    dx, dy = ([v - sum(side) / len(side) for v in side] for side in (x, y))
    return sum(a * b for a, b in zip(dx, dy)) / math.sqrt(sum(a * a for a in dx) * sum(b * b for b in dy))


def test_rank_correlations_with_ties_and_missing_values(spark):
    rng = random.Random(2)
    values = [None, float("nan"), float("inf"), 0.0, 1.0, 1.0, 2.0, 3.5]
    rows = [(g, rng.choice(values), rng.choice(values), 1.0) for g in range(3) for _ in range(40)]
    rows += [(9, 1.0, 2.0, 3.0)]
    df = spark.createDataFrame(rows, "g int, s double, o double, c double")
    got = {r.g: (r.o, r.c) for r in backtest.rank_correlations(df, ["g"], ["s"], ["o", "c"]).collect()}
    for g in (0, 1, 2, 9):
        expected = spearman([(s, o) for h, s, o, _ in rows if h == g])
        assert got[g][1] is None
        assert got[g][0] is None if expected is None else got[g][0] == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("hours", [[0, 6, 12, 18], [0, 1, 5, 7, 20], [3]])
def test_first_cutoff(spark, hours):
    cutoffs = [hour(h) for h in hours]
    times = [hour(h) + timedelta(microseconds=d) for h in range(-2, 23) for d in (-1, 0, 1)]
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp")
    got = df.select("ts", replay.first_cutoff(df.ts, cutoffs).alias("n")).collect()
    assert all(r.n == sum(c < r.ts for c in cutoffs) for r in got)


def test_views_of_ticks_are_looked_up_in_one_pass(spark):
    day = [hour(24 * d) for d in range(3)]
    ticks = spark.createDataFrame(
        [("a", day[0], 0.1, 0, False), ("a", day[0], 0.2, 1, True), ("a", day[1], 0.3, 1, True), ("b", day[2], 0.4, 0, False)],
        "market_uid string, ts timestamp, price double, _seq int, fetched boolean").selectExpr(
        "*", "1D volume_24h", "null::double liquidity")
    instants = spark.createDataFrame([(m, d) for m in "ab" for d in day], "market_uid string, at timestamp")
    got = asof.latest_at(ticks, instants, {"old": ~ticks.fetched, "new": F.lit(True)})
    rows = {(r.market_uid, r["at"].day): (r.old and r.old.price, r.new and r.new.price) for r in got.collect()}
    assert rows == {("a", 1): (0.1, 0.2), ("a", 2): (0.1, 0.3), ("a", 3): (0.1, 0.3),
                    ("b", 1): (None, None), ("b", 2): (None, None), ("b", 3): (0.4, 0.4)}
    assert got.select("old.*").columns == list(asof.TICK)
