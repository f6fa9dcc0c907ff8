"""Hand-worked scoring cases, one per branch of the score rules (now = 2024-01-31 00:00 UTC)."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from trendline import schemas
from trendline.operators import reads, replay, scoring, snapshot
from trendline.operators.ranking import rank_runs

NOW = datetime(2024, 1, 31, tzinfo=timezone.utc)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def at(hours):
    return NOW + timedelta(hours=hours)


# id: (created, status, [(hour, price, volume, liquidity)])
CASES = {
    "a": (at(-72), "open", [(-25, 0.1, 1, 1), (-24, 0.4, 100, 1000), (-23, 0.99, 9, 9), (0, 0.5, 150, 1100)]),
    "b": (at(0), "open", [(-24, 0.1, 10, 10), (0, 0.9, 1000, 1000)]),
    "b2": (at(0), "open", [(-24, 0.1, 10, 10), (0, 0.9, 1000, 1000)]),
    "c": (EPOCH, "open", [(-24, 0.9, 1000, 1000), (0, 0.1, 1, 1)]),
    "d": (at(-12), "open", [(-1, 0.5, 100, 100)]),
    "e": (EPOCH, "open", [(-24, 0.5, 100, 100), (0, 0.0, 0.0, 0.0)]),
    "f": (at(-144), "open", [(-48, 0.5, 100, 100)]),
    "g": (EPOCH, "open", [(-24, 0.5, 100, 100), (-1, 0.7, 150, 300), (0, None, 200, None)]),
    "h": (EPOCH, "open", [(-24, 0.5, 100, 100), (0, 0.5, 100, 100), (1, 0.7, 100, 100)]),
    "i": (at(72), "open", [(0, 0.5, 100, 100)]),
    "j": (at(0), "paused", [(0, 0.5, 100, 100)]),
    "k": (at(0), "open", []),
}
EXPECTED = {  # id: (score, rank)
    "b": (100.0, 1), "b2": (100.0, 2), "g": (70.0, 3), "a": (64.339397, 4), "i": (63.591409, 5),
    "d": (54.232409, 6), "h": (53.0, 7), "f": (50.676676, 8), "e": (46.25, 9), "c": (17.75, 10),
}


@pytest.fixture(scope="module")
def tables(spark):
    markets = [(uid, "auguria", f"Q {uid}", "sports" if uid in ("a", "d") else "misc", created, None,
                f"https://x/{uid}", status) for uid, (created, status, _) in CASES.items()]
    ticks = [(uid, at(h), p, v, lq) for uid, (_, _, tl) in CASES.items() for (h, p, v, lq) in tl]
    return (spark.createDataFrame(markets, schemas.MARKET),
            spark.createDataFrame([(u, t, _f(p), _f(v), _f(lq)) for u, t, p, v, lq in ticks], schemas.PRICE_TICK))


def _f(x):
    return None if x is None else float(x)


def ranked(market, ticks, now=NOW, min_liq=0.0):
    scored = scoring.trend_scores(snapshot.market_snapshot(market, ticks, now), now)
    return rank_runs(scoring.liquidity_gate(scored, min_liq))


def test_scores_and_ranks(tables):
    rows = {r.market_uid: r for r in ranked(*tables).collect()}
    assert set(rows) == set(EXPECTED)
    for uid, (score, rank) in EXPECTED.items():
        assert rows[uid].trend_score == pytest.approx(score, abs=1e-6), uid
        assert rows[uid].rank == rank, uid


def test_deltas_follow_the_rules(tables):
    rows = {r.market_uid: r for r in ranked(*tables).collect()}
    assert rows["a"].dvol_24h == pytest.approx(0.5) and rows["a"].dprice_24h == pytest.approx(0.1)
    assert rows["d"].dvol_24h is None and rows["d"].dprice_24h is None
    assert rows["e"].dvol_24h is None and rows["e"].dprice_24h == pytest.approx(-0.5)
    assert rows["f"].dvol_24h == 0.0 and rows["f"].dliq_24h == 0.0
    assert rows["g"].dvol_24h == pytest.approx(1.0) and rows["g"].dliq_24h is None
    assert rows["h"].dprice_24h == pytest.approx(0.2)


def test_liquidity_gate_drops_low_and_null(tables):
    kept = {r.market_uid for r in ranked(*tables, min_liq=100).collect()}
    assert kept == set(EXPECTED) - {"c", "e", "g"}
    ranks = sorted(r.rank for r in ranked(*tables, min_liq=100).collect())
    assert ranks == list(range(1, len(kept) + 1))


def test_replay_hides_later_ticks(tables):
    market, ticks = tables
    rows = {r.market_uid: r for r in replay.score_replay(market, ticks, [NOW]).collect()}
    assert rows["h"].trend_score == pytest.approx(50.0)
    assert rows["a"].trend_score == pytest.approx(64.339397, abs=1e-6)


def test_top_trends_in_category_keeps_global_ranks(spark, tables):
    market, ticks = tables
    run = ranked(market, ticks).select(*schemas.columns(schemas.TREND_SCORE))
    top = reads.top_trends(run, market, n=10, category="sports").collect()
    assert [(r.market_uid, r.rank) for r in top] == [("a", 4), ("d", 6)]
    with pytest.raises(ValueError):
        reads.top_trends(run, market, n=0)


def test_no_python_in_scoring_plan(tables):
    plan = ranked(*tables)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scores_stay_in_range(spark, tables):
    market, ticks = tables
    noisy = ticks.unionByName(spark.createDataFrame(
        [("d", at(-30), float("nan"), float("inf"), -1.0)], schemas.PRICE_TICK))
    out = ranked(market, noisy).agg(F.min("trend_score"), F.max("trend_score")).first()
    assert 17.75 <= out[0] <= out[1] <= 100.0
