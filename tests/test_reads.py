"""Search patterns, argument bounds, trailing-day windows and refresh windows."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from trendline import schemas
from trendline.operators import reads, rollups

T0 = datetime(2024, 12, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def market(spark):
    rows = [(f"m{i}", "v", q, None, T0.replace(day=1 + i), None, "u", "open")
            for i, q in enumerate(["ABC", "a_c", "100% sure", "x\\y", "plain", "İstanbul cup"])]
    return spark.createDataFrame(rows, schemas.MARKET)


def found(market, q):
    return sorted(r.market for r in reads.search_markets(market, q).collect())


def test_wildcards_and_escapes(market):
    assert found(market, "a_c") == ["ABC", "a_c"]
    assert found(market, "a\\_c") == ["a_c"]
    assert found(market, "0\\%") == ["100% sure"]
    assert found(market, "x\\\\y") == ["x\\y"]
    assert found(market, "\\ain") == ["plain"]
    assert len(found(market, "")) == 6
    assert found(market, "CUP") == ["İstanbul cup"]


def test_search_order_and_limit(spark):
    rows = [(f"m{i:03d}", "v", "cup", None, T0, None, "u", "open") for i in range(60)]
    out = reads.search_markets(spark.createDataFrame(rows, schemas.MARKET), "cup").collect()
    assert len(out) == 50 and [r.market_uid for r in out] == sorted(r.market_uid for r in out)


def test_argument_bounds(spark, market):
    scores = spark.createDataFrame([], schemas.TREND_SCORE)
    for bad in (0, 101, 5.0, True):
        with pytest.raises(ValueError):
            reads.top_trends(scores, market, n=bad)
    index = spark.createDataFrame([], schemas.CATEGORY_INDEX)
    for bad in (0, 91):
        with pytest.raises(ValueError):
            rollups.category_momentum(index, days=bad)


def test_trailing_days_are_inclusive(spark):
    rows = [("c", date(2024, 12, d), 1.0, 0.0, 0.0) for d in (23, 24, 31)] + [("c", date(2025, 1, 2), 1.0, 0.0, 0.0)]
    index = spark.createDataFrame(rows, schemas.CATEGORY_INDEX)
    got = [r.date for r in rollups.category_momentum(index, 7, "2024-12-31").collect()]
    assert got == [date(2025, 1, 2), date(2024, 12, 31), date(2024, 12, 24)]


def test_refresh_window_days():
    days = rollups.refresh_window_days("2024-12-31 00:00:00")
    assert [d.date() for d in days] == [date(2024, 12, d) for d in range(24, 30)]
    days = rollups.refresh_window_days("2024-12-31 00:30:00")
    assert days[0].date() == date(2024, 12, 25) and days[-1].date() == date(2024, 12, 29)


def test_search_folds_case_per_character(spark):
    from trendline import schemas
    from trendline.operators.reads import search_markets
    names = schemas.columns(schemas.MARKET)
    market = spark.createDataFrame([(q,) for q in ("ΟΔΟΣ", "İstanbul")], "question string")
    for name in names:
        if name != "question":
            market = market.withColumn(name, F.lit(None).cast(schemas.MARKET[name].dataType))
    assert [search_markets(market, q).count() for q in ("οδοσ", "istanbul", "cup")] == [1, 1, 0]


@pytest.fixture()
def latest(spark):
    """Two made-up runs; in the later one ranks are stale, missing or of a market that is gone."""
    rows = [("a", "2024-12-30 00:00:00", 99.0, 1, 0.9), ("a", "2024-12-31 00:00:00", 10.0, 1, -0.2),
            ("b", "2024-12-31 00:00:00", 90.0, 2, 0.5), ("c", "2024-12-31 00:00:00", 95.0, None, None),
            ("d", "2024-12-31 00:00:00", 80.0, 3, 0.1), ("gone", "2024-12-31 00:00:00", 70.0, 4, 0.7)]
    scores = spark.createDataFrame([], schemas.TREND_SCORE).unionByName(
        spark.createDataFrame(rows, "market_uid string, run_at string, trend_score double, rank int, dprice_24h double")
        .withColumns({"run_at": F.col("run_at").cast("timestamp"), "category": F.lit("at first write")}),
        allowMissingColumns=True)
    markets = [("a", "sports"), ("b", "sports"), ("c", "politics"), ("d", None)]
    market = spark.createDataFrame([], schemas.MARKET).unionByName(
        spark.createDataFrame(markets, "market_uid string, category string")
        .withColumn("question", F.upper("market_uid")),
        allowMissingColumns=True)
    return scores, market


def uids(df):
    return [r["market_uid"] for r in df.collect()]


def test_latest_run_scores_are_those_of_known_markets(latest):
    rows = {r["market_uid"]: r for r in reads.latest_run_scores(*latest).collect()}
    assert set(rows) == {"a", "b", "c", "d"}
    assert rows["a"]["trend_score"] == 10.0 and rows["a"]["category"] == "sports" and rows["a"]["market"] == "A"


def test_top_trends_follow_stored_ranks(latest):
    assert uids(reads.top_trends(*latest)) == ["a", "b", "d", "c"]          # stale ranks count, missing ones come last
    assert uids(reads.top_trends(*latest, n=2)) == ["a", "b"]
    assert uids(reads.top_trends(*latest, category="politics")) == ["c"]


def test_category_leaders_per_current_category(latest):
    rows = reads.category_leaders(*latest, per_category=1).collect()
    assert {(r["category"], r["place"], r["market_uid"]) for r in rows} == {("sports", 1, "a"), ("politics", 1, "c")}


def test_market_movers_by_absolute_change(latest):
    rows = reads.market_movers(*latest).collect()
    assert {(r["category"], r["place"], r["market_uid"]) for r in rows} == {("sports", 1, "b"), ("sports", 2, "a")}
