"""Upsert rules and their order independence."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendline import schemas
from trendline.operators import merge as M

T0 = datetime(2024, 12, 1, tzinfo=timezone.utc)
MCOLS = schemas.columns(schemas.MARKET)


def with_feed_columns(schema, id_name):
    return T.StructType(list(schema.fields) + [T.StructField("fetched_at", T.TimestampType()),
                                               T.StructField(id_name, T.LongType()),
                                               T.StructField("position", T.IntegerType())])


def market_batch(spark, rows):
    """rows: (fetched_hours, payload_id, position, uid, created_hours, status)"""
    data = [(uid, "auguria", "q", None, T0 + timedelta(hours=c), None, "u", st, T0 + timedelta(hours=f), pid, pos)
            for f, pid, pos, uid, c, st in rows]
    return spark.createDataFrame(data, with_feed_columns(schemas.MARKET, "payload_id"))


def test_market_first_creation_last_status(spark):
    stored = spark.createDataFrame([], schemas.MARKET)
    batch = market_batch(spark, [(1, 10, 0, "aug_1", 5, "open"), (2, 11, 0, "aug_1", 9, "closed")])
    (r,) = M.merge_markets(stored, batch).collect()
    assert r.created_at == datetime(2024, 12, 1, 5) and r.status == "closed"


def test_market_stored_keeps_vendor_and_creation(spark):
    stored = spark.createDataFrame([("aug_1", "other", "old", "c", T0, None, "u", "open")], schemas.MARKET)
    batch = market_batch(spark, [(1, 10, 0, "aug_1", 5, "paused")])
    (r,) = M.merge_markets(stored, batch).collect()
    assert (r.vendor, r.created_at, r.question, r.category, r.status) == ("other", datetime(2024, 12, 1), "q",
                                                                          None, "paused")


def test_market_merge_ignores_batch_order(spark):
    stored = spark.createDataFrame([("aug_1", "auguria", "s", None, T0, None, "u", "open")], schemas.MARKET)
    rows = [(1, 10, 0, "aug_1", 5, "a"), (3, 12, 1, "aug_2", 6, "b"), (2, 11, 0, "aug_2", 7, "c"),
            (4, 13, 0, "aug_1", 8, "d")]
    whole = M.merge_markets(stored, market_batch(spark, rows))
    step = stored
    for r in reversed(rows):
        step = M.merge_markets(step, market_batch(spark, [r]))
    assert sorted(whole.select(*MCOLS).collect()) == sorted(step.select(*MCOLS).collect())


def candle_batch(spark, rows):
    """rows: (fetched_hours, response_id, position, uid, ts_hours, price, volume, liquidity)"""
    data = [(u, T0 + timedelta(hours=t), p, v, lq, T0 + timedelta(hours=f), rid, pos)
            for f, rid, pos, u, t, p, v, lq in rows]
    return spark.createDataFrame(data, with_feed_columns(schemas.PRICE_TICK, "response_id"))


def test_tick_last_write_wins_with_nulls(spark):
    stored = spark.createDataFrame([("m", T0, 0.5, 10.0, 99.0)], schemas.PRICE_TICK)
    batch = candle_batch(spark, [(1, 5, 0, "m", 0, 0.6, 11.0, None)])
    (r,) = M.merge_ticks(stored, batch).collect()
    assert (r.price, r.volume_24h, r.liquidity) == (0.6, 11.0, None)


def test_tick_merge_is_idempotent_and_order_free(spark):
    stored = spark.createDataFrame([("m", T0, 0.5, 10.0, 99.0)], schemas.PRICE_TICK)
    rows = [(2, 6, 0, "m", 0, 0.7, 1.0, 1.0), (1, 5, 0, "m", 0, 0.6, 2.0, 2.0), (1, 5, 1, "m", 1, 0.1, 3.0, 3.0)]
    cols = schemas.columns(schemas.PRICE_TICK)
    once = M.merge_ticks(stored, candle_batch(spark, rows))
    twice = M.merge_ticks(once, candle_batch(spark, rows))
    assert sorted(once.select(*cols).collect()) == sorted(twice.select(*cols).collect())
    late_first = M.merge_ticks(M.merge_ticks(stored, candle_batch(spark, rows[:1])), candle_batch(spark, rows[1:]))
    assert sorted(late_first.select(*cols).collect()) == sorted(once.select(*cols).collect())
    assert once.where(F.col("ts") == T0).first().price == 0.7


def test_score_upsert_keeps_category_vendor_rank(spark):
    run = T0
    stored = spark.createDataFrame([("m", run, 40.0, 3, "old", "v0", 0.1, 0.1, 0.1, 1.0, 1.0, 1.0)],
                                   schemas.TREND_SCORE)
    batch = spark.createDataFrame([("m", run, 60.0, None, "new", "v1", None, 0.2, 0.2, 2.0, 2.0, None),
                                   ("n", run, 50.0, None, "c", "v", 0.0, 0.0, 0.0, 1.0, 1.0, 1.0)],
                                  schemas.TREND_SCORE)
    rows = {r.market_uid: r for r in M.merge_scores(stored, batch).collect()}
    m, n = rows["m"], rows["n"]
    assert (m.trend_score, m.category, m.vendor, m.rank, m.dvol_24h, m.liquidity_now) == (
        60.0, "old", "v0", 3, None, None)
    assert n.rank is None and n.category == "c"


def test_insert_if_absent_first_write_wins(spark):
    e = spark.createDataFrame([("m", T0, 1.0, 1.0, 1.0, 1.0)], schemas.TREND_SIGNAL)
    b = spark.createDataFrame([("m", T0, 2.0, 2.0, 2.0, 2.0), ("n", T0, 3.0, 3.0, 3.0, 3.0)], schemas.TREND_SIGNAL)
    once = M.insert_if_absent(e, b)
    again = M.insert_if_absent(once, b)
    assert sorted(once.collect()) == sorted(again.collect())
    assert {r.market_uid: r.dvol_24h for r in once.collect()} == {"m": 1.0, "n": 3.0}


def test_arranged_ticks_are_merged_without_another_shuffle(spark):
    day = F.to_date("ts").alias("tick_date")
    stored = spark.createDataFrame([("a", T0, 0.1, 1.0, 1.0), ("b", T0, 0.2, 1.0, 1.0), ("b", T0, 0.2, 1.0, 1.0)],
                                   schemas.PRICE_TICK).select(day, "*")
    batch = candle_batch(spark, [(1, 10, 0, "a", 0, 0.5, None, 2.0), (1, 10, 1, "c", 0, 0.6, 1.0, 2.0)]).select(day, "*")
    versions = M.tick_versions(stored, batch).repartitionByRange("tick_date", "market_uid", "ts")
    merged = M.newest_ticks(versions)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("rangepartitioning") == 1 and "hashpartitioning" not in plan and "Join" not in plan
    assert sorted((r.market_uid, r.price) for r in merged.collect()) == [("a", 0.5), ("b", 0.2), ("b", 0.2), ("c", 0.6)]
