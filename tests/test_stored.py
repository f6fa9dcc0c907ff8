"""A lasting store: cycles add up, a run leaves other runs' files alone, reads prune dates and buckets."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from trendline import schemas
from trendline.functions.timeutil import utc_date
from trendline.operators import reads
from trendline.plans import maintain, stored
from trendline.session import new_run_folder

T0 = datetime(2024, 12, 30)


def candles(start, price):
    """Made-up candles, one an hour for 30 hours."""
    rows = ",".join(f'{{"t": {int((start + timedelta(hours=h)).timestamp()) * 1000}, "close": {price + h / 100}, '
                    f'"volume": {100 + h}, "liquidity": 50}}' for h in range(30))
    return f"[{rows}]"


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Two made-up fetches of three markets; between them market 2 is renamed and market 3 appears."""
    folder = str(tmp_path_factory.mktemp("landed"))
    market = '{{"id": "{}", "question": "{}", "category": "{}", "createdAt": 0}}'
    first = f'[{market.format(1, "One", "a")}, {market.format(2, "Two", "a")}]'
    second = f'[{market.format(2, "Two again", "b")}, {market.format(3, "Three", "b")}]'
    payloads = [(1, T0, "u", 200, first), (2, T0 + timedelta(hours=1), "u", 200, second), (3, T0, "u", 500, "down")]
    spark.createDataFrame(payloads, schemas.MARKET_PAYLOADS).write.parquet(f"{folder}/market_payloads.parquet")
    responses = [(i, 1, str(i), T0 + timedelta(hours=i // 3), 200, candles(T0 - timedelta(hours=30), i / 10))
                 for i in (1, 2, 3)]
    spark.createDataFrame(responses, schemas.CANDLE_RESPONSES).write.parquet(f"{folder}/candle_responses.parquet")
    return folder


def files(store, name):
    return {r[0] for r in store.read_raw(name).select(F.input_file_name()).distinct().collect()}


def test_bulk_runs_are_found_and_replaced_in_place(spark):
    store = stored.TableStore.create(spark, new_run_folder(spark, "bulk"))
    old = spark.createDataFrame([("a", T0, 10.0, 1), ("a", T0 + timedelta(hours=6), 20.0, 1)],
                                "market_uid string, run_at timestamp, trend_score double, rank int")
    empty = spark.createDataFrame([], schemas.TREND_SCORE)
    store.overwrite_partitions("trend_score", empty.unionByName(old, allowMissingColumns=True))
    batch = [("a", T0, 30.0), ("b", T0, 40.0), ("a", T0 + timedelta(hours=1), 50.0)]
    batch = empty.unionByName(spark.createDataFrame(batch, "market_uid string, run_at timestamp, trend_score double"),
                              allowMissingColumns=True)
    maintain._merge_run_partitions(store, batch, rank_at=[T0])
    got = {(r.market_uid, r.run_at.hour, r.trend_score, r["rank"], r.run == 0)
           for r in store.read_raw("trend_score").collect()}
    assert got == {("a", 0, 30.0, 2, True), ("b", 0, 40.0, 1, True), ("a", 6, 20.0, 1, True),
                   ("a", 1, 50.0, None, False)}
    doomed = spark.createDataFrame([("b",)], "market_uid string")
    maintain.cascade_delete(store, doomed)
    assert store.read("trend_score").count() == 3


def test_small_market_batch_rewrites_only_its_buckets(spark):
    store = stored.TableStore.create(spark, new_run_folder(spark, "buckets"))
    many = spark.range(500).select(F.concat(F.lit("aug_"), "id").alias("market_uid"), F.lit("q").alias("question"))
    empty = store.read_raw("market")
    store.write_market(empty.unionByName(many, allowMissingColumns=True))
    before = files(store, "market")
    payload = [(1, T0, "u", 200, '[{"id": 7, "question": "changed"}, {"id": "new"}]')]     # made up
    maintain.ingest_market_payloads(store, spark.createDataFrame(payload, schemas.MARKET_PAYLOADS))
    after = files(store, "market")
    assert len(after - before) <= 2 and len(before & after) >= len(before) - 2
    assert store.read("market").count() == 501 and store.read("market").where("question = 'changed'").count() == 1
    store.write_market(store.read_raw("market").where("market_uid = 'aug_7'"))
    assert store.read("market").count() == 1


def test_latest_run_reads_one_date(spark):
    store = stored.TableStore.create(spark, new_run_folder(spark, "latest"))
    rows = spark.range(5).select(F.lit("a").alias("market_uid"), (F.lit(T0) + F.make_dt_interval("id")).alias("run_at"))
    store.overwrite_partitions("trend_score", spark.createDataFrame([], schemas.TREND_SCORE).unionByName(
        rows, allowMissingColumns=True))
    newest = store.read_latest_date("trend_score")
    assert [r[0].isoformat() for r in newest.select(utc_date(F.col("run_at"))).collect()] == ["2025-01-03"]
    plan = reads.latest_run_rows(newest)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_date" in plan


def test_bars_outlive_their_ticks(spark):
    store = stored.TableStore.create(spark, new_run_folder(spark, "bars"))
    old = [("a", datetime(2024, 1, 1, h), h / 10, 1.0, 1.0) for h in range(5)]
    store.overwrite_partitions("price_tick", maintain.M.with_tick_seq(spark.createDataFrame(old, schemas.PRICE_TICK)))
    maintain.refresh_daily_bars(store)
    bars = store.read("daily_bars").collect()
    maintain.retention(store, "price_tick", T0, 90)
    late = spark.createDataFrame([("a", datetime(2024, 1, 1, 9), 0.9, 1.0, 1.0, 1, 0, T0)],
                                 "market_uid string, ts timestamp, price double, volume_24h double, liquidity double, "
                                 "response_id long, position int, fetched_at timestamp")
    maintain.upsert_tick_batch(store, late)
    assert store.read("price_tick").count() == 1 and store.read("daily_bars").collect() == bars and bars[0].close == 0.4
