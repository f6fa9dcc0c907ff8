"""Table store jobs: partition pruning, reruns, retention, compaction and scoring runs."""

import pytest
from pyspark.sql import functions as F

from compare import rows_match
from trendline import schemas
from trendline.plans import jobs, maintain
from trendline.session import new_run_folder
from trendline.sources.store import TableStore
from trendline.sources.tables import read_candle_responses

TICKS = schemas.columns(schemas.PRICE_TICK)


@pytest.fixture()
def store(spark, sf001):
    return jobs.new_store(spark, "test", sf001, ("market", "price_tick", "trend_score"))


def test_dated_reads_prune_partitions(store):
    df = store.read_raw("price_tick").where(F.col("tick_date") == F.lit("2024-12-30").cast("date"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(tick_date" in plan


def test_candle_ingest_is_safe_to_rerun(spark, sf001, store):
    responses = read_candle_responses(spark, sf001)
    maintain.ingest_candle_responses(store, responses)
    first = store.read("price_tick").collect()
    maintain.ingest_candle_responses(store, responses)
    assert rows_match(store.read("price_tick").collect(), first)[0]
    keys = store.read("price_tick").groupBy("market_uid", "ts").count().where("count > 1").count()
    assert keys == 0


def test_retention_drops_whole_days_and_compaction_keeps_rows(store):
    before = store.read("price_tick").count()
    expired = maintain.retention(store, "price_tick", "2024-12-31 00:00:00", 90)
    assert expired and min(store.dates("price_tick")) >= "2024-10-02"
    kept = store.read("price_tick")
    assert kept.where(F.col("ts") < F.lit("2024-10-02").cast("timestamp")).count() == 0
    rows = kept.collect()
    cold = maintain.compaction(store, "price_tick", "2024-12-31 00:00:00", 7)
    assert cold and rows_match(store.read("price_tick").collect(), rows)[0]
    assert before >= len(rows)


def test_compaction_splits_a_day_between_markets_and_runs_once(spark, store):
    # One made-up day of many markets, small enough ranges to need several files.
    day = spark.range(4_000).selectExpr("concat('aug_', lpad(id % 400, 4, '0')) AS market_uid",
                                        "timestamp'2024-10-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, id) AS ts")
    like = store.read_raw("price_tick").limit(0)
    store.overwrite_partitions("price_tick", like.drop("tick_date").unionByName(day, allowMissingColumns=True))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert "2024-10-01" in maintain.compaction(store, "price_tick", "2024-12-31 00:00:00", 7)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = (store.read_raw("price_tick").where("tick_date = date'2024-10-01'").groupBy(F.input_file_name())
             .agg(F.min("market_uid").alias("low"), F.max("market_uid").alias("high")).orderBy("low", "high").collect())
    assert len(files) > 1 and all(a["high"] <= b["low"] for a, b in zip(files, files[1:]))
    assert maintain.compaction(store, "price_tick", "2024-12-31 00:00:00", 7) == []
    store.overwrite_partitions("price_tick", store.read_raw("price_tick").where("tick_date = date'2024-10-01'")
                               .checkpoint())
    assert maintain.compaction(store, "price_tick", "2024-12-31 00:00:00", 7) == ["2024-10-01"]


def test_upkeep_works_in_a_reopened_store(spark, store, monkeypatch):
    monkeypatch.setattr("trendline.sources.store._CREATED_HERE", set())     # as another process sees it
    again = TableStore(spark, store.root)
    expired = maintain.retention(again, "price_tick", "2024-12-31 00:00:00", 90)
    limit = F.lit("2024-10-02").cast("timestamp")
    assert expired and again.read("price_tick").where(F.col("ts") < limit).count() == 0
    assert not set(expired) & set(TableStore(spark, store.root).dates("price_tick"))
    tick = spark.createDataFrame([("aug_1", 0.5)], "market_uid string, price double").select(
        "market_uid", F.lit(expired[0]).cast("timestamp").alias("ts"), "price",
        F.lit(1.0).alias("volume_24h"), F.lit(1.0).alias("liquidity"))
    again.overwrite_partitions("price_tick", tick)
    assert again.read("price_tick").where(F.col("ts") < limit).count() == 1


def test_market_write_after_a_failed_one(spark, store):
    rows = store.read_raw("market")
    failed = rows.withColumn("question", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception, match="made up"):
        store.write_market(failed)
    store.write_market(rows)
    assert store.read("market").count() == rows.count()


def test_far_future_days_are_not_expired():
    from datetime import date
    assert maintain._is_before("2024-01-01", date(2024, 1, 2))
    assert not maintain._is_before("+10000-01-01", date(2024, 1, 2))


def test_scoring_run_rerun_keeps_first_signals(spark, store):
    rows = maintain.scoring_run(store, "2024-12-31 00:00:00")
    ranks = sorted(r.rank for r in rows.collect())
    assert ranks == list(range(1, len(ranks) + 1))
    signals = store.read("trend_signal").collect()
    maintain.scoring_run(store, "2024-12-31 00:00:00")
    assert rows_match(store.read("trend_signal").collect(), signals)[0]


def test_empty_run_writes_nothing(store):
    before = store.read("trend_score").agg(F.max("run_at")).first()[0]
    stored = store.read("trend_score").count()
    rows = maintain.scoring_run(store, "2025-01-02 00:00:00", min_liq=1e18)
    assert rows.count() == 0 and store.read("trend_score").count() == stored
    assert store.read("trend_score").agg(F.max("run_at")).first()[0] == before


def test_new_store_refuses_existing_folder(spark):
    root = new_run_folder(spark, "twice")
    TableStore.create(spark, root)
    with pytest.raises(FileExistsError):
        TableStore.create(spark, root)


def test_rank_is_independent_of_partition_count(spark, sf001):
    from trendline.operators.ranking import rank_runs
    from trendline.sources.tables import read_scores
    scores = read_scores(spark, sf001).drop("rank")
    a = rank_runs(scores, num_partitions=1).select("market_uid", "run_at", "rank").collect()
    b = rank_runs(scores, num_partitions=13).select("market_uid", "run_at", "rank").collect()
    assert sorted(a) == sorted(b)


def test_daily_summary_snapshot_equals_full_history(spark, sf001, store):
    from trendline.operators import snapshot
    maintain.ingest_candle_responses(store, read_candle_responses(spark, sf001))
    for now in ("2024-12-31 00:00:00", "2024-12-20 13:30:00"):
        fast = maintain.run_snapshot(store, now).collect()
        full = snapshot.market_snapshot(store.read("market"), store.read("price_tick"), now).collect()
        ok, msg = rows_match(fast, full)
        assert ok, msg
    maintain.retention(store, "price_tick", "2024-12-31 00:00:00", 90)
    assert store.dates("tick_daily_last") == store.dates("price_tick")


def test_category_rebuild_replaces_earlier_days(spark, store):
    from datetime import date
    stale = spark.createDataFrame([(date(2020, 1, 1),)], "d date").selectExpr(
        "timestamp'2020-01-01 00:00:00' as day", "'old' as category", "1.0 as avg_trend_score",
        "1.0 as avg_dvol_24h", "1.0 as avg_dprice_24h")
    store.overwrite_partitions("category_momentum_daily", stale)
    maintain.build_category_tables(store)
    assert "2020-01-01" not in store.dates("category_momentum_daily")
    assert store.read("trend_category_index").where("category = 'old'").count() == 0
