"""Streams that keep their state in stored tables; all rows are made up."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

from trendline import schemas
from trendline.session import new_run_folder
from trendline.sources.store import TableStore
from trendline.streaming import jobs


def hour(n):
    return datetime(2024, 12, 1, tzinfo=UTC) + timedelta(hours=n)


def landed(spark, rows, columns, schema, folder):
    df = spark.createDataFrame(rows, columns)
    spark.createDataFrame([], schema).unionByName(df, allowMissingColumns=True).coalesce(1).write.mode("append").parquet(folder)


def forget_last_commit(checkpoint):
    """As if the stream had died before it noted its last micro-batch as done."""
    commits = Path(checkpoint.removeprefix("file:")) / "commits"
    last = max(int(p.name) for p in commits.iterdir() if p.name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        (commits / name).unlink(missing_ok=True)


def test_newest_ticks_are_kept_in_their_table_alone(spark):
    store = TableStore.create(spark, new_run_folder(spark, "newest"))
    landing, checkpoint = store.path("_landing"), store.path("_checkpoint")
    for rows in ([("a", hour(5), 0.5), ("b", hour(1), 0.1)], [("a", hour(4), 0.4), ("b", hour(2), None), ("c", hour(0), 0.3)]):
        landed(spark, rows, "market_uid string, ts timestamp, price double", schemas.PRICE_TICK, landing)
        jobs.latest_tick_stream(spark, landing, store, checkpoint)
    forget_last_commit(checkpoint)
    jobs.latest_tick_stream(spark, landing, store, checkpoint)
    found = jobs.read_latest_tick(store).selectExpr("market_uid", "hour(ts)", "price").collect()
    assert sorted(map(tuple, found)) == [("a", 5, 0.5), ("b", 2, None), ("c", 0, 0.3)]
    assert "state" not in store._children(checkpoint)


def test_a_repeated_batch_counts_once(spark):
    store = TableStore.create(spark, new_run_folder(spark, "sums"))
    landing, checkpoint = store.path("_landing"), store.path("_checkpoint")
    market = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y")], "market_uid string, category string")

    def averages():
        return {(r.day.day, r.category): r.avg_trend_score for r in jobs.read_category_daily(store, market).collect()}

    for rows in ([("a", hour(1), 1.0), ("c", hour(30), 7.0)], [("a", hour(2), 3.0), ("b", hour(3), 5.0)],
                 [("a", hour(4), 9.0)]):
        landed(spark, rows, "market_uid string, run_at timestamp, trend_score double", schemas.TREND_SCORE, landing)
        jobs.category_daily_stream(spark, landing, store, checkpoint)
    once = averages()
    assert once == {(1, "x"): 4.5, (2, "y"): 7.0}
    forget_last_commit(checkpoint)
    jobs.category_daily_stream(spark, landing, store, checkpoint)
    assert averages() == once and "state" not in store._children(checkpoint)
    jobs.category_daily_stream(spark, landing, store, store.path("_second_checkpoint"))
    assert averages() == once
