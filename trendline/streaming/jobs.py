"""Continuous jobs over landed files, each with its own checkpoint under the store root.

Feed ingest streams apply each micro-batch with the same order-independent
merges as the batch jobs (``foreachBatch``), so micro-batch boundaries,
arrival order, redeliveries and a batch replayed after a crash all leave
the same tables. No watermark is set: late candles, weeks old, are merged
like any other.

The newest-tick and daily-category streams keep their state per key (market,
or day and market) in their stored tables alone: a micro-batch is aggregated
by itself and merged into the partitions it touches. No executor has to hold
the state of all keys, and a stream costs no more for partitions without news.
"""

import json

from pyspark.sql import functions as F

from trendline import schemas
from trendline.functions.timeutil import utc_date, utc_day_start
from trendline.plans import maintain
from trendline.session import staged

LATEST_BUCKETS = 64
AVERAGED = ("trend_score", "dvol_24h", "dprice_24h")


def _run(writer, checkpoint, available_now=True, processing_time=None):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _landed(spark, landing, schema, max_files_per_trigger=None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing)


def market_ingest_stream(spark, landing, store, checkpoint, max_files_per_trigger=None, available_now=True,
                         processing_time="30 minutes"):
    """Landed market payload files merged into the market table, micro-batch by micro-batch."""
    stream = _landed(spark, landing, schemas.MARKET_PAYLOADS, max_files_per_trigger)

    def apply(batch, epoch_id):
        maintain.ingest_market_payloads(store, batch, batch_id=f"epoch-{epoch_id}")

    return _run(stream.writeStream.foreachBatch(apply), checkpoint, available_now, processing_time)


def candle_ingest_stream(spark, landing, store, checkpoint, max_files_per_trigger=None, available_now=True,
                         processing_time="30 minutes"):
    """Landed candle response files merged into price_tick; rejects written per micro-batch."""
    stream = _landed(spark, landing, schemas.CANDLE_RESPONSES, max_files_per_trigger)

    def apply(batch, epoch_id):
        maintain.ingest_candle_responses(store, batch, batch_id=f"epoch-{epoch_id}")

    return _run(stream.writeStream.foreachBatch(apply), checkpoint, available_now, processing_time)


def _touched(store, name, updates, part_col):
    """Stored rows of the partitions that updates has rows for."""
    parts = [r[0] for r in updates.select(part_col).distinct().collect()]
    if not store.exists(name):
        return updates.limit(0)
    return store.spark.read.schema(updates.schema).parquet(store.path(name)).where(F.col(part_col).isin(parts))


def _replace_partitions(store, name, rows, part_col):
    """Write whole partitions. rows may read the old ones, which go when all new files are written."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part_col).parquet(store.path(name)))


def latest_tick_stream(spark, landing, store, checkpoint, max_files_per_trigger=None, available_now=True,
                       processing_time="5 minutes"):
    """Newest tick per market kept current; an older tick arriving late never replaces a newer one."""
    ticks = _landed(spark, landing, schemas.PRICE_TICK, max_files_per_trigger)
    bucket = F.pmod(F.xxhash64("market_uid"), F.lit(LATEST_BUCKETS)).cast("int").alias("bucket")

    def newest(rows):
        return rows.groupBy("bucket", "market_uid").agg(
            F.max("ts").alias("ts"), *[F.max_by(m, "ts").alias(m) for m in ("price", "volume_24h", "liquidity")])

    def apply(batch, epoch_id):
        updates = staged(newest(batch.select("*", bucket)), "updates")
        rows = _touched(store, "latest_tick", updates, "bucket").unionByName(updates)
        _replace_partitions(store, "latest_tick", newest(rows.repartition("bucket")), "bucket")

    return _run(ticks.writeStream.foreachBatch(apply), checkpoint, available_now, processing_time)


def read_latest_tick(store):
    return store.spark.read.parquet(store.path("latest_tick")).select(*schemas.columns(schemas.PRICE_TICK))


def category_daily_stream(spark, landing, store, checkpoint, max_files_per_trigger=None, available_now=True,
                          processing_time="30 minutes"):
    """Sums and counts of a stream of score rows per day and market; late rows update old days.

    A day and market has up to two stored rows: its last micro-batch, and all before it together. A batch
    that is repeated after a crash replaces its own row, so nothing counts twice. Sums that another
    checkpoint left are replaced where this one has rows.

    Categories are left to ``read_category_daily``, so a market that changes category takes its past along.
    """
    scores = _landed(spark, landing, schemas.TREND_SCORE, max_files_per_trigger)
    name, key = "score_sums_live", ["day_date", "day", "market_uid"]
    sums = {f"{total}_{m}": f for m in AVERAGED for total, f in (("sum", F.sum), ("count", F.count))}

    def apply(batch, epoch_id):
        stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        day = utc_day_start(F.col("run_at"))
        updates = staged(
            batch.select("market_uid", *AVERAGED, day.alias("day"), utc_date(day).alias("day_date")).groupBy(*key)
            .agg(*[f(c.split("_", 1)[1]).alias(c) for c, f in sums.items()])
            .withColumns({"stream": F.lit(stream), "batch": F.lit(int(epoch_id)).cast("long")}), "updates")
        stored = _touched(store, name, updates, "day_date")
        own = F.col("stream") == stream
        rows = stored.where(own & (F.col("batch") != epoch_id)).withColumn("batch", F.lit(-1).cast("long"))
        others = stored.where(~own)
        if not others.isEmpty():
            fresh = updates.select(*[F.col(k).alias(f"_u_{k}") for k in key])
            rows = rows.unionByName(others.join(
                fresh, [others[k].eqNullSafe(fresh[f"_u_{k}"]) for k in key], "left_anti"))
        merged = rows.unionByName(updates).repartition("day_date").groupBy(*key, "stream", "batch").agg(
            *[F.sum(c).alias(c) for c in sums])
        _replace_partitions(store, name, merged, "day_date")

    return _run(scores.writeStream.foreachBatch(apply), checkpoint, available_now, processing_time)


def read_category_daily(store, market):
    """Daily category averages of all streamed scores under the categories that market gives now."""
    rows = store.spark.read.parquet(store.path("score_sums_live")).join(
        market.select("market_uid", "category"), "market_uid")
    return rows.groupBy("day", "category").agg(
        *[F.try_divide(F.sum(f"sum_{m}"), F.sum(f"count_{m}")).alias(f"avg_{m}") for m in AVERAGED])


def batch_run_instant(batch):
    """The run instant of a micro-batch: its latest fetch time, to the second (NULL when empty).

    Derived from the data, not the clock, so a batch replayed after a crash
    writes the same run.
    """
    latest = batch.agg(F.max("fetched_at").alias("t")).first()["t"]
    return None if latest is None else latest.replace(microsecond=0)


def trend_cycle_stream(spark, landing, store, checkpoint, min_liq=0.0, max_files_per_trigger=None,
                       available_now=True, processing_time="30 minutes"):
    """Candle responses as a stream; each micro-batch is merged into price_tick, then scored and
    ranked as one run at the batch's latest fetch time (market ingest runs as its own stream)."""
    stream = _landed(spark, landing, schemas.CANDLE_RESPONSES, max_files_per_trigger)

    def apply(batch, epoch_id):
        batch = staged(batch, "batch")
        run_at = batch_run_instant(batch)
        if run_at is None:
            return
        maintain.ingest_candle_responses(store, batch, batch_id=f"cycle-{epoch_id}")
        maintain.scoring_run(store, run_at, min_liq)

    return _run(stream.writeStream.foreachBatch(apply), checkpoint, available_now, processing_time)
