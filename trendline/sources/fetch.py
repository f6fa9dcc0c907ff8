"""Fetching candle responses on executors with a caller-supplied HTTP function.

The request table (one row per vendor id, see ``normalize.candle_requests``)
is spread over tasks; each task calls ``fetch(url) -> (http_status, body)``
for its rows, Arrow batch by batch, and emits rows shaped like the landed
candle responses, ready for ``ingest_candle_responses``. Only network I/O
runs in Python; parsing and merging stay in Spark.
"""

from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import functions as F

from trendline import schemas


def _fetcher(fetch, payload_id):
    def run(batches):
        for pdf in batches:
            statuses, bodies, times = [], [], []
            for url in pdf["request_url"]:
                try:
                    status, body = fetch(url)
                except Exception as err:  # a failed call becomes a non-200 response row
                    status, body = 599, f"{type(err).__name__}: {err}"
                statuses.append(int(status))
                bodies.append(body)
                times.append(datetime.now(timezone.utc))
            yield pd.DataFrame({
                "payload_id": [payload_id] * len(pdf),
                "vendor_id": pdf["vendor_id"].astype(object),
                "fetched_at": pd.to_datetime(times, utc=True),
                "http_status": pd.array(statuses, dtype="int32"),
                "body": bodies,
            })
    return run


def fetch_candle_responses(requests, fetch, payload_id, num_tasks=None, landing=None):
    """Call ``fetch`` for every request row on executors; returns landed candle responses.

    ``payload_id`` names the market payload whose run asked for the candles.
    ``response_id`` is a 64-bit hash of (vendor id, fetch time). Fetching is
    not repeatable, so the responses are landed exactly once: appended as
    Parquet under ``landing`` when given (where a file stream can pick them
    up), else pinned by an eager checkpoint. Later reads never fetch again.
    Responses that other payloads landed in the same folder are not returned.
    """
    spark = requests.sparkSession
    n = num_tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out_schema = "payload_id bigint, vendor_id string, fetched_at timestamp, http_status int, body string"
    landed = (requests.select("vendor_id", "request_url").repartition(n, "vendor_id")
              .mapInPandas(_fetcher(fetch, int(payload_id)), out_schema))
    landed = landed.select(
        F.xxhash64("vendor_id", "fetched_at").alias("response_id"), "payload_id", "vendor_id", "fetched_at",
        "http_status", "body").select(*schemas.columns(schemas.CANDLE_RESPONSES))
    if landing is None:
        return landed.checkpoint(eager=True)
    landed.write.mode("append").parquet(landing)
    return spark.read.schema(schemas.CANDLE_RESPONSES).parquet(landing).where(F.col("payload_id") == int(payload_id))
