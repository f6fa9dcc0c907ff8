"""Candle fetching on executors with a stand-in HTTP function."""

from trendline.operators import normalize as N
from trendline.session import new_run_folder
from trendline.sources import feeds
from trendline.sources.fetch import fetch_candle_responses

# Made-up responses keyed by vendor id, standing in for the candle endpoint.
FAKE = {
    "1": (200, '[{"t": 1735603200000, "close": 0.5, "volume": 10, "liquidity": 100}]'),
    "2": (404, "not found"),
    "3": (200, "[1,"),
}


def fake_fetch(url):
    vid = url.split("/markets/")[1].split("/")[0]
    if vid == "boom":
        raise TimeoutError("no answer")
    return FAKE[vid]


def test_fetch_lands_rows_that_ingest_reads(spark):
    requests = spark.createDataFrame(
        [(v, N.CANDLE_URL_TEMPLATE.replace("{market_id}", v)) for v in ("1", "2", "3", "boom")],
        "vendor_id string, request_url string")
    landed = fetch_candle_responses(requests, fake_fetch, payload_id=42, num_tasks=2)
    rows = {r.vendor_id: r for r in landed.collect()}
    assert rows["2"].http_status == 404 and rows["boom"].http_status == 599
    assert all(r.payload_id == 42 and r.response_id is not None for r in rows.values())
    ticks = N.normalize_candles(feeds.parse_candle_responses(landed)).collect()
    assert [(t.market_uid, t.price) for t in ticks] == [("aug_1", 0.5)]
    assert [r.vendor_id for r in feeds.response_rejects(landed).join(
        landed.select("response_id", "vendor_id"), "response_id").collect()] == ["3"]


def test_a_shared_landing_folder_returns_only_the_payload_asked_for(spark):
    requests = spark.createDataFrame([("1", N.CANDLE_URL_TEMPLATE.replace("{market_id}", "1"))],
                                     "vendor_id string, request_url string")
    landing = new_run_folder(spark, "landing")
    for payload_id in (7, 8):
        landed = fetch_candle_responses(requests, fake_fetch, payload_id, num_tasks=1, landing=landing)
        assert [r.payload_id for r in landed.collect()] == [payload_id]
