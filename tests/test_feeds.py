"""Feed parsing and normalization: hand cases and a plain-Python version over a whole table."""

from datetime import datetime, timezone

import pytest

import brute_feeds as B
from compare import rows_match
from trendline import schemas
from trendline.operators import normalize as N
from trendline.sources import feeds

T0 = datetime(2024, 12, 30, tzinfo=timezone.utc)


def payloads(spark, bodies, status=200):
    rows = [(i + 1, T0, "https://feed.test/markets", status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.MARKET_PAYLOADS)


def normalized(spark, bodies):
    return N.normalize_markets(feeds.parse_market_payloads(payloads(spark, bodies))).collect()


def test_envelopes(spark):
    rows = feeds.parse_market_payloads(payloads(spark, ['[{"id":1}]', '{"markets":[{"id":1}]}', '{}',
                                                        'null', '{"data": [1]}'])).collect()
    assert sorted(r.payload_id for r in rows) == [1, 2]


def test_defaults_for_a_bare_record(spark):
    (r,) = normalized(spark, ['[{"id":7}]'])
    assert r.market_uid == "aug_7" and r.question == "" and r.category is None
    assert r.created_at == datetime(1970, 1, 1) and r.close_time is None
    assert r.url == "https://markets.auguria.example/market/7" and r.status == "open"


def test_fall_through_and_lower_case(spark):
    (r,) = normalized(spark, ['[{"id":"x","question":"","title":"T","category":"Sports","status":"CLOSED"}]'])
    assert (r.question, r.category, r.status) == ("T", "sports", "closed")


def test_close_time_takes_end_date_key_when_present(spark):
    (r,) = normalized(spark, ['[{"id":"x","endDate":0,"endTime":1706659200000}]'])
    assert r.close_time == datetime(1970, 1, 1)


def test_record_rejects(spark):
    # Made-up records that break one rule each.
    p = payloads(spark, ['[{"title":"T"}, {"id":"x","createdAt":null}, {"id":"x","createdAt":"2024-01-01"},'
                         ' {"id":"y","endDate":"soon"}]'])
    rej = sorted((r.position, r.reason) for r in N.market_record_rejects(feeds.parse_market_payloads(p)).collect())
    assert rej == [(0, "missing_id"), (1, "bad_created_at"), (2, "bad_created_at"), (3, "bad_close_time")]


def test_payload_rejects(spark):
    # Made-up bodies: truncated, bare NaN, duplicate keys, empty, and a non-200 response.
    p = payloads(spark, ['[{"id":1}', '[NaN]', '{"a":1,"a":2}', '', None])
    bad = spark.createDataFrame([(9, T0, "u", 500, "oops")], schemas.MARKET_PAYLOADS)
    out = sorted((r.payload_id, r.reason) for r in feeds.payload_rejects(p.unionByName(bad)).collect())
    assert out == [(1, "unparseable"), (2, "unparseable"), (3, "unparseable"), (4, "unparseable"),
                   (5, "unparseable"), (9, "http_status")]


def test_candles(spark):
    rows = [(1, 1, "m", T0, 404, None), (2, 1, "m", T0, 200, "null"), (3, 1, "m", T0, 200, "[]"),
            (4, 1, "m", T0, 200, '[{"t":1706659200000,"close":"0.5","volume":0}, {"close":0.5},'
                                 ' {"t":"x"}, {"t":1,"close":"n/a"}]')]
    resp = spark.createDataFrame(rows, schemas.CANDLE_RESPONSES)
    parsed = feeds.parse_candle_responses(resp)
    ticks = sorted(N.normalize_candles(parsed).collect(), key=lambda r: r.position)
    assert [(r.ts, r.price, r.volume_24h, r.liquidity) for r in ticks] == [
        (datetime(2024, 1, 31), 0.5, 0.0, None), (datetime(1970, 1, 1), 0.5, None, None)]
    rej = sorted((r.position, r.reason) for r in N.candle_rejects(parsed).collect())
    assert rej == [(2, "bad_t"), (3, "bad_number")]
    assert feeds.response_rejects(resp).count() == 0


@pytest.fixture(scope="module")
def landed(spark, sf001):
    pays = [r.asDict() for r in spark.read.parquet(f"{sf001}/market_payloads.parquet").collect()]
    resp = [r.asDict() for r in spark.read.parquet(f"{sf001}/candle_responses.parquet").collect()]
    return pays, resp


def test_numeric_text_must_be_decimal(spark):
    # Made-up candles whose close is text that is not a plain decimal number.
    rows = [(1, 1, "m", T0, 200, '[{"t":1,"close":"NaN"}, {"t":1,"close":"1d"}, {"t":1,"close":" 2.5e1 "}]')]
    parsed = feeds.parse_candle_responses(spark.createDataFrame(rows, schemas.CANDLE_RESPONSES))
    assert [r.price for r in N.normalize_candles(parsed).collect()] == [25.0]
    assert sorted(r.position for r in N.candle_rejects(parsed).collect()) == [0, 1]


def test_market_upsert_matches_plain_python(spark, sf001, landed):
    from trendline.plans import jobs
    stored = {r.market_uid: r.asDict() for r in spark.read.parquet(f"{sf001}/market.parquet").collect()}
    recs, _ = B.market_records(landed[0])
    for pid, fetched, pos, rec in sorted(recs, key=lambda x: (x[1], x[0], x[2])):
        row, _ = B.normalize_market(rec)
        if not row:
            continue
        uid = row["market_uid"]
        cur = stored.setdefault(uid, {"market_uid": uid, "vendor": row["vendor"], "created_at": row["created_at"]})
        for k in ("question", "category", "close_time", "url", "status"):
            cur[k] = row[k]
    cols = ["market_uid", "vendor", "question", "category", "created_at", "close_time", "url", "status"]
    expected = [tuple(v[c] for c in cols) for v in stored.values()]
    ok, msg = rows_match(jobs.upsert_markets(spark, sf001).collect(), expected)
    assert ok, msg


def test_tick_upsert_matches_plain_python(spark, sf001, landed):
    from datetime import timezone as tz

    from trendline.plans import jobs

    def key(uid, ts):
        return uid, (ts if ts.tzinfo else ts.replace(tzinfo=tz.utc))

    stored = {key(r.market_uid, r.ts): (r.price, r.volume_24h, r.liquidity)
              for r in spark.read.parquet(f"{sf001}/price_tick.parquet").collect()}
    els, _ = B.candle_elements(landed[1])
    for rid, vid, fetched, pos, c in sorted(els, key=lambda x: (x[2], x[0], x[3])):
        row, _ = B.normalize_candle(vid, c)
        if row:
            stored[key(row["market_uid"], row["ts"])] = (row["price"], row["volume_24h"], row["liquidity"])
    expected = [(uid, ts, *vals) for (uid, ts), vals in stored.items()]
    ok, msg = rows_match(jobs.upsert_ticks(spark, sf001).collect(), expected)
    assert ok, msg
