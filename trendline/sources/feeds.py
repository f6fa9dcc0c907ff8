"""Landed feed responses: split market payloads and candle responses into records.

A landed row is one HTTP response (status and raw body text). Copies of a
response share its id and count once. Bodies are parsed as strict JSON into
VARIANT (no bare NaN, no duplicate keys, nothing truncated); a body that is
not strict JSON is a reject, not an error.
"""

from pyspark.sql import functions as F

from trendline.functions.timeutil import utc_date
from trendline.functions.variant import vtype


def _parsed(df):
    return df.withColumn("_json", F.when(F.col("http_status") == F.lit(200), F.try_parse_json(F.col("body"))))


def _market_record_array(json):
    return F.coalesce(
        F.try_variant_get(json, "$", "array<variant>"),
        F.when(vtype(json).startswith("OBJECT"), F.try_variant_get(json, "$.markets", "array<variant>")))


def _one_null_element():
    return F.array(F.lit(None).cast("variant"))


def unique_payloads(payloads):
    """One row per payload_id (redelivered copies count once)."""
    return payloads.dropDuplicates(["payload_id"])


def unique_responses(responses):
    return responses.dropDuplicates(["response_id"])


def parse_market_payloads(payloads):
    """One row per market record: payload_id, fetched_at, position (0-based), record.

    Records come from a JSON array body, or from the ``markets`` array of an
    object body; any other shape yields nothing.
    """
    ok = _parsed(unique_payloads(payloads).where(F.col("http_status") == F.lit(200)))
    records = _market_record_array(F.col("_json"))
    return ok.select("payload_id", "fetched_at", F.posexplode(records).alias("position", "record")).select(
        "payload_id", "fetched_at", F.col("position").cast("int"), "record")


def payload_rejects(payloads):
    """Payload-level rejects: non-200 status, else a NULL or non-strict JSON body."""
    p = _parsed(unique_payloads(payloads))
    reason = (F.when(F.col("http_status") != F.lit(200), F.lit("http_status"))
              .when(F.col("_json").isNull(), F.lit("unparseable")))
    return p.select("payload_id", F.lit(None).cast("int").alias("position"), reason.alias("reason")).where(
        F.col("reason").isNotNull())


def parse_candle_responses(responses):
    """One row per candle of a 200 response whose body is a JSON array."""
    ok = _parsed(unique_responses(responses).where(F.col("http_status") == F.lit(200)))
    arr = F.try_variant_get(F.col("_json"), "$", "array<variant>")
    return ok.select("response_id", "vendor_id", "fetched_at",
                     F.posexplode(arr).alias("position", "candle")).select(
        "response_id", "vendor_id", "fetched_at", F.col("position").cast("int"), "candle")


def response_rejects(responses):
    """200 responses whose body is NULL or not strict JSON; other statuses are skipped silently."""
    r = _parsed(unique_responses(responses).where(F.col("http_status") == F.lit(200)))
    return r.where(F.col("_json").isNull()).select(
        "response_id", F.lit(None).cast("int").alias("position"), F.lit("unparseable").alias("reason"))


def market_records_with_rejects(payloads):
    """Records of accepted payloads plus one row per rejected payload, from a single parse.

    Columns: payload_id, fetched_at, position, record, payload_reason (set, with position and
    record NULL, for a payload that is rejected as a whole).
    """
    p = _parsed(unique_payloads(payloads))
    reason = (F.when(F.col("http_status") != F.lit(200), F.lit("http_status"))
              .when(F.col("_json").isNull(), F.lit("unparseable")))
    p = p.withColumn("payload_reason", reason)
    arr = F.when(F.col("payload_reason").isNotNull(), _one_null_element()).otherwise(
        _market_record_array(F.col("_json")))
    out = p.select("payload_id", "fetched_at", "payload_reason", F.posexplode(arr).alias("_pos", "record"))
    return out.select("payload_id", "fetched_at",
                      F.when(F.col("payload_reason").isNull(), F.col("_pos").cast("int")).alias("position"),
                      "record", "payload_reason")


def candles_with_rejects(responses):
    """Candles of 200 responses plus one row per unparseable 200 response, from a single parse.

    Columns: response_id, vendor_id, fetched_at, position, candle, response_reason.
    """
    r = _parsed(unique_responses(responses).where(F.col("http_status") == F.lit(200)))
    r = r.withColumn("response_reason", F.when(F.col("_json").isNull(), F.lit("unparseable")))
    arr = F.when(F.col("response_reason").isNotNull(), _one_null_element()).otherwise(
        F.try_variant_get(F.col("_json"), "$", "array<variant>"))
    out = r.select("response_id", "vendor_id", "fetched_at", "response_reason",
                   F.posexplode(arr).alias("_pos", "candle"))
    return out.select("response_id", "vendor_id", "fetched_at",
                      F.when(F.col("response_reason").isNull(), F.col("_pos").cast("int")).alias("position"),
                      "candle", "response_reason")


def feed_health_daily(payloads, responses, classified_markets, classified_candles):
    """Per UTC day of fetch and feed: responses, non-200, unparseable bodies, accepted and rejected records.

    Inputs are the landed tables and the classified records (see
    ``normalize.classify_markets`` / ``classify_candles``), which already
    carry the parse outcome, so no body is parsed twice. Copies count once.
    """

    def side(feed, landed, id_col, classified):
        per_resp = landed.dropDuplicates([id_col]).select(
            id_col, utc_date(F.col("fetched_at")).alias("day"),
            (F.col("http_status") != F.lit(200)).cast("int").alias("non_200"))
        record = F.col("position").isNotNull()
        outcome = classified.groupBy(id_col).agg(
            F.count_if(record & F.col("reason").isNull()).alias("accepted"),
            F.count_if(record & F.col("reason").isNotNull()).alias("rejected"),
            F.count_if(~record & (F.col("reason") == F.lit("unparseable"))).alias("unparseable"))
        joined = per_resp.join(outcome, id_col, "left")
        counts = joined.groupBy("day").agg(
            F.count(F.lit(1)).alias("responses"), F.sum("non_200").alias("non_200"),
            F.coalesce(F.sum("unparseable"), F.lit(0)).alias("unparseable"),
            F.coalesce(F.sum("accepted"), F.lit(0)).alias("accepted_records"),
            F.coalesce(F.sum("rejected"), F.lit(0)).alias("rejected_records"))
        return counts.select("day", F.lit(feed).alias("feed"), *[
            F.col(c).cast("bigint") for c in
            ("responses", "non_200", "unparseable", "accepted_records", "rejected_records")])

    return side("markets", payloads, "payload_id", classified_markets).unionByName(
        side("candles", responses, "response_id", classified_candles))
