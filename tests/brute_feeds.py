"""Plain-Python versions of the feed rules, used to check the Spark jobs row by row."""

import json
import math
import re
from datetime import datetime, timedelta, timezone

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
PREFIX = "aug_"
URL_BASE = "https://markets.auguria.example/market/"


DECIMAL = re.compile(r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$")


class Bad(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Bad("duplicate key")
    return dict(pairs)


def _no_const(name):
    raise Bad(name)


def strict_json(text):
    if text is None:
        raise Bad("null body")
    try:
        return json.loads(text, object_pairs_hook=_no_dups, parse_constant=_no_const)
    except (ValueError, Bad) as e:
        raise Bad(str(e))


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _ms(v):
    if not _is_num(v) or (isinstance(v, float) and not math.isfinite(v)):
        raise Bad("not a number")
    if not abs(v) <= 9223372036854775:
        raise Bad("out of range")
    return EPOCH + timedelta(microseconds=round(v * 1000))


def dedupe(rows, key):
    seen, out = set(), []
    for r in rows:
        if r[key] not in seen:
            seen.add(r[key])
            out.append(r)
    return out


def market_records(payloads):
    recs, rejects = [], []
    for p in dedupe(payloads, "payload_id"):
        if p["http_status"] != 200:
            rejects.append((p["payload_id"], None, "http_status"))
            continue
        try:
            body = strict_json(p["body"])
        except Bad:
            rejects.append((p["payload_id"], None, "unparseable"))
            continue
        if isinstance(body, list):
            arr = body
        elif isinstance(body, dict) and isinstance(body.get("markets"), list):
            arr = body["markets"]
        else:
            arr = []
        for i, r in enumerate(arr):
            recs.append((p["payload_id"], p["fetched_at"], i, r))
    return recs, rejects


def _id_text(v):
    if isinstance(v, str):
        return v
    if _is_num(v):
        return str(int(v))
    return json.dumps(v)


def normalize_market(rec):
    """(row dict, None) or (None, reason)."""
    m = rec if isinstance(rec, dict) else {}
    if m.get("id") is None:
        return None, "missing_id"
    vid = _id_text(m["id"])
    created = m["createdAt"] if "createdAt" in m else m.get("created_at", 0)
    try:
        created_at = _ms(created)
    except Bad:
        return None, "bad_created_at"
    close_time = None
    if m.get("endDate") or m.get("endTime"):
        chosen = m["endDate"] if "endDate" in m else m.get("endTime")
        try:
            close_time = _ms(chosen)
        except Bad:
            return None, "bad_close_time"

    def text(k):
        v = m.get(k)
        return v if isinstance(v, str) and v != "" else None

    cat = m.get("category")
    cat = (cat if isinstance(cat, str) else (None if cat is None else json.dumps(cat))) or ""
    status = m.get("status")
    status = (status if isinstance(status, str) else "") or ""
    url = m.get("url")
    return {
        "market_uid": PREFIX + vid, "vendor_id": vid, "vendor": "auguria",
        "question": text("question") or text("title") or "",
        "category": cat.lower() or None, "created_at": created_at, "close_time": close_time,
        "url": url if isinstance(url, str) and url != "" else URL_BASE + vid,
        "status": status.lower() or "open",
    }, None


def candle_elements(responses):
    out, rejects = [], []
    for r in dedupe(responses, "response_id"):
        if r["http_status"] != 200:
            continue
        try:
            body = strict_json(r["body"])
        except Bad:
            rejects.append((r["response_id"], None, "unparseable"))
            continue
        if isinstance(body, list):
            for i, c in enumerate(body):
                out.append((r["response_id"], r["vendor_id"], r["fetched_at"], i, c))
    return out, rejects


def _num(v):
    if v is None:
        return None
    if _is_num(v):
        return float(v)
    if isinstance(v, str):
        if not DECIMAL.match(v):
            raise Bad("bad number")
        return float(v)
    raise Bad("bad number")


def normalize_candle(vendor_id, c):
    c = c if isinstance(c, dict) else {}
    if "t" in c:
        try:
            ts = _ms(c["t"])
        except Bad:
            return None, "bad_t"
    else:
        ts = EPOCH
    try:
        vals = [_num(c.get(k)) for k in ("close", "volume", "liquidity")]
    except Bad:
        return None, "bad_number"
    return {"market_uid": PREFIX + vendor_id, "ts": ts, "price": vals[0], "volume_24h": vals[1],
            "liquidity": vals[2]}, None
