"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

import math
import os
from datetime import date, datetime, timezone

import duckdb

TABLE_NAMES = ("market", "price_tick", "trend_score", "market_payloads", "candle_responses")


def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=timezone.utc)
        return ("ts", v.astimezone(timezone.utc).timestamp())
    if isinstance(v, date):
        return ("d", v.toordinal())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(v))
    return ("o", v)


def _key(row):
    out = []
    for v in row:
        n = _norm(v)
        if n[0] == "f":
            out.append(("f", round(n[1], 6)))
        elif v is None:
            out.append(("~",))
        else:
            out.append(n)
    return tuple(str(x) for x in out)


def _close(a, b, tol=1e-9):
    na, nb = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if na[0] == "f" and nb[0] == "f":
        x, y = na[1], nb[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= tol * max(1.0, abs(x), abs(y))
    return na == nb


def rows_match(spark_rows, duck_rows, ordered=False):
    """(ok, message). Unordered comparison sorts both sides on a rounded key."""
    a = [tuple(r) for r in spark_rows]
    b = [tuple(r) for r in duck_rows]
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return False, f"row {i} differs:\n spark {x}\n sql   {y}"
    return True, f"{len(a)} rows match"


def compare(df, sql, folder, ordered=False):
    spark_rows = df.collect()
    con = duck(folder)
    duck_rows = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    if names != df.columns:
        return False, f"columns differ: spark {df.columns} vs sql {names}"
    return rows_match(spark_rows, duck_rows, ordered)
