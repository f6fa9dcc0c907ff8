"""Key, NULL and foreign-key checks that Parquet does not enforce, and cascade deletes."""

from functools import reduce

from pyspark.sql import functions as F

from trendline.schemas import KEYS, REQUIRED

AT_COLUMN = {"market": None, "price_tick": "ts", "trend_score": "run_at", "trend_signal": "run_at"}


def orphan_keys(df, market):
    """Distinct market_uids of df that market does not hold, with their row counts.

    The per-key count is a partial aggregation, so a market holding a large
    share of the rows is collapsed before any shuffle; only one row per
    distinct key meets the market table.
    """
    per_key = df.groupBy("market_uid").agg(F.count(F.lit(1)).alias("rows"))
    return per_key.join(market.select("market_uid"), "market_uid", "left_anti")


def orphan_rows(market, ticks, scores):
    """Ticks and scores naming a market_uid that has no equal in market (NULL included).

    Rows are filtered by the small set of orphan keys (a semi join that AQE
    broadcasts when the key set is small) instead of joining every row to
    the market table.
    """
    parts = []
    for name, df in (("price_tick", ticks), ("trend_score", scores)):
        at = AT_COLUMN[name]
        keys = orphan_keys(df, market).select("market_uid")
        rows = df.where(F.col("market_uid").isNotNull()).join(keys, "market_uid", "left_semi")
        nulls = df.where(F.col("market_uid").isNull())
        parts.append(rows.unionByName(nulls)
                     .select(F.lit(name).alias("table_name"), "market_uid", F.col(at).alias("at")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def key_violations_of(name, df):
    keys = list(KEYS[name])
    at = AT_COLUMN[name]
    dup = (df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
           .groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
           .where(F.col("copies") > 1))
    return dup.select(F.lit(name).alias("table_name"), "market_uid",
                      (F.col(at) if at else F.lit(None).cast("timestamp")).alias("at"), "copies")


def key_violations(market, ticks, scores):
    """Primary-key values held by two or more rows (keys with a NULL part are skipped)."""
    parts = [key_violations_of(n, d) for n, d in
             (("market", market), ("price_tick", ticks), ("trend_score", scores))]
    return reduce(lambda a, b: a.unionByName(b), parts)


def null_counts(name, df):
    """One row per required column of the table: NULL count (one scan)."""
    cols = REQUIRED[name]
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return agg.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_rows)").select(
        F.lit(name).alias("table_name"), "column_name", F.col("null_rows").cast("bigint"))


def null_violations(market, ticks, scores):
    parts = [null_counts(n, d) for n, d in (("market", market), ("price_tick", ticks), ("trend_score", scores))]
    return reduce(lambda a, b: a.unionByName(b), parts)


def table_summary(name, df, market=None):
    """rows, duplicate key values, rows missing a required value, orphans (one row).

    Each measure is its own aggregate; the partial results are stacked and
    summed, so no side is ever paired with another.
    """
    required = REQUIRED[name]
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    zero = F.lit(0).cast("bigint")
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(any_null).alias("null_required"))
          .select("rows", "null_required", zero.alias("duplicate_keys"), zero.alias("orphans")),
        key_violations_of(name, df).agg(F.count(F.lit(1)).alias("duplicate_keys"))
          .select(zero.alias("rows"), zero.alias("null_required"), "duplicate_keys", zero.alias("orphans")),
    ]
    if market is not None:
        parts.append(orphan_keys(df, market).agg(F.sum("rows").alias("orphans"))
                     .select(zero.alias("rows"), zero.alias("null_required"), zero.alias("duplicate_keys"),
                             "orphans"))
    stacked = reduce(lambda a, b: a.unionByName(b), parts)
    return stacked.agg(*[F.sum(c).cast("bigint").alias(c) for c in
                         ("rows", "duplicate_keys", "null_required", "orphans")]).select(
        F.lit(name).alias("table_name"), "rows", "duplicate_keys", "null_required", "orphans")


def integrity_report(market, ticks, scores):
    """One summary line per stored table."""
    return (table_summary("market", market)
            .unionByName(table_summary("price_tick", ticks, market))
            .unionByName(table_summary("trend_score", scores, market)))


def without_markets(df, doomed):
    """Rows whose market_uid is not among the doomed markets (cascade delete of child rows)."""
    return df.join(doomed.select("market_uid").distinct(), "market_uid", "left_anti")
