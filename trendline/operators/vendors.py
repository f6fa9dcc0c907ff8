"""Comparing the vendors that list the same question."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from trendline.operators.snapshot import latest_tick, open_markets


def same_question(question):
    """Text that is equal for questions differing only in case or white space; NULL if nothing is left."""
    spaced = F.regexp_replace(question, r"(?U)\s+", " ")
    return F.nullif(F.lower(F.translate(F.trim(spaced), "İΣ", "iσ")), F.lit(""))


def cross_vendor_gaps(market, ticks):
    """Questions with open markets of two or more vendors, and the widest price gap between two vendors' markets.

    Only prices from 0 to 1 count. Each vendor is reduced to its cheapest and dearest market of a question. The
    widest gap then lies between a vendor's dearest market and the cheapest of all others, which is the
    cheapest overall, or that of the second vendor if the cheapest is its own.
    """
    prices = latest_tick(ticks).where(F.col("price").between(0.0, 1.0)).select("market_uid", "price")
    asked = same_question(F.col("question")).alias("asked")
    priced = (open_markets(market).select("market_uid", "vendor", "question", asked)
              .where(F.col("asked").isNotNull()).join(prices, "market_uid"))
    offer = F.struct("price", "vendor", "market_uid")
    vendors = priced.groupBy("asked", "vendor").agg(
        F.min(offer).alias("low"), F.max(offer).alias("high"), F.count(F.lit(1)).alias("markets"),
        F.min("market_uid").alias("first_uid"), F.min("question").alias("question"))
    same = Window.partitionBy("asked")
    lowest = F.min("low").over(same)
    second = F.min(F.when(F.col("vendor") != F.col("lowest.vendor"), F.col("low"))).over(same)
    other = F.when(F.col("lowest.vendor") != F.col("vendor"), F.col("lowest")).otherwise(F.col("second"))
    pairs = (vendors.withColumn("lowest", lowest).withColumn("second", second).where(F.col("second").isNotNull())
             .withColumn("other", other)
             .withColumn("pair", F.struct((F.col("high.price") - F.col("other.price")).alias("gap"),
                                          F.col("other.market_uid").alias("low_uid"),
                                          F.col("high.market_uid").alias("high_uid"))))
    return pairs.groupBy("asked").agg(
        F.min("first_uid").alias("first_uid"), F.min("question").alias("question"), F.count(F.lit(1)).alias("vendors"),
        F.sum("markets").alias("markets"), F.max("pair").alias("pair")).select(
        "first_uid", "question", "vendors", "markets", "pair.gap", "pair.low_uid", "pair.high_uid")
