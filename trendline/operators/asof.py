"""The tick that held at given instants, for many markets and instants at once."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from trendline.functions.timeutil import utc_date
from trendline.operators.snapshot import MEASURES

TICK = ("ts", *MEASURES)


def latest_at(ticks, instants, views=None):
    """(market_uid, at, tick) for every distinct row of instants (market_uid, at).

    tick is the market's whole latest tick with ts <= at, however old, or NULL. Of several at one time, that of
    the greatest _seq holds, if ticks have one. With views, {name: condition}, there is a column for each of them
    instead, which looks only at the ticks that meet its condition; all are found in one pass.

    Ticks and instants meet within one market and UTC day, so a market with very many ticks is spread over its
    days; the tick that each day starts with is carried there from the market's list of last ticks per day.
    """
    views = views or {"tick": F.lit(True)}
    tick = F.struct("ts", *[c for c in ticks.columns if c == "_seq"], *MEASURES)
    no_view = [F.lit(False).alias(v) for v in views]
    own = ticks.select("market_uid", utc_date(F.col("ts")).alias("day"), F.col("ts").alias("at"), tick.alias("_tick"),
                       *[condition.alias(v) for v, condition in views.items()], F.lit(1).alias("kind"))
    asked = instants.select("market_uid", "at").distinct().select(
        "market_uid", utc_date(F.col("at")).alias("day"), "at", F.lit(None).alias("_tick"), *no_view,
        F.lit(2).alias("kind"))
    latest = [F.max(F.when(F.col(v), F.col("_tick"))) for v in views]
    days = own.drop("at").unionByName(asked.drop("at")).groupBy("market_uid", "day").agg(
        F.max("kind").alias("kind"), *[found.alias(v) for v, found in zip(views, latest)])
    earlier = Window.partitionBy("market_uid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.array(*[F.struct(F.last(v, ignorenulls=True).over(earlier).alias("_tick"),
                                *[F.lit(v == other).alias(other) for other in views]) for v in views])
    carried = (days.select("market_uid", "day", "kind", starts.alias("starts")).where("kind = 2")
               .select("market_uid", "day", F.lit(None).cast("timestamp").alias("at"), F.inline("starts"))
               .withColumn("kind", F.lit(0)))
    so_far = Window.partitionBy("market_uid", "day").orderBy(F.col("at").asc_nulls_first(), "kind").rowsBetween(
        Window.unboundedPreceding, 0)
    held = own.unionByName(carried).unionByName(asked).select(
        "market_uid", "at", "kind", *[found.over(so_far).alias(v) for v, found in zip(views, latest)])
    return held.where("kind = 2").select("market_uid", "at", *[
        F.when(F.col(v).isNotNull(), F.struct(*[F.col(v)[c].alias(c) for c in TICK])).alias(v) for v in views])
