"""Ticks that can't be right, and price moves far beyond what a market is used to."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from trendline.functions.timeutil import MICROS_PER_DAY, instant_lit, whole_steps
from trendline.operators.snapshot import MEASURES

WEEK = 7 * MICROS_PER_DAY


def finite(name):
    """The column's value, NULL where it is NaN or infinite."""
    return F.when(F.abs(name) < F.lit(float("inf")), F.col(name))


def repaired_ticks(ticks, now):
    """ticks with ``reason``, why a tick is quarantined, and all others repaired.

    Reasons, the first that holds: ``no_time`` (exactly the epoch, given to candles without a time), ``future``
    (after now), ``bad_price`` (finite, but not from 0 to 100). Quarantined ticks keep their values. In the
    others NaN and infinite measures become NULL, and a market with any price above 1 quotes in
    percent, so all its prices are divided by 100.
    """
    price = finite("price")
    reason = (F.when(F.unix_micros("ts") == 0, "no_time").when(F.col("ts") > instant_lit(now), "future")
              .when(~price.between(0.0, 100.0), "bad_price"))
    told = ticks.withColumn("reason", reason)
    percent = (told.where(F.col("reason").isNull()).groupBy("market_uid").agg(F.max(price).alias("top"))
               .where("top > 1").select("market_uid", F.lit(100.0).alias("_scale")))
    good = F.col("reason").isNull()
    values = {m: finite(m) for m in MEASURES} | {"price": price / F.coalesce("_scale", F.lit(1.0))}
    return told.join(percent, "market_uid", "left").withColumns(
        {m: F.when(good, v).otherwise(F.col(m)) for m, v in values.items()}).select(*told.columns)


def price_shocks(ticks, now, least_changes=24, factor=3):
    """Ticks whose price moved by more than ``factor`` times the market's usual change of the seven days before.

    A change is the difference from the market's tick before, however old; the usual change is the root mean
    square of those within seven days, of which there must be least_changes. Ticks without a finite price, after now
    or exactly at the epoch are skipped. Markets are worked on week by week, each week with the one before
    it for comparison, so a market with very many ticks is spread over its weeks.
    """
    usable = ticks.where(finite("price").isNotNull() & (F.col("ts") <= instant_lit(now)) & (F.unix_micros("ts") != 0))
    priced = usable.select("market_uid", whole_steps(F.col("ts"), WEEK).alias("week"), "ts", "price")
    weeks = Window.partitionBy("market_uid").orderBy("week")
    last = priced.groupBy("market_uid", "week").agg(F.max_by("price", "ts").alias("price"))
    carried = last.select("market_uid", "week", F.lit(None).cast("timestamp").alias("ts"),
                          F.lag("price").over(weeks).alias("price"))
    in_week = Window.partitionBy("market_uid", "week").orderBy(F.col("ts").asc_nulls_first())
    changes = (priced.unionByName(carried).withColumn("change", F.col("price") - F.lag("price").over(in_week))
               .where(F.col("ts").isNotNull()))
    # Seven days end in a tick's own week and begin in the week before. Sums from the start of the one and from the end
    # of the other give them with one addition a tick; the earlier week is moved by seven days to be met in order.
    time = F.unix_micros("ts")
    places = F.explode(F.array(F.struct(F.col("week").alias("at"), time.alias("time"), F.lit(True).alias("own")),
                               F.struct((F.col("week") + 1).alias("at"), (time + WEEK).alias("time"),
                                        F.lit(False).alias("own"))))
    one_week = Window.partitionBy("market_uid", "place.at")
    before = one_week.orderBy("place.time").rangeBetween(Window.unboundedPreceding, -1)
    since = one_week.orderBy(F.desc("place.time")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own, square = F.col("place.own"), F.col("change") * F.col("change")

    def recent(total, value):
        return (F.coalesce(total(F.when(own, value)).over(before), F.lit(0))
                + F.coalesce(total(F.when(~own, value)).over(since), F.lit(0)))

    found = changes.withColumn("place", places).withColumns(
        {"squares": recent(F.sum, square), "n": recent(F.count, F.col("change"))}).where(own & (F.col("n") >= least_changes))
    return found.withColumn("usual", F.sqrt(F.col("squares") / F.col("n"))).where(
        F.round(F.abs("change"), 9) > F.round(factor * F.col("usual"), 9)).select(
        "market_uid", "ts", "price", "change", "usual")
