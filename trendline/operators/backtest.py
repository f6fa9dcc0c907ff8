"""How well scores and signals foretold the next day's changes."""

from datetime import timedelta

from pyspark.sql import functions as F

from trendline.functions import scoring as S
from trendline.functions.timeutil import as_instant
from trendline.operators.asof import latest_at
from trendline.operators.ranking import mean_ranks

SIGNALS = ("trend_score", "dvol_24h", "dprice_24h", "dliq_24h")
OUTCOMES = ("next_dvol", "next_dprice", "next_dliq")


def with_outcomes(scores, ticks, now, ahead_hours=24):
    """Score rows whose next day is over at now, with the changes that this day brought (OUTCOMES).

    A change runs from the market's latest tick at run_at to its latest tick a day later.
    """
    ahead = F.lit(timedelta(hours=ahead_hours))
    rows = scores.where(F.col("run_at") <= F.lit(as_instant(now) - timedelta(hours=ahead_hours)))
    instants = rows.select("market_uid", F.explode(F.array("run_at", F.col("run_at") + ahead)).alias("at"))
    held = latest_at(ticks, instants)
    # Each instant's tick opens the day of the run at that instant and closes that of the run a day before.
    roles = F.explode(F.array(
        F.struct(F.col("at").alias("run_at"), F.col("tick").alias("start"), F.lit(None).alias("end")),
        F.struct((F.col("at") - ahead).alias("run_at"), F.lit(None).alias("start"), F.col("tick").alias("end"))))
    days = held.select("market_uid", roles.alias("r")).groupBy("market_uid", "r.run_at").agg(
        F.max("r.start").alias("start"), F.max("r.end").alias("end"))
    return rows.join(days, ["market_uid", "run_at"], "left").withColumns({
        "next_dvol": S.relative_change(F.col("end.volume_24h"), F.col("start.volume_24h")),
        "next_dprice": S.absolute_change(F.col("end.price"), F.col("start.price")),
        "next_dliq": S.relative_change(F.col("end.liquidity"), F.col("start.liquidity"))}).drop("start", "end")


def rank_correlations(rows, groups, signals, outcomes=OUTCOMES):
    """Spearman correlation of every signal with every outcome within each group of rows.

    Returns the columns groups, signal, then one per outcome. Pairs with a NULL, NaN or infinite side are left
    out; NULL stands for fewer than two pairs or a constant side. Every group has a row for every signal.
    """
    rows = rows.select(*groups, *signals, *outcomes).checkpoint()     # read once per ranking below

    def pairs(names, value):
        return F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias(value)) for n in names]))

    finite = [F.abs(c) < F.lit(float("inf")) for c in ("x", "y")]
    long = (rows.select(*groups, *outcomes, pairs(signals, "x").alias("s"))
            .select(*groups, F.col("s.name").alias("signal"), "s.x", pairs(outcomes, "y").alias("o"))
            .select(*groups, "signal", "x", F.col("o.name").alias("outcome"), "o.y").where(finite[0] & finite[1]))
    key = [*groups, "signal", "outcome"]
    ranked = mean_ranks(mean_ranks(long, key, "x", "rank_x"), key, "y", "rank_y")
    spread = F.stddev_pop("rank_x") * F.stddev_pop("rank_y")            # 0 for one pair or a constant side
    found = ranked.groupBy(*key).agg(F.try_divide(F.covar_pop("rank_x", "rank_y"), spread).alias("r"))
    wide = found.groupBy(*groups, "signal").agg(
        *[F.max(F.when(F.col("outcome") == o, F.col("r"))).alias(o) for o in outcomes])
    every = rows.select(*groups).distinct().withColumn("signal", F.explode(F.array(*map(F.lit, signals))))
    return every.join(wide, [*groups, "signal"], "left").select(*groups, "signal", *outcomes)


def score_backtest(scores, ticks, now):
    """Per run and signal, its rank correlation with each of the next day's changes."""
    found = rank_correlations(with_outcomes(scores, ticks, now), ["run_at"], SIGNALS)
    return found.select("run_at", "signal", *[F.round(o, 6).alias(o) for o in OUTCOMES])
