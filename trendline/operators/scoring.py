"""Signals (raw 24-hour changes plus freshness), scores and the liquidity gate for one run."""

from pyspark.sql import functions as F

from trendline.functions import scoring as S
from trendline.functions.timeutil import instant_lit

SIGNAL_COLUMNS = ["market_uid", "run_at", "dvol_24h", "dprice_24h", "dliq_24h", "freshness"]
SCORE_COLUMNS = ["market_uid", "run_at", "trend_score", "category", "vendor", "dvol_24h", "dprice_24h",
                 "dliq_24h", "price_now", "volume_24h_now", "liquidity_now"]


def with_signals(snapshot, now=None, run_at_col=None, model=S.DEFAULT_MODEL):
    """Add run_at and the unclamped deltas and freshness to snapshot rows.

    Either a fixed ``now`` or a column holding each row's run instant.
    """
    run_at = F.col(run_at_col) if run_at_col else instant_lit(now)
    return snapshot.withColumns({
        "run_at": run_at,
        "dvol_24h": S.relative_change(F.col("vol_now"), F.col("vol_prev")),
        "dprice_24h": S.absolute_change(F.col("price_now"), F.col("price_prev")),
        "dliq_24h": S.relative_change(F.col("liq_now"), F.col("liq_prev")),
    }).withColumn("freshness", S.freshness(F.col("created_at"), F.col("run_at"), model.fresh_hours))


def trend_signals(snapshot, now=None, run_at_col=None, model=S.DEFAULT_MODEL):
    return with_signals(snapshot, now, run_at_col, model).select(*SIGNAL_COLUMNS)


def with_scores(signals, model=S.DEFAULT_MODEL):
    """Score rows that carry signals and the newest tick's values."""
    return signals.withColumn(
        "trend_score",
        S.trend_score(F.col("dvol_24h"), F.col("dprice_24h"), F.col("dliq_24h"), F.col("freshness"), model),
    ).withColumnsRenamed({"vol_now": "volume_24h_now", "liq_now": "liquidity_now"})


def trend_scores(snapshot, now=None, run_at_col=None, model=S.DEFAULT_MODEL):
    """One scored row per snapshot market: score plus unclamped deltas and current values."""
    return with_scores(with_signals(snapshot, now, run_at_col, model), model).select(*SCORE_COLUMNS)


def liquidity_gate(scores, min_liq=0.0, column="liquidity_now"):
    """Drop rows whose current liquidity is below min_liq; off when min_liq is 0.

    NULL liquidity fails an active gate; NaN passes (it orders above every number).
    """
    if not min_liq:
        return scores
    return scores.where(F.col(column) >= F.lit(float(min_liq)))
