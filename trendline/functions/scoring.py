"""Trend arithmetic: relative changes, freshness, fill, clamp and the score.

Weights and caps are parameters with the defaults below (volume 0.4, price
0.3, liquidity 0.2, freshness 0.1; volume and liquidity changes capped to
[-0.95, 5], price changes to [-0.25, 0.25]; freshness half-life scale 72 h).
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendline.functions.timeutil import MICROS_PER_HOUR


@dataclass(frozen=True)
class ScoreModel:
    w_volume: float = 0.4
    w_price: float = 0.3
    w_liquidity: float = 0.2
    w_fresh: float = 0.1
    volume_cap: tuple = (-0.95, 5.0)
    price_cap: tuple = (-0.25, 0.25)
    liquidity_cap: tuple = (-0.95, 5.0)
    fresh_hours: float = 72.0


DEFAULT_MODEL = ScoreModel()


def relative_change(cur: Column, prev: Column) -> Column:
    """cur / prev - 1; NULL when either side is NULL or zero. NaN passes through."""
    ok = cur.isNotNull() & prev.isNotNull() & (cur != F.lit(0.0)) & (prev != F.lit(0.0))
    return F.when(ok, cur / prev - F.lit(1.0))


def absolute_change(cur: Column, prev: Column) -> Column:
    """cur - prev; NULL when either is NULL (zero is a valid price)."""
    return cur - prev


def freshness(created_at: Column, now: Column, fresh_hours: float = 72.0) -> Column:
    """exp(-age_hours / fresh_hours), age in fractional hours from creation to now."""
    age_hours = (F.unix_micros(now) - F.unix_micros(created_at)).cast("double") / F.lit(float(MICROS_PER_HOUR))
    return F.when(created_at.isNull(), F.lit(1.0)).otherwise(F.exp(-age_hours / F.lit(fresh_hours)))


def finite_or_zero(x: Column) -> Column:
    """NULL, NaN and infinities become 0."""
    return F.when(F.abs(x) < F.lit(float("inf")), x).otherwise(F.lit(0.0))


def clamp(x: Column, lo: float, hi: float) -> Column:
    """Bound a non-NULL, non-NaN value to [lo, hi]."""
    return F.greatest(F.least(x, F.lit(hi)), F.lit(lo))


def trend_score(dvol: Column, dprice: Column, dliq: Column, fresh: Column,
                model: ScoreModel = DEFAULT_MODEL) -> Column:
    raw = (F.lit(model.w_volume) * clamp(finite_or_zero(dvol), *model.volume_cap)
           + F.lit(model.w_price) * clamp(finite_or_zero(dprice), *model.price_cap)
           + F.lit(model.w_liquidity) * clamp(finite_or_zero(dliq), *model.liquidity_cap)
           + F.lit(model.w_fresh) * fresh)
    return clamp((raw + F.lit(1.0)) * F.lit(50.0), 0.0, 100.0)
