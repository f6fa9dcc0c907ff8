"""Instants, UTC days and shifts, independent of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def as_instant(value) -> datetime:
    """Parse 'YYYY-MM-DD HH:MM:SS' (UTC) or a datetime into an aware UTC datetime."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    if isinstance(value, date):
        return datetime(value.year, value.month, value.day, tzinfo=timezone.utc)
    text = str(value).strip().replace("T", " ")
    if text.endswith("UTC"):
        text = text[:-3].strip()
    if text.endswith("Z"):
        text = text[:-1]
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def as_date(value) -> date:
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value).strip()[:10])


def micros(instant) -> int:
    delta = as_instant(instant) - EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant_lit(instant) -> Column:
    """A TIMESTAMP literal for an instant, exact to the microsecond."""
    return F.timestamp_micros(F.lit(micros(instant)))


def whole_steps(ts: Column, step: int) -> Column:
    """How many whole steps of so many microseconds lie between 1970 and ts, rounded down; exact for any instant."""
    micros_of = F.unix_micros(ts)
    return F.call_function("div", micros_of - F.pmod(micros_of, F.lit(step)), F.lit(step))


def utc_hour_start(ts: Column) -> Column:
    return F.timestamp_micros(whole_steps(ts, MICROS_PER_HOUR) * F.lit(MICROS_PER_HOUR))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(whole_steps(ts, MICROS_PER_DAY).cast("int"))


def utc_day_start(ts: Column) -> Column:
    """Start of the UTC day holding ts, as a timestamp (a one-day time bucket)."""
    return F.timestamp_micros(whole_steps(ts, MICROS_PER_DAY) * F.lit(MICROS_PER_DAY))


def day_start(instant) -> datetime:
    t = as_instant(instant)
    return datetime(t.year, t.month, t.day, tzinfo=timezone.utc)


def run_times(start, end, step_hours):
    """Instants from start to end inclusive, every step_hours."""
    out, t, stop = [], as_instant(start), as_instant(end)
    while t <= stop:
        out.append(t)
        t = t + timedelta(hours=step_hours)
    return out
