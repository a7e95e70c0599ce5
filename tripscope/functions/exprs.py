"""Column expressions whose obvious Spark spelling gives a different answer.

Every function returns a ``Column`` built from built-in Spark expressions, so
the work stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_DATE = "1970-01-01"
MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half(c: str | Column, places: int = 2) -> Column:
    """Scaled rounding of a double: ``x * 10^n`` rounded half away from zero, ``/ 10^n``.

    Rounding the scaled double (rather than rounding the decimal expansion of
    the value) makes ``1.005`` round to ``1.0`` and ``0.285`` to ``0.28``, the
    way double arithmetic does.
    """
    scale = float(10**places)
    x = col(c).cast("double")
    if places == 0:
        return nearest_whole(x)
    return nearest_whole(x * F.lit(scale)) / F.lit(scale)


def nearest_whole(x: Column) -> Column:
    """``round(x, 0)`` of a double without its detour through a decimal number for every row."""
    size = F.abs(x)
    whole = F.floor(size)
    whole = whole + F.when(size - whole >= 0.5, 1).otherwise(0)
    # From 2^52 on, doubles have no fraction; infinity and NaN stay what they are.
    return F.when(size < 2.0**52, F.when(x < 0, -whole).otherwise(whole).cast("double")).otherwise(x)


def ntz(value: str) -> Column:
    """A ``timestamp_ntz`` literal from ``YYYY-MM-DD[ HH:MM:SS]`` text."""
    return F.lit(value).cast("timestamp_ntz")


def epoch_days(t: str | Column) -> Column:
    return F.datediff(F.to_date(col(t)), F.lit(EPOCH_DATE).cast("date")).cast("long")


def epoch_minutes(t: str | Column) -> Column:
    """Minute index of a wall-clock timestamp, independent of the session time zone."""
    t = col(t)
    # Seconds are cut towards 1970; before it, the minute's start is reached by its full seconds.
    into_minute = F.when(t < ntz(EPOCH_DATE), F.second(t)).otherwise(0)
    return F.floor((F.unix_timestamp(t) - into_minute) / 60)


def epoch_micros(t: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``, time-zone free."""
    t = col(t)
    seconds = F.hour(t).cast("long") * 3600 + F.minute(t).cast("long") * 60
    frac = (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")
    return epoch_days(t) * MICROS_PER_DAY + seconds * 1_000_000 + frac


def from_epoch_micros(m: str | Column) -> Column:
    """Inverse of :func:`epoch_micros`, returning ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", col(m).cast("long"), ntz(EPOCH_DATE))


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: 00:00:59 to 00:01:01 is 1."""
    return epoch_minutes(end) - epoch_minutes(start)


def iso_weekday(t: str | Column) -> Column:
    """Monday 1 to Sunday 7 (Spark's ``dayofweek`` makes Sunday 1)."""
    return (F.weekday(col(t)) + 1).cast("long")


def safe_div(a: str | Column, b: str | Column) -> Column:
    """Division that yields NULL for a zero divisor under ANSI mode."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def exact_sum(c: str | Column, scale: int = 2) -> Column:
    """Order-independent sum of a two-decimal double, returned as a double.

    Double sums depend on the order rows meet; summing as decimals is exact.
    """
    return F.sum(col(c).cast(f"decimal(18,{scale})")).cast("double")


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def nice_step(span: Column, max_bins: int) -> Column:
    """Smallest 1, 2 or 5 times a power of ten with ``span / step <= max_bins``.

    A zero span gives a step of 1, so that one bin holds every value.
    """
    raw = span / F.lit(float(max_bins))
    exp = F.floor(F.log10(raw))
    base = F.pow(F.lit(10.0), exp)
    candidates = [base * m for m in (1.0, 2.0, 5.0, 10.0)]
    step = F.coalesce(
        *[F.when(span / cand <= F.lit(float(max_bins)), cand) for cand in candidates],
        base * 10.0,
    )
    return F.when(span > 0, step).otherwise(F.lit(1.0))


def exact_mean(c: str | Column, scale: int = 2) -> Column:
    """Mean of a two-decimal double from an exact sum; NULL when no value is present."""
    return F.try_divide(exact_sum(c, scale), F.count(col(c)).cast("double"))


def pct(part: str | Column, whole: str | Column) -> Column:
    """``100 * part / whole``, NULL for a zero whole."""
    return F.try_divide(col(part).cast("double") * F.lit(100.0), col(whole).cast("double"))
