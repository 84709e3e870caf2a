"""Time arithmetic on relative seconds and broker timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorcast.spec import DEFAULT_SPEC


def tick_of(ts: Column, resolution: float = DEFAULT_SPEC.resolution) -> Column:
    """Relative seconds as whole ticks (microseconds by default).

    Equality on doubles misses pairs such as 5.01 and 0.01 + 5; ticks
    compare exactly.
    """
    return F.round(ts * F.lit(float(resolution))).try_cast("bigint")


def bucket_of(ts: Column, width: float = DEFAULT_SPEC.width) -> Column:
    """Tumbling bucket k holding [k*width, (k+1)*width); negatives round down."""
    return F.floor(ts / F.lit(float(width))).cast("bigint")


def slice_of(timestamp: Column, width_s: int = 5) -> Column:
    """Slice of epoch time a broker timestamp falls in, ``floor(epoch_s / width)``.

    Computed on whole microseconds so it does not depend on the session
    time zone or on floating-point division.
    """
    us = F.unix_micros(timestamp)
    step = F.lit(int(width_s) * 1_000_000)
    return ((us - F.pmod(us, step)) / step).cast("bigint")


def stamp_ms(ts: Column, origin_ms: int, shift_s: float = 0.0) -> Column:
    """Wall-clock epoch ms of relative time: ``trunc((ts + shift) * 1000 + origin)``."""
    return ((ts + F.lit(float(shift_s))) * F.lit(1000.0) + F.lit(float(origin_ms))).try_cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """A timestamp as fractional epoch seconds, independent of the session zone."""
    return F.unix_micros(timestamp) / F.lit(1e6)


def utc_date(timestamp: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    us = F.unix_micros(timestamp)
    day = F.lit(86_400_000_000)
    return F.date_from_unix_date(((us - F.pmod(us, day)) / day).cast("int"))


def utc_minute(timestamp: Column) -> Column:
    """A timestamp truncated to its UTC minute."""
    us = F.unix_micros(timestamp)
    return F.timestamp_micros(us - F.pmod(us, F.lit(60_000_000)))
