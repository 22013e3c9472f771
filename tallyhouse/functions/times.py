"""UTC timestamp arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
_FIRST_MILLISECOND = -62_135_596_800_000
_LAST_MILLISECOND = 253_402_300_799_999


def seconds(count: int) -> Column:
    """Return an interval of `count` seconds."""
    return F.expr(f"INTERVAL '{count:d}' SECOND")


def interval_start(timestamp: Column | str, length_seconds: int) -> Column:
    """Return the start of the epoch-aligned window of `length_seconds` containing `timestamp`.

    Uses Spark's tumbling window, which is limited to one per projection and drops rows with null
    timestamps.
    """
    return F.window(timestamp, f"{length_seconds:d} seconds")["start"]


def epoch_seconds(timestamp: Column | str, step: int = 1) -> Column:
    """Convert `timestamp` to epoch seconds, rounded down to a multiple of `step`.

    Fractional seconds are truncated towards the epoch.
    """
    elapsed = F.unix_timestamp(timestamp)
    return elapsed if step == 1 else elapsed - F.pmod(elapsed, F.lit(step))


def from_epoch_seconds(elapsed: Column) -> Column:
    """Convert epoch seconds to a timestamp."""
    return F.expr(_EPOCH) + elapsed * seconds(1)


def from_epoch_millis(elapsed: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    timestamp = F.expr(_EPOCH) + elapsed * F.expr("INTERVAL '0.001' SECOND")
    return F.when(elapsed.between(_FIRST_MILLISECOND, _LAST_MILLISECOND), timestamp)


def microseconds(interval: Column) -> Column:
    """Return the exact length of a day-time interval in microseconds."""
    return F.call_function("div", interval, F.expr(_MICROSECOND))


def from_instant(instant: Column | str) -> Column:
    """Convert a TIMESTAMP, as returned by Spark sources, to a UTC TIMESTAMP_NTZ."""
    return F.expr(_EPOCH) + F.unix_micros(instant) * F.expr(_MICROSECOND)


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to the TIMESTAMP type required by watermarks and connectors."""
    return F.timestamp_micros(microseconds(timestamp - F.expr(_EPOCH)))
