"""Timestamp and duration expressions with microsecond precision, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1e6
_MICROS_PER_DAY = 86_400_000_000

# The first and last millisecond of the years 1 to 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

_LOCAL_TIME = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,6})?"


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in whole microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def sum_seconds(micros: Column | str, per: Column | int = 1) -> Column:
    """Sum microseconds exactly, divide by the count ``per``, and convert to seconds.

    The sum uses a decimal because a few thousand steps spanning a clock reset overflow 64 bits. It is
    divided before the conversion to seconds, so that equal means are bit-for-bit identical.
    """
    micros_col = F.col(micros) if isinstance(micros, str) else micros
    return (
        F.sum(micros_col.cast("decimal(19,0)")).cast("double") / per / MICROS_PER_SECOND
    )


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    return F.when(millis.between(*_EPOCH_MILLIS_RANGE), F.timestamp_millis(millis))


def parse_instant(text: Column) -> Column:
    """Parse a timestamp like ``2024-03-05T22:04:09.150+0100`` or ``2024-03-14 20:00:15.117294`` (assumed UTC)."""
    text_with_offset = F.when(text.rlike(rf"\A{_LOCAL_TIME}[+-]\d{{4}}\z"), text).when(
        text.rlike(rf"\A{_LOCAL_TIME}\z"), F.concat(text, F.lit("Z"))
    )
    return text_with_offset.try_cast("timestamp_ltz")


def utc_day_number(timestamp_col: str) -> Column:
    """Return the number of days from 1970-01-01 to the UTC date of ``timestamp_col``."""
    micros = f"unix_micros({timestamp_col})"
    return F.expr(
        f"int(({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY})"
    )
