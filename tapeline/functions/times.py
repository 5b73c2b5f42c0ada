"""Conversions between epoch values, strings and TIMESTAMP_NTZ values interpreted as UTC.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert TIMESTAMP_NTZ values through the
session time zone, shifting any that fall in a daylight-saving gap. The functions in this module
are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    floor,
    lit,
    overlay,
    rpad,
    substring_index,
    when,
    window,
)

# The first epoch second of the year 10000. Valid event times are in [0, MAX_EPOCH_SECONDS).
MAX_EPOCH_SECONDS = 253_402_300_800

MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIMESTAMP_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def moment(time: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal in UTC. A naive ``datetime`` is treated as UTC."""
    return expr(f"TIMESTAMP_NTZ '{_as_utc(time).isoformat(' ')}'")


def to_epoch_millis(time: datetime) -> int:
    """Convert to integer epoch milliseconds. A naive ``datetime`` is treated as UTC."""
    return (_as_utc(time) - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def _as_utc(time: datetime) -> datetime:
    return time if time.tzinfo is None else time.astimezone(UTC).replace(tzinfo=None)


def utc_now() -> Column:
    """Return the UTC query time. In streaming this is the batch timestamp, stable on replay."""
    return from_instant("current_timestamp()")


def epoch_micros(time: str) -> Column:
    return expr(f"({time} - {_EPOCH}) div INTERVAL '0.000001' SECOND")


def epoch_millis(time: str) -> Column:
    return floor(epoch_seconds(time) * 1000).cast("long")


def epoch_seconds(time: str) -> Column:
    """Return epoch seconds as a decimal, which preserves microsecond precision for any year."""
    return expr(f"CAST({time} - {_EPOCH} AS DECIMAL(20, 6))")


def micros_between(start: str, end: str) -> Column:
    return expr(f"({end} - {start}) div INTERVAL '0.000001' SECOND")


def seconds_between(start: str, end: str) -> Column:
    return micros_between(start, end) / MICROS_PER_SECOND


def is_valid_event_time(seconds: str) -> Column:
    """Check whether epoch seconds fall within the years 1970 to 9999."""
    return expr(f"{seconds} >= 0 AND {seconds} < {MAX_EPOCH_SECONDS}")


def from_epoch(value: str, unit_micros: int = MICROS_PER_SECOND) -> Column:
    """Convert epoch seconds (or another unit) to a timestamp, rounded to the nearest microsecond.

    The integer and fractional parts are scaled separately because the total in microseconds can
    exceed double precision. Out-of-range values return null.
    """
    whole = f"CAST(floor({value}) AS BIGINT)"
    micros = f"{whole} * {unit_micros} + CAST(rint(({value} - {whole}) * {unit_micros}) AS BIGINT)"
    limit = MAX_EPOCH_SECONDS * MICROS_PER_SECOND // unit_micros
    return expr(
        f"IF(abs({value}) < {limit}, timestampadd(MICROSECOND, {micros}, {_EPOCH}), NULL)"
    )


def whole_second(seconds: str) -> Column:
    """Truncate epoch seconds to a whole-second timestamp. Invalid event times return null."""
    return when(
        is_valid_event_time(seconds),
        expr(f"timestampadd(SECOND, floor({seconds}), {_EPOCH})"),
    )


def partition_date_sql(time: str) -> str:
    """Return the SQL expression for a timestamp's partition date.

    Nulls and timestamps outside the years 2000 to 2099 map to 1970-01-01, so they do not create
    extra partitions when a clock is wrong.
    """
    return f"IF(year({time}) BETWEEN 2000 AND 2099, date({time}), DATE '1970-01-01')"


def to_local_time(time: Column, zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``zone``."""
    return time if zone == "UTC" else convert_timezone(lit("UTC"), lit(zone), time)


def from_instant(instant: str) -> Column:
    """Convert a TIMESTAMP to the equivalent TIMESTAMP_NTZ in UTC."""
    return expr(f"timestampadd(MICROSECOND, unix_micros({instant}), {_EPOCH})")


def period_start(
    time: str, length: timedelta, slide: timedelta | None = None
) -> Column:
    """Return the start of the tumbling window containing ``time``, dropping rows where it is null.

    Pass ``slide`` for sliding windows, which emit a row once for each window that contains it.
    """
    durations = [
        f"{int(delta.total_seconds())} seconds" for delta in (length, slide or length)
    ]
    return window(expr(time), *durations)["start"]


def format_timestamp(time: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``, truncating fractional seconds."""
    return substring_index(_text(time), ".", 1)


def format_iso_timestamp(time: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffff``, always with six fractional digits."""
    padded = rpad(_text(time), 26, "0")
    return overlay(overlay(padded, lit("T"), 11), lit("."), 20)


def _text(time: Column | str) -> Column:
    return (expr(time) if isinstance(time, str) else time).cast("string")


def parse_timestamp(text: str) -> Column:
    """Parse a ``YYYY-MM-DD HH:MM:SS`` timestamp, returning null for any other input."""
    return expr(
        f"IF(length({text}) = 19 AND {text} RLIKE '{_TIMESTAMP_PATTERN}', "
        f"try_cast({text} AS TIMESTAMP_NTZ), NULL)"
    )
