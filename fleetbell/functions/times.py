"""Column expressions for inbox timestamps, poll times, lookback cutoffs and time zone conversion."""

import functools
from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fleetbell.functions.columns import (
    ColumnOrName,
    regexp_extract_or_null,
    to_column,
    integer_divide,
)
from fleetbell.functions.text import ascii_lower
from fleetbell.interval import MONTHS_PER_UNIT, SECONDS_PER_UNIT, UNIT_PATTERN, Interval

# Inbox timestamps are nanoseconds since 2001-01-01 00:00 UTC. This is that epoch in Unix seconds.
INBOX_EPOCH = 978_307_200
NANOS_PER_SECOND = 1_000_000_000
MICROS_PER_SECOND = 1_000_000

_EARLIEST_NS, _LATEST_NS = -(2**63), 2**63 - 1
# A lookback long enough to cover the full 64-bit nanosecond range without overflowing a Spark date.
_ALL_HISTORY_MONTHS = 12 * 10_000
# IANA names that Spark accepts even though the JVM does not list them.
_FIXED_OFFSET_ZONES = ["EST", "HST", "MST", "GMT+0", "GMT-0"]


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are rejected because they depend on the machine's time zone."""
    if timestamp.utcoffset() is None:
        raise ValueError(f"{timestamp} needs a time zone")
    return F.lit(timestamp)


def decode_timestamp(date_ns: ColumnOrName) -> Column:
    """Convert an inbox timestamp to a Spark timestamp, truncating toward zero to whole seconds."""
    return F.timestamp_seconds(integer_divide(date_ns, NANOS_PER_SECOND) + INBOX_EPOCH)


def cutoff_ns(timestamp: ColumnOrName, interval: Interval) -> Column:
    """Return ``timestamp`` minus ``interval`` in nanoseconds since the inbox epoch.

    For a literal timestamp this is constant-folded, so a filter on ``date_ns`` is pushed down to the Parquet scan.
    """
    if interval.unit in MONTHS_PER_UNIT:
        return _to_inbox_date(
            _subtract_months(
                timestamp, F.lit(interval.value * MONTHS_PER_UNIT[interval.unit])
            )
        )
    return _to_inbox_date(F.unix_seconds(timestamp) - interval.seconds)


def row_cutoff_ns(
    timestamp: ColumnOrName, value: ColumnOrName, unit: ColumnOrName
) -> Column:
    """Compute :func:`cutoff_ns` for a per-row interval. Return null unless ``unit`` is a supported singular unit."""
    amount = to_column(value).cast("bigint")
    cutoff_seconds = F.unix_seconds(timestamp) - amount * _lookup_unit_size(
        unit, SECONDS_PER_UNIT
    )
    months = amount * _lookup_unit_size(unit, MONTHS_PER_UNIT)
    return _to_inbox_date(
        F.when(months.isNull(), cutoff_seconds).otherwise(
            _subtract_months(timestamp, months)
        )
    )


def max_interval_seconds(value: ColumnOrName, unit: ColumnOrName) -> Column:
    """Return an upper bound in seconds for a per-row interval, allowing three days for end-of-month clamping."""
    amount = to_column(value).cast("bigint")
    days = amount * _lookup_unit_size(unit, MONTHS_PER_UNIT) * 31 + 3
    return F.coalesce(
        amount * _lookup_unit_size(unit, SECONDS_PER_UNIT),
        days * SECONDS_PER_UNIT["day"],
    )


def normalize_unit(unit: ColumnOrName) -> Column:
    """Normalize a unit to lowercase singular, e.g. 'Hours' to 'hour'. Return null for unsupported units."""
    return regexp_extract_or_null(ascii_lower(unit), rf"\A{UNIT_PATTERN}\z")


def floor_time(timestamp: ColumnOrName, seconds: int | Column) -> Column:
    """Round ``timestamp`` down to a multiple of ``seconds`` in Unix time."""
    return F.timestamp_seconds(_floor_seconds(timestamp, seconds))


def next_poll(timestamp: ColumnOrName, seconds: int | Column) -> Column:
    """Return the first multiple of ``seconds`` in Unix time strictly after ``timestamp``."""
    return F.timestamp_seconds(_floor_seconds(timestamp, seconds) + seconds)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed microseconds. Unlike timestamp subtraction, this is unaffected by DST in the session zone."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed whole seconds, truncated toward zero."""
    return integer_divide(micros_between(start, end), MICROS_PER_SECOND)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    seconds_per_day = SECONDS_PER_UNIT["day"]
    return F.date_from_unix_date(
        integer_divide(_floor_seconds(timestamp, seconds_per_day), seconds_per_day)
    )


def to_local_time(timestamp: ColumnOrName, zone: str | Column) -> Column:
    """Convert a timestamp to local time in ``zone``, as a ``timestamp_ntz`` with second precision."""
    local_seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, zone))
    return F.timestamp_add(
        "SECOND", local_seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def from_local_time(local_timestamp: ColumnOrName, zone: str | Column) -> Column:
    """Convert a local time in ``zone`` to a timestamp, or null if it is invalid.

    Times in a DST gap or overlap use the offset from before the transition.
    """
    return F.concat(
        to_column(local_timestamp).cast("string"), F.lit(" "), F.lit(zone)
    ).try_cast("timestamp")


def local_time(timestamp: ColumnOrName, zone: str | Column) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss' in ``zone``."""
    return to_local_time(timestamp, zone).cast("string")


def timezone_or_default(name: ColumnOrName, fallback: str) -> Column:
    """Return ``name`` if it is an IANA time zone, otherwise ``fallback``. An unknown zone would fail the Spark job."""
    is_valid = F.array_contains(
        F.split(F.lit(" ".join(_get_timezone_names())), " "), to_column(name)
    )
    return F.when(is_valid, to_column(name)).otherwise(fallback)


@functools.cache
def _get_timezone_names() -> list[str]:
    """Fetch the IANA time zone names from the JVM, since it performs the conversions."""
    zone_ids = (
        SparkSession.active()
        .sql("SELECT reflect('java.time.ZoneId', 'getAvailableZoneIds')")
        .first()[0]
    )
    regions = (
        name
        for name in zone_ids.strip("[]").split(", ")
        if not name.startswith("SystemV/")
    )
    return sorted({*regions, *_FIXED_OFFSET_ZONES})


def _floor_seconds(timestamp: ColumnOrName, seconds: int | Column) -> Column:
    unix_seconds = F.unix_seconds(timestamp)
    return unix_seconds - F.pmod(unix_seconds, F.lit(seconds))


def _lookup_unit_size(unit: ColumnOrName, sizes: dict[str, int]) -> Column:
    size_map = F.create_map(*(F.lit(part) for entry in sizes.items() for part in entry))
    return F.try_element_at(size_map, unit)


def _subtract_months(timestamp: ColumnOrName, months: Column) -> Column:
    """Subtract ``months`` and return Unix seconds, preserving the UTC time of day and clamping to month end."""
    seconds_per_day = SECONDS_PER_UNIT["day"]
    shifted_date = F.add_months(
        to_utc_date(timestamp), -F.least(months, F.lit(_ALL_HISTORY_MONTHS)).cast("int")
    )
    return F.unix_date(shifted_date).cast("bigint") * seconds_per_day + F.pmod(
        F.unix_seconds(timestamp), F.lit(seconds_per_day)
    )


def _to_inbox_date(unix_seconds: Column) -> Column:
    """Convert Unix seconds to nanoseconds since the inbox epoch, clamped to the 64-bit range."""
    seconds = unix_seconds - INBOX_EPOCH
    overflow_bound = F.when(seconds < 0, _EARLIEST_NS).when(seconds > 0, _LATEST_NS)
    return F.coalesce(F.try_multiply(seconds, F.lit(NANOS_PER_SECOND)), overflow_bound)
