"""Date and time helpers that are independent of the session time zone.

Status data uses absolute timestamps (`timestamp`); trips use the city's local time
(`timestamp_ntz`). Spark's casts between the two, `date_trunc` and `date_format` all depend on the
session time zone, so these helpers operate on epoch microseconds instead.
"""

import datetime

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    lit,
    lpad,
    nullif,
    pmod,
    regexp_extract,
    timestamp_micros,
    to_utc_timestamp,
    translate,
    trunc,
    unix_micros,
    weekday,
    when,
)

CITY_ZONE = "America/New_York"

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def floor_to_multiple(value: Column | str, step: int) -> Column:
    """Round an integer down to the nearest multiple of `step`."""
    return _to_column(value) - pmod(value, lit(step))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity."""
    return call_function("div", floor_to_multiple(value, divisor), lit(divisor))


def floor_timestamp(timestamp: Column | str, interval_micros: int) -> Column:
    """Round a timestamp down to the start of its UTC interval of length `interval_micros`."""
    return timestamp_micros(floor_to_multiple(unix_micros(timestamp), interval_micros))


def add_micros(timestamp: Column | str, micros: int) -> Column:
    """Add `micros` microseconds to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def timestamp_literal(micros: int) -> Column:
    """Build a timestamp literal. Comparing a bare column to it enables Parquet data skipping."""
    return timestamp_micros(lit(micros))


def datetime_to_micros(dt: datetime.datetime) -> int:
    """Convert a timezone-aware datetime to epoch microseconds."""
    epoch = datetime.datetime.fromtimestamp(0, datetime.UTC)
    return (dt - epoch) // datetime.timedelta(microseconds=1)


def micros_to_date(micros: int) -> datetime.date:
    """Convert epoch microseconds to a UTC date, clamped to Python's supported date range."""
    ordinal = datetime.date(1970, 1, 1).toordinal() + micros // DAY
    return datetime.date.fromordinal(
        min(max(ordinal, 1), datetime.date.max.toordinal())
    )


def day_number(date: str) -> int:
    """Convert a Spark-formatted date string to epoch days, even outside Python's date range."""
    return int(np.datetime64(date, "D").astype(int))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(unix_micros(timestamp), DAY).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional seconds elapsed from `start` to `end`."""
    return (unix_micros(end) - unix_micros(start)) / SECOND


def local_to_micros(local_time: Column | str) -> Column:
    """Convert a local timestamp to wall-clock microseconds since 1970-01-01 00:00."""
    return call_function(
        "div", _to_column(local_time) - expr(_EPOCH_NTZ), expr(_MICROSECOND)
    )


def micros_to_local(micros: Column | str) -> Column:
    """Convert wall-clock microseconds to a local timestamp; the inverse of `local_to_micros`."""
    return expr(_EPOCH_NTZ) + expr(_MICROSECOND) * _to_column(micros)


def to_local_time(timestamp: Column | str, zone: str) -> Column:
    """Convert an absolute timestamp to local time in `zone`."""
    return micros_to_local(unix_micros(from_utc_timestamp(timestamp, zone)))


def from_local_time(local_time: Column | str, zone: str) -> Column:
    """Convert local time in `zone` to UTC. DST gaps and overlaps use the earlier offset."""
    return to_utc_timestamp(timestamp_micros(local_to_micros(local_time)), zone)


def local_time_at_hour(date: Column | str, hour: Column | str) -> Column:
    """Return the local timestamp at the start of `hour` on `date`."""
    return _to_column(date).cast("timestamp_ntz") + expr(
        "INTERVAL 1 HOUR"
    ) * _to_column(hour)


def truncate_to_hour(local_time: Column | str) -> Column:
    """Truncate a local timestamp to the hour."""
    return local_time_at_hour(_to_column(local_time).cast("date"), F.hour(local_time))


def month_start(local_time: Column | str) -> Column:
    """Return the first day of the month for a local timestamp or date."""
    return trunc(_to_column(local_time).cast("date"), "month")


def iso_weekday(local_time: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(_to_column(local_time).cast("date")) + 1


def is_weekend(local_time: Column | str) -> Column:
    return iso_weekday(local_time) >= 6


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Return whole wall-clock seconds between two times, rounding half away from zero."""
    return F.round((_to_column(end) - _to_column(start)).cast("decimal(18, 6)")).cast(
        "bigint"
    )


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, with six fractional digits unless all are zero."""
    micros = unix_micros(timestamp)
    date_time = translate(
        micros_to_local(floor_to_multiple(micros, SECOND)).cast("string"), " ", "T"
    )
    fraction = pmod(micros, lit(SECOND))
    fraction_suffix = concat(lit("."), lpad(fraction.cast("string"), 6, "0"))
    return concat(
        date_time, when(fraction > 0, fraction_suffix).otherwise(""), lit("+00:00")
    )


def parse_local_time(text: Column, pattern: str) -> Column:
    """Parse a local timestamp; null unless `text` matches the regex `pattern` and is valid."""
    return when(text.rlike(rf"\A(?!0000){pattern}\z"), text.try_cast("timestamp_ntz"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; null if invalid."""
    pattern = (
        r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"
    )

    def extract_group(group: int, default: str) -> Column:
        return coalesce(
            nullif(regexp_extract(text, pattern, group), lit("")), lit(default)
        )

    normalized = concat(
        regexp_extract(text, pattern, 1), extract_group(2, ":00"), extract_group(3, "Z")
    )
    return when(text.rlike(pattern), normalized.try_cast("timestamp"))
