"""Safe type conversions for feed values: invalid input returns null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    replace,
    substring_index,
    timestamp_seconds,
    unix_seconds,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# The first and last second of the years 1 to 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

# Stricter than Spark's timestamp cast, which also accepts strings such as "2025" or "12:30".
ISO_8601_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?$"
)


def as_double(value: Column) -> Column:
    """Cast to double, returning null for NaN and infinite values."""
    number = value.try_cast("double")
    return when(F.abs(number) < math.inf, number)


def as_bigint(value: Column) -> Column:
    """Truncate a number to a bigint, returning null on 64-bit overflow."""
    number = value.try_cast("double")
    # The cast alone would clamp exactly 2**63 to the maximum bigint.
    return when(number < 2.0**63, number.try_cast("bigint"))


def as_int(value: Column) -> Column:
    """Truncate a number to an int, returning null on 32-bit overflow."""
    return value.try_cast("double").try_cast("int")


def widen_for_sum(value: Column | str) -> Column:
    """Cast a bigint to decimal so that sums stay exact beyond 64 bits."""
    return (col(value) if isinstance(value, str) else value).cast("decimal(20,0)")


def instant_from_text(text: Column) -> Column:
    """Parse an ISO-8601 string into a timestamp, preserving fractional seconds."""
    # The cast requires seconds before a zone offset, and a period as the decimal separator.
    with_decimal_point = replace(text, lit(","), lit("."))
    normalized = regexp_replace(with_decimal_point, "^.{16}(?=[Z+-])", "$0:00")
    timestamp = coalesce(text.try_cast("timestamp"), normalized.try_cast("timestamp"))
    return when(text.rlike(ISO_8601_PATTERN), timestamp)


def epoch_seconds_to_timestamp(epoch: Column) -> Column:
    """Convert epoch seconds to a timestamp, truncating fractional seconds."""
    seconds = epoch.try_cast("bigint")
    return timestamp_seconds(
        when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)
    )


def instant_from_millis(epoch: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, truncated to whole seconds."""
    return epoch_seconds_to_timestamp(epoch / 1000)


def epoch_hour(instant: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor(unix_seconds(instant) / SECONDS_PER_HOUR)


def epoch_day(instant: Column | str) -> Column:
    """Return the number of whole UTC days since the Unix epoch."""
    return floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(epoch_day(instant))


def file_name(path: Column | str) -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)
