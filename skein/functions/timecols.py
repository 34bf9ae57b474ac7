"""Calendar columns computed by arithmetic, so they are UTC whatever the
session time zone is."""

from pyspark.sql import Column, functions as F

SECONDS_PER_DAY = 86400
# 0001-01-01 and 9999-12-31 in days since 1970-01-01.
FIRST_DAY, LAST_DAY = -719162, 2932896
MICROS_PER_HOUR = 3_600_000_000


def utc_date(epoch_seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds column; NULL outside the years 1 to 9999."""
    days = F.floor(epoch_seconds / SECONDS_PER_DAY)
    return F.when(days.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(days.try_cast("int")))


def month_start(epoch_seconds: Column) -> Column:
    """First day of the UTC month of an epoch-seconds column."""
    return F.trunc(utc_date(epoch_seconds), "MM")


def utc_hour(epoch_seconds: Column) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.floor(F.pmod(epoch_seconds, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def iso_weekday(epoch_seconds: Column) -> Column:
    """Weekday 1 = Monday ... 7 = Sunday in UTC."""
    # 1970-01-01 was a Thursday (ISO 4).
    days = F.floor(epoch_seconds / SECONDS_PER_DAY)
    return (F.pmod(days + 3, F.lit(7)) + 1).cast("int")


def truncate_micros(ts: Column, unit_micros: int) -> Column:
    """Timestamp truncated to a multiple of ``unit_micros`` since the epoch."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_micros)))


def hour_start(ts: Column) -> Column:
    """Timestamp truncated to its UTC hour."""
    return truncate_micros(ts, MICROS_PER_HOUR)


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
