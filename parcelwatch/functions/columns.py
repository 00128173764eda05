"""Scalar column expressions shared by the pipelines.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Delivered date text: 'YYYY-MM-DDTHH:MM:SS', no zone, read as UTC wall-clock time.
_TEXT_TIMESTAMP = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):([0-5]\d)$"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_text_timestamp(c: Column | str) -> Column:
    """Parses 'YYYY-MM-DDTHH:MM:SS' text to TIMESTAMP_NTZ.

    Null, malformed or impossible text (such as '0000-00-00T00:00:00') gives
    null instead of failing the job. The result does not depend on the session
    time zone.
    """
    c = col(c)
    part = [F.regexp_extract(c, _TEXT_TIMESTAMP, i).cast("int") for i in range(1, 7)]
    return F.when(
        c.rlike(_TEXT_TIMESTAMP),
        F.try_make_timestamp_ntz(
            years=part[0], months=part[1], days=part[2],
            hours=part[3], mins=part[4], secs=part[5].cast("decimal(8,6)"),
        ),
    )


def text_is_bad_timestamp(c: Column | str) -> Column:
    """True where the text is present but does not parse as a timestamp."""
    return col(c).isNotNull() & parse_text_timestamp(c).isNull()


def ts_literal(value: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal, comparable with the tables' timestamp columns."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ wall-clock value.

    Built from the date and the time fields, so the session time zone (and its
    daylight-saving changes) never enters the arithmetic.
    """
    c = col(ts)
    return (F.unix_date(F.to_date(c)).cast("bigint") * F.lit(MICROS_PER_DAY)
            + F.hour(c).cast("bigint") * F.lit(3_600_000_000)
            + F.minute(c).cast("bigint") * F.lit(60_000_000)
            + (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("bigint"))


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Signed microseconds from ``start`` to ``end``; null if either is null."""
    return epoch_micros(end) - epoch_micros(start)


def micros_to_days(micros: Column | str) -> Column:
    """Fractional days in a duration held as microseconds."""
    return col(micros) / F.lit(float(MICROS_PER_DAY))


def whole_days(micros: Column | str) -> Column:
    """Whole days in a duration of microseconds, rounded toward minus infinity."""
    return F.floor(col(micros) / F.lit(float(MICROS_PER_DAY))).cast("bigint")


def days_until(start: Column | str, end: dt.datetime) -> Column:
    """Whole days from a timestamp column to a fixed instant, rounded down."""
    return whole_days(elapsed_micros(start, ts_literal(end)))


def percent(part: Column | str, total: Column | str) -> Column:
    """100 * part / total as a double; null when the total is 0 or null."""
    return F.try_divide(col(part).cast("double"), col(total).cast("double")) * F.lit(100.0)


def per_thousand(part: Column | str, total: Column | str) -> Column:
    """1000 * part / total; null when the total is 0 or null."""
    return F.try_divide(col(part).cast("double"), col(total).cast("double")) * F.lit(1000.0)


def presence_flag(c: Column | str, present: str, absent: str) -> Column:
    """Labels a row by whether a value exists."""
    return F.when(col(c).isNull(), F.lit(absent)).otherwise(F.lit(present))


def not_equal_keep_null(c: Column | str, value: str) -> Column:
    """True unless the value equals ``value``; a null value is kept."""
    return ~col(c).eqNullSafe(F.lit(value))


def count_where(cond: Column) -> Column:
    """Counts rows where ``cond`` is true, as bigint (0 when none)."""
    return F.count_if(cond).cast("bigint")


def month_start(c: Column | str) -> Column:
    return F.trunc(F.to_date(col(c)), "month")


def week_monday(c: Column | str) -> Column:
    """Monday of the ISO week holding the timestamp."""
    return F.date_trunc("week", col(c)).cast("date")
