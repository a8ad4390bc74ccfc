"""Date and time column expressions.

Every job that needs "now" takes an ``as_of`` argument instead of reading the
clock, so one value is shared by all tables of a job and reruns agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first; parameters naming months use these.
MONTH_NAMES = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)

# Text layout written for stamps: day.month.year hour:minute with leading zeros.
STAMP_TEXT_FORMAT = "dd.MM.yyyy HH:mm"

# Legacy stamp text: d.m.yyyy H:mm, one or two digits for day, month and hour.
LEGACY_STAMP_PATTERN = r"^(\d{1,2})\.(\d{1,2})\.(\d{4}) (\d{1,2}):(\d{2})$"


def stamp(value) -> Column:
    """A zone-free timestamp literal from text, a datetime or a date."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(str(value)).cast("timestamp_ntz")


def day(value) -> Column:
    """A date literal from text, a datetime or a date."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(str(value)[:10]).cast("date")


def completed_years(birth: Column, as_of: Column) -> Column:
    """Whole years from ``birth`` to ``as_of``.

    The year difference, less one while the birthday's month and day are not
    yet reached; a 29 February birthday is reached on 1 March in common years.
    NULL in gives NULL out.
    """
    before_birthday = (F.month(as_of) < F.month(birth)) | (
        (F.month(as_of) == F.month(birth)) & (F.dayofmonth(as_of) < F.dayofmonth(birth))
    )
    return (F.year(as_of) - F.year(birth) - before_birthday.cast("int")).cast("int")


def same_day_in_year(d: Column, year: int | Column) -> Column:
    """Move a date to the same month and day of ``year``.

    Whole-month arithmetic clamps 29 February to 28 February in common years.
    """
    year_col = year if isinstance(year, Column) else F.lit(int(year))
    return F.add_months(d, (year_col - F.year(d)) * 12)


def month_numbers(names) -> list[int]:
    """Month numbers for English month names, ignoring case and surrounding spaces."""
    wanted = []
    for name in names:
        key = str(name).strip().lower()
        if key not in MONTH_NAMES:
            raise ValueError(f"not an English month name: {name!r}")
        wanted.append(MONTH_NAMES.index(key) + 1)
    return sorted(set(wanted))


def strip_space(text: Column) -> Column:
    """Text without surrounding white space."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


# The same layout for Spark's datetime parser: one or two digits for day,
# month and hour, four for the year, two for the minute.
LEGACY_STAMP_FORMAT = "d.M.yyyy H:mm"


def parse_legacy_stamp(text: Column) -> Column:
    """Read ``d.m.yyyy H:mm`` text as a zone-free timestamp.

    Surrounding white space is ignored.  The whole text must match and name a
    real date and time; anything else, NULL and empty text give NULL.  The
    shape is checked with a regular expression and the date by the tolerant
    parser; only text passing both reaches ``to_timestamp_ntz``, which reads
    the wall-clock time without any time zone.
    """
    clean = strip_space(text)
    fmt = F.lit(LEGACY_STAMP_FORMAT)
    valid = clean.rlike(LEGACY_STAMP_PATTERN) & F.try_to_timestamp(clean, fmt).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(clean, fmt))


def format_stamp(ts: Column, pattern: str = STAMP_TEXT_FORMAT) -> Column:
    return F.date_format(ts, pattern)


def month_name(ts: Column) -> Column:
    """English full month name, such as ``August``."""
    return F.date_format(ts, "MMMM")


def weekday_name(ts: Column) -> Column:
    """English full weekday name, such as ``Monday``."""
    return F.date_format(ts, "EEEE")


# Greetings for the four parts of the day, by hour: 0-5 night, 6-11 morning,
# 12-17 day and 18-23 evening.
DAYPART_LABELS = ("Доброй ночи", "Доброе утро", "Добрый день", "Добрый вечер")


def daypart(ts: Column, labels=DAYPART_LABELS) -> Column:
    """Label a time by the six-hour part of day it falls in; NULL stays NULL."""
    night, morning, afternoon, evening = labels
    hour = F.hour(ts)
    return (
        F.when(hour < 6, F.lit(night))
        .when(hour < 12, F.lit(morning))
        .when(hour < 18, F.lit(afternoon))
        .when(hour.isNotNull(), F.lit(evening))
    )
