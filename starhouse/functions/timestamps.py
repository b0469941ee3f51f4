"""Timestamp parsing and calendar attributes.

The order exports write timestamps as text, mostly ``M/d/yyyy H:mm`` with some
``yyyy-MM-dd HH:mm:ss``. Both are parsed into timestamp_ntz (wall-clock time,
no zone), so no session time zone or daylight-saving gap can shift a value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted export formats: month/day/year hour:minute, and ISO date time.
US_MINUTES = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"
ISO_SECONDS = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def parse_export_timestamp(col: Column | str) -> Column:
    """Parse export text into timestamp_ntz; anything unparseable becomes NULL.

    Surrounding blanks are ignored. The text must match one of the two
    formats exactly; impossible calendar values (2/30/2021, hour 24, month 13
    from day-first text) give NULL rather than an error. No time zone is
    involved at any step.

    The text is rearranged to ISO order and cast as a whole. Spark copies the
    expression into every filter on the parsed column, so it has to stay short:
    built from single numbers it would extract them again for each part.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    iso = F.when(text.rlike(US_MINUTES), F.regexp_replace(text, US_MINUTES, "$3-$1-$2 $4:$5:00")).when(text.rlike(ISO_SECONDS), text)
    return iso.try_cast("timestamp_ntz")


def with_parsed_timestamps(df: DataFrame, names) -> DataFrame:
    """Replace each named text column by its parsed timestamp_ntz; names that are absent are ignored."""
    return df.withColumns({n: parse_export_timestamp(n) for n in names if n in df.columns})


def date_key(col: Column | str) -> Column:
    """Integer calendar key yyyyMMdd of a date or timestamp (2017-05-07 -> 20170507)."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_name_padded(col: Column | str) -> Column:
    """English month name right-padded with blanks to 9 characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rpad(F.date_format(c, "MMMM"), 9, " ")


def day_name_padded(col: Column | str) -> Column:
    """English weekday name right-padded with blanks to 9 characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.rpad(F.date_format(c, "EEEE"), 9, " ")


def wall_clock(value: dt.datetime | None) -> Column:
    """A timestamp_ntz literal, which a scan can compare with stored values without a cast."""
    return F.lit(None if value is None else value.isoformat(sep=" ")).cast("timestamp_ntz")
