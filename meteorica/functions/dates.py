"""Reading years from date text, and the labels and bins derived from a year."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteorica.functions.text import as_column, strip_whitespace

# ISO date, optionally followed by T or a space and a valid time with an optional fraction.
ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?)?$"
# US form: MM/DD/YYYY hh:mm:ss AM|PM with a 12-hour clock.
US_DATE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) (?:0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M$"
# A bare four-digit year, read as 1 January of that year.
BARE_YEAR = r"^[0-9]{4}$"

# The form of nearly all delivered dates: midnight of a day that every month has.  Within the
# years that are supported as a whole, its first four digits are the answer.
MIDNIGHT = r"^[0-9]{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])T00:00:00\.000$"

# The supported (bounded) date range, the span of nanosecond timestamps, and the first
# readable day (year 1) of the unbounded reading.
BOUNDED_FIRST_DATE = dt.date(1677, 9, 22)
BOUNDED_LAST_DATE = dt.date(2262, 4, 11)
FIRST_READABLE_DATE = dt.date(1, 1, 1)


def _date_literal(value: dt.date) -> Column:
    return F.lit(f"{value.year:04d}-{value.month:02d}-{value.day:02d}").cast("date")


def date_digits(c: Column | str) -> Column:
    """The date of ISO, US-style or bare-year text as ``yyyymmdd`` digits, else null.

    The digits are not yet checked as a calendar date; :func:`parse_date` does that.
    """
    text = strip_whitespace(as_column(c))
    return (
        F.when(text.rlike(ISO_DATE), F.regexp_replace(text, ISO_DATE, "$1$2$3"))
        .when(text.rlike(US_DATE), F.regexp_replace(text, US_DATE, "$3$1$2"))
        .when(text.rlike(BARE_YEAR), F.concat(text, F.lit("0101")))
    )


def parse_date(c: Column | str, bounded: bool = True) -> Column:
    """The calendar date of readable date text, as a DATE; nonexistent dates are null.

    With ``bounded`` (the default) a date outside 1677-09-22 .. 2262-04-11 is null, as a
    nanosecond timestamp cannot hold it; ``bounded=False`` keeps every date from year 1.
    """
    # yyyyMMdd is parsed strictly: month 13 or 30 February give null.
    d = F.try_to_date(date_digits(c), "yyyyMMdd")
    if bounded:
        lo, hi = _date_literal(BOUNDED_FIRST_DATE), _date_literal(BOUNDED_LAST_DATE)
    else:
        lo, hi = _date_literal(FIRST_READABLE_DATE), _date_literal(dt.date(9999, 12, 31))
    # The range test reads the date twice; binding it as a lambda variable parses the text
    # once, also where a pushed-down filter repeats the expression.
    return F.transform(F.array(d), lambda x: F.when(x.between(lo, hi), x))[0]


def parse_year(c: Column | str, bounded: bool = True) -> Column:
    """Calendar year of ISO, US-style or bare-year date text, as an int (see :func:`parse_date`)."""
    raw = as_column(c)
    digits = raw.substr(1, 4)
    first, last = (str(BOUNDED_FIRST_DATE.year + 1), str(BOUNDED_LAST_DATE.year - 1)) if bounded else ("0001", "9999")
    year = F.when(raw.rlike(MIDNIGHT) & digits.between(first, last), digits.cast("int"))
    return year.otherwise(F.year(parse_date(raw, bounded)).cast("int"))


def year_bin(year: Column | str, width: int = 5) -> Column:
    """First year of the ``width``-year bin holding ``year`` (null stays null)."""
    y = as_column(year)
    return (F.floor(y / F.lit(width)) * F.lit(width)).cast("int")


def century_label(year: Column | str) -> Column:
    """``'<n>th Century'`` with n = year // 100 + 1 (always the suffix th), else ``'Unknown'``."""
    y = as_column(year)
    label = F.concat((F.floor(y / F.lit(100)) + F.lit(1)).cast("string"), F.lit("th Century"))
    return F.coalesce(label, F.lit("Unknown"))


def format_year(year: Column | str) -> Column:
    """The year as plain integer text, or ``'Unknown'``."""
    return F.coalesce(as_column(year).cast("bigint").cast("string"), F.lit("Unknown"))
