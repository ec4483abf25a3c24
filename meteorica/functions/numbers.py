"""Conversion of raw numeric text (masses and coordinates) to doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteorica.functions.text import as_column, strip_whitespace

# A decimal number: optional sign, digits with an optional point (or a point and digits),
# then an optional exponent.  NaN, inf, thousands commas and unit suffixes do not match.
NUMBER_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


# The form of nearly all delivered numbers.  It has no white space to remove and can't overflow,
# so one test and one conversion are enough.
PLAIN_NUMBER = r"^-?[0-9]{1,15}(\.[0-9]{1,15})?$"


def coerce_number(c: Column | str) -> Column:
    """Read numeric text as a double; anything that is not a plain decimal number is null.

    White space around the number is ignored.  A number too large for a double (such as
    ``1e400``) is null rather than infinity, so every non-null result is finite.
    """
    raw = as_column(c)
    text = strip_whitespace(raw)
    value = F.when(text.rlike(NUMBER_SHAPE), text.try_cast("double"))
    any_form = F.when(F.abs(value) < F.lit(float("inf")), value)
    return F.when(raw.rlike(PLAIN_NUMBER), raw.try_cast("double")).otherwise(any_form)
