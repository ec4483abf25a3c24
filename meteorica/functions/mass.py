"""Mass bands, mass text and marker sizes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteorica.functions.text import as_column

# The six mass bands in grams, each closed on the right: (lower, upper, label).
MASS_BANDS: tuple[tuple[float, float, str], ...] = (
    (0.0, 10.0, "Microscopic (0-10g)"),
    (10.0, 100.0, "Small (10-100g)"),
    (100.0, 1000.0, "Medium (100g-1kg)"),
    (1000.0, 10000.0, "Large (1-10kg)"),
    (10000.0, 1000000.0, "Very Large (10kg-1t)"),
    (1000000.0, float("inf"), "Massive (>1t)"),
)
BAND_LABELS: tuple[str, ...] = tuple(label for _, _, label in MASS_BANDS)
# Column names used when the bands become columns of a matrix, in band order.
BAND_COLUMNS: tuple[str, ...] = ("microscopic", "small", "medium", "large", "very_large", "massive")

# Units of the map's mass text, largest first: (threshold in grams, divisor, suffix).
MASS_UNITS: tuple[tuple[float, float, str], ...] = (
    (1e6, 1e6, " tonnes"),
    (1e3, 1e3, " kg"),
)


def _band_expr(mass: Column, value_of) -> Column:
    expr = None
    for i, (lo, hi, label) in enumerate(MASS_BANDS, start=1):
        test = (mass > F.lit(lo)) & (mass <= F.lit(hi))
        value = value_of(i, label)
        expr = F.when(test, value) if expr is None else expr.when(test, value)
    return expr


def mass_category(c: Column | str) -> Column:
    """Label of the band (lower, upper] holding the mass; null for null, zero or negative mass."""
    return _band_expr(as_column(c), lambda i, label: F.lit(label))


def band_ordinal(c: Column | str) -> Column:
    """1-based position of the mass band, null where mass_category is null."""
    return _band_expr(as_column(c), lambda i, label: F.lit(i)).cast("int")


def band_ordinal_of_label(c: Column | str) -> Column:
    """1-based position of a band label."""
    label_col = as_column(c)
    expr = None
    for i, label in enumerate(BAND_LABELS, start=1):
        expr = F.when(label_col == F.lit(label), F.lit(i)) if expr is None else expr.when(label_col == F.lit(label), F.lit(i))
    return expr.cast("int")


def _two_decimals(x: Column) -> Column:
    """``x`` with thousands separators and two decimals, rounded half-even from its binary value.

    ``format_number`` starts from the shortest digits that name a double, which from about 1e15
    aren't its exact ones; there the whole part and the hundredths are written apart.  From 2^63
    on, doubles are whole numbers, put together exactly from two halves.
    """
    size = F.abs(x)
    whole = F.floor(size)
    cents = F.rint((size - whole) * 100).cast("bigint")
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    parts = F.concat(sign, F.format_number(whole + F.floor(cents / 100), 0), F.lit("."), F.lpad((cents % 100).cast("string"), 2, "0"))
    half = F.lit(2.0**60)
    upper = F.floor(size / half).cast("decimal(19,0)")
    exact = upper * F.lit(2**60).cast("decimal(19,0)") + (size % half).cast("bigint").cast("decimal(19,0)")
    plain = F.when((size < F.lit(2.0**43)) | (size >= F.lit(1e37)), F.format_number(x, 2))
    return plain.when(size < F.lit(2.0**63), parts).otherwise(F.concat(sign, F.format_number(exact, 2)))


def format_grams(c: Column | str, sep: str = " ") -> Column:
    """Mass as grams text with thousands separators and two decimals (``1,234.50 g``).

    ``sep`` goes between the number and the ``g``: a space in the stored catalogue, nothing
    on the dashboard.  Rounding is half-even on the exact binary value.  Null gives Unknown.
    """
    mass = as_column(c)
    return F.when(mass.isNull(), F.lit("Unknown")).otherwise(F.concat(_two_decimals(mass), F.lit(sep + "g")))


def _plain_two_decimals(x: Column) -> Column:
    return F.regexp_replace(_two_decimals(x), ",", "")


def format_mass_units(c: Column | str) -> Column:
    """Mass scaled to tonnes (from 1e6 g), kg (from 1e3 g) or g, two decimals, no separators."""
    mass = as_column(c)
    expr = None
    for threshold, divisor, suffix in MASS_UNITS:
        value = F.concat(_plain_two_decimals(mass / F.lit(divisor)), F.lit(suffix))
        expr = F.when(mass >= F.lit(threshold), value) if expr is None else expr.when(mass >= F.lit(threshold), value)
    return expr.otherwise(F.concat(_plain_two_decimals(mass), F.lit(" g")))


def marker_size(c: Column | str) -> Column:
    """Map marker size ``2 * log10(mass + 1)``; null where mass is -1 or below."""
    mass = as_column(c)
    return F.when(mass > F.lit(-1.0), F.log10(mass + F.lit(1.0)) * F.lit(2.0))
