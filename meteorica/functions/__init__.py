"""Column -> Column functions: conversions, labels, bins and rule tables."""

from meteorica.functions.classes import (
    DEFAULT_RULES,
    GROUP_DESCRIPTIONS,
    GROUP_PALETTE,
    SAMPLE_PALETTE,
    SPECIFIC_FIRST_RULES,
    ClassRule,
    classify,
    group_ordinal,
    palette_lookup,
)
from meteorica.functions.dates import century_label, format_year, parse_year, year_bin
from meteorica.functions.mass import (
    BAND_COLUMNS,
    BAND_LABELS,
    MASS_BANDS,
    band_ordinal,
    band_ordinal_of_label,
    format_grams,
    format_mass_units,
    marker_size,
    mass_category,
)
from meteorica.functions.numbers import coerce_number
from meteorica.functions.text import strip_whitespace

__all__ = [
    "BAND_COLUMNS",
    "BAND_LABELS",
    "DEFAULT_RULES",
    "GROUP_DESCRIPTIONS",
    "GROUP_PALETTE",
    "MASS_BANDS",
    "SAMPLE_PALETTE",
    "SPECIFIC_FIRST_RULES",
    "ClassRule",
    "band_ordinal",
    "band_ordinal_of_label",
    "century_label",
    "classify",
    "coerce_number",
    "format_grams",
    "format_mass_units",
    "format_year",
    "group_ordinal",
    "marker_size",
    "mass_category",
    "palette_lookup",
    "parse_year",
    "strip_whitespace",
    "year_bin",
]
