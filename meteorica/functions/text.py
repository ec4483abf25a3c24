"""Text helpers shared by the number, date and class conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed when a value is stripped: the Unicode white space characters plus the
# ASCII file, group, record and unit separators (0x1C-0x1F), the set Python's str.strip()
# removes.
WHITESPACE_CODEPOINTS: tuple[int, ...] = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)
WHITESPACE_CHARS = "".join(chr(cp) for cp in WHITESPACE_CODEPOINTS)


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and Unicode spaces included)."""
    return F.trim(c, F.lit(WHITESPACE_CHARS))


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
