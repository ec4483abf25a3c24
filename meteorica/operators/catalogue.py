"""Cleaning a raw catalogue download into the catalogue, and the load-time checks.

``build_catalogue`` is one narrow stage: every conversion is a column expression, and the
drop of incomplete rows is a filter that Catalyst evaluates in the same pass.  No shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteorica.functions import (
    DEFAULT_RULES,
    century_label,
    classify,
    coerce_number,
    format_grams,
    format_year,
    mass_category,
    parse_year,
)
from meteorica.operators.positions import key_at

# Columns a download must have before it can be cleaned, in the order they are reported.
REQUIRED_COLUMNS: tuple[str, ...] = ("name", "mass", "year", "reclat", "reclong", "recclass")
# Numeric columns whose absence drops a row.
COMPLETE_COLUMNS: tuple[str, ...] = ("mass", "reclat", "reclong")
# Raw text columns carried through cleaning unchanged.
PASSTHROUGH_COLUMNS: tuple[str, ...] = ("name", "id", "nametype", "recclass", "fall", "geolocation")
# The catalogue's columns after the key columns, in order.
CATALOGUE_COLUMNS: tuple[str, ...] = (
    "name",
    "id",
    "nametype",
    "recclass",
    "mass",
    "fall",
    "year",
    "reclat",
    "reclong",
    "geolocation",
    "recclass_clean",
    "mass_category",
    "century",
    "mass_formatted",
    "year_formatted",
)


def missing_columns(columns: Iterable[str], required: Sequence[str] = REQUIRED_COLUMNS) -> list[str]:
    present = set(columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged, or raise one KeyError naming every missing required column."""
    missing = missing_columns(df.columns, required)
    if missing:
        raise KeyError(f"the table lacks these required columns: {', '.join(missing)}")
    return df


def coerce_numbers(df: DataFrame, cols: Sequence[str] = COMPLETE_COLUMNS) -> DataFrame:
    """Replace the raw text of ``cols`` with doubles (unreadable text becomes null)."""
    return convert_once(df, {c: coerce_number(F.col(c)) for c in cols})


def drop_incomplete(df: DataFrame, cols: Sequence[str] = COMPLETE_COLUMNS) -> DataFrame:
    """Keep rows where every column of ``cols`` is non-null."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def convert_once(df: DataFrame, columns: dict) -> DataFrame:
    """Add computed ``columns`` so that later filters read them instead of recomputing them.

    Catalyst pushes a filter below the projection that computes its columns by inlining
    their expressions, so a filter on a converted value would run the conversion twice.
    The values are produced by a one-row ``inline`` generator instead, which filters
    cannot be pushed through; it stays in the same code-generated stage.
    """
    names = list(columns)
    struct = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*[c for c in df.columns if c not in names], F.inline(F.array(struct)))


def with_labels(records: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """``records`` with converted ``mass`` and ``year``, and the columns derived from them and the class."""
    return records.withColumns(
        {
            "recclass_clean": classify(F.col("recclass"), rules),
            "mass_category": mass_category(F.col("mass")),
            "century": century_label(F.col("year")),
            "mass_formatted": format_grams(F.col("mass"), " "),
            "year_formatted": format_year(F.col("year")),
        }
    )


def clean_records(df: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """Convert, classify, drop incomplete rows and add the label columns.

    Key columns and any other columns pass through; text columns the input lacks (``fall``,
    ``id``, ``nametype``, ``geolocation``) are added as nulls.
    """
    require_columns(df)
    missing_text = {c: F.lit(None).cast("string") for c in PASSTHROUGH_COLUMNS if c not in df.columns}
    converted = convert_once(
        df.withColumns(missing_text),
        {c: coerce_number(F.col(c)) for c in COMPLETE_COLUMNS},
    )
    return with_labels(drop_incomplete(converted).withColumn("year", parse_year(F.col("year"))), rules)


def build_catalogue(raw: DataFrame, rules=DEFAULT_RULES, key: Sequence[str] = ("row_id",)) -> DataFrame:
    """The catalogue: ``raw`` cleaned by :func:`clean_records`, with the catalogue's columns."""
    return clean_records(raw, rules).select(*key, *CATALOGUE_COLUMNS)


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``raw_rows``, the rows of ``df`` before any cleaning."""
    return df.agg(F.count(F.lit(1)).alias("raw_rows"))


def has_rows(catalogue: DataFrame) -> DataFrame:
    """One row: ``has_rows``, whether the catalogue holds at least one row.

    The limit lets Spark stop after the first surviving row.
    """
    return catalogue.limit(1).agg((F.count(F.lit(1)) > 0).alias("has_rows"))


def catalogue_counts(raw: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """One row summarising a load: rows delivered, kept, kept without a band, kept without a year.

    One pass over the download: the drop is expressed as a conditional count, so raw and
    kept rows are counted by the same partial aggregation.
    """
    require_columns(raw)
    c = raw.select(
        coerce_number(F.col("mass")).alias("mass"),
        coerce_number(F.col("reclat")).alias("reclat"),
        coerce_number(F.col("reclong")).alias("reclong"),
        parse_year(F.col("year")).alias("year"),
    )
    kept = F.col("mass").isNotNull() & F.col("reclat").isNotNull() & F.col("reclong").isNotNull()
    return c.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(kept).alias("kept_rows"),
        F.count_if(kept & mass_category(F.col("mass")).isNull()).alias("no_band"),
        F.count_if(kept & F.col("year").isNull()).alias("no_year"),
    )


def cap_rows(raw: DataFrame, n: int = 50000, order_by: str = "row_id") -> DataFrame:
    """The ``n`` first rows in delivery order (``order_by``, a unique key), every column unchanged.

    The key of the last of them is found from counts; the rest is a filter that reaches the scan.
    """
    if n <= 0:
        return raw.limit(0)
    last = key_at(raw, order_by, n - 1)
    return raw if last is None else raw.where(F.col(order_by) <= F.lit(last))
