"""Dashboard summaries of the catalogue: cross-tabs, timelines, map points, class guide.

Every summary is one aggregation with partial (map-side) aggregation, so hot groups such
as the most common class are combined before the shuffle.  Small fixed lookups (the
13-group palette, the 6 mass bands) are inline CASE expressions or ``stack`` calls rather
than joins, so no dimension table is shuffled or broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteorica.functions import (
    BAND_COLUMNS,
    BAND_LABELS,
    GROUP_DESCRIPTIONS,
    GROUP_PALETTE,
    SAMPLE_PALETTE,
    format_mass_units,
    marker_size,
    palette_lookup,
    parse_year,
    year_bin,
)
from meteorica.functions.classes import DEFAULT_GROUP_COLOR


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def class_mass_matrix(catalogue: DataFrame) -> DataFrame:
    """One row per class group present, one count column per mass band (zeros, never null).

    A single aggregation by group with one conditional count per band: groups whose rows
    all lack a band still get their row of zeros.
    """
    return catalogue.groupBy("recclass_clean").agg(
        *[
            F.count_if(F.col("mass_category") == F.lit(label)).alias(col)
            for label, col in zip(BAND_LABELS, BAND_COLUMNS)
        ]
    )


def class_mass_counts(catalogue: DataFrame) -> DataFrame:
    """Rows per (class group, mass band), six cells for every group present, zeros included."""
    pairs = ", ".join(
        f"{i}, {_sql_string(label)}, {col}" for i, (label, col) in enumerate(zip(BAND_LABELS, BAND_COLUMNS), start=1)
    )
    return class_mass_matrix(catalogue).select(
        "recclass_clean",
        F.expr(f"stack({len(BAND_LABELS)}, {pairs}) as (band_ordinal, mass_category, n)"),
    ).select(
        "recclass_clean",
        "mass_category",
        F.col("band_ordinal").cast("int").alias("band_ordinal"),
        F.col("n").cast("bigint").alias("n"),
    )


def radial_series(catalogue: DataFrame) -> DataFrame:
    """Cells of the cross-tab as chart series: one per band, each point a group and its colour."""
    cells = class_mass_counts(catalogue)
    return cells.select(
        "band_ordinal",
        "mass_category",
        "recclass_clean",
        "n",
        palette_lookup(F.col("recclass_clean"), GROUP_PALETTE, DEFAULT_GROUP_COLOR).alias("color"),
    )


def lookup_class(catalogue: DataFrame, key: str = "row_id") -> DataFrame:
    """Each row's group colour; a group outside the palette gets the default colour."""
    return catalogue.select(
        key,
        "recclass_clean",
        palette_lookup(F.col("recclass_clean"), GROUP_PALETTE, DEFAULT_GROUP_COLOR).alias("color"),
    )


def class_dimension(catalogue: DataFrame) -> DataFrame:
    """All thirteen groups in legend order with colour, row count and description.

    The counts are one global aggregate (13 conditional counts), unpivoted with ``stack``.
    """
    counts = catalogue.agg(
        *[F.count_if(F.col("recclass_clean") == F.lit(g)).alias(f"n{i}") for i, (g, _) in enumerate(GROUP_PALETTE)]
    )
    rows = ", ".join(
        f"{i + 1}, {_sql_string(g)}, {_sql_string(c)}, n{i}, {_sql_string(GROUP_DESCRIPTIONS[g])}"
        for i, (g, c) in enumerate(GROUP_PALETTE)
    )
    return counts.select(
        F.expr(f"stack({len(GROUP_PALETTE)}, {rows}) as (ordinal, recclass_clean, color, n, description)")
    ).select(
        F.col("ordinal").cast("int").alias("ordinal"),
        "recclass_clean",
        "color",
        F.col("n").cast("bigint").alias("n"),
        "description",
    )


def timeline_by_group(
    catalogue: DataFrame, width: int = 1, year_range: tuple[int, int] | None = None
) -> DataFrame:
    """Dated rows per (year bin, class group), with the group colour.

    ``year_range`` is an optional inclusive filter on the year; by default nothing but
    undated rows is left out.
    """
    dated = catalogue.where(F.col("year").isNotNull())
    if year_range is not None:
        dated = dated.where(F.col("year").between(year_range[0], year_range[1]))
    counts = dated.groupBy(year_bin(F.col("year"), width).alias("year_bin"), "recclass_clean").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.withColumn("color", palette_lookup(F.col("recclass_clean"), GROUP_PALETTE, DEFAULT_GROUP_COLOR))


def timeline_by_raw_class(raw: DataFrame, width: int = 1, year_range: tuple[int, int] | None = None) -> DataFrame:
    """Rows per (year bin, raw class text) of an uncleaned table; only the year is parsed.

    The raw class is kept exactly (untrimmed, case-sensitive, null its own group); the
    colour comes from the two-entry sample palette.
    """
    years = raw.select(parse_year(F.col("year")).alias("year"), "recclass").where(F.col("year").isNotNull())
    if year_range is not None:
        years = years.where(F.col("year").between(year_range[0], year_range[1]))
    counts = years.groupBy(year_bin(F.col("year"), width).alias("year_bin"), "recclass").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.withColumn("color", palette_lookup(F.col("recclass"), SAMPLE_PALETTE))


def map_points(catalogue: DataFrame, key: str = "row_id") -> DataFrame:
    """Per row: position, raw class, marker size, hover texts and colour.

    The colour is looked up by the *raw* class text in the group palette, so only a raw
    class literally equal to a group name gets one; all others are null.
    """
    return catalogue.select(
        key,
        "reclat",
        "reclong",
        "recclass",
        marker_size(F.col("mass")).alias("size"),
        "name",
        format_mass_units(F.col("mass")).alias("mass_with_units"),
        "year_formatted",
        "fall",
        palette_lookup(F.col("recclass"), GROUP_PALETTE).alias("color"),
    )
