"""Jobs over the catalogue download: cleaning, per-column conversions and load checks.

Each ``run_*`` function takes a session and the folder holding the input tables, reads
``landings_raw`` and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteorica.functions import (
    DEFAULT_RULES,
    SPECIFIC_FIRST_RULES,
    band_ordinal,
    century_label,
    classify,
    coerce_number,
    format_grams,
    format_mass_units,
    format_year,
    marker_size,
    mass_category,
    parse_year,
    year_bin,
)
from meteorica.operators.catalogue import (
    build_catalogue,
    cap_rows,
    catalogue_counts,
    coerce_numbers,
    drop_incomplete,
    has_rows,
    row_count,
)
from meteorica.plans.workspace import new_version_dir, read_table

RAW = "landings_raw"


def raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW)


def catalogue_table(spark: SparkSession, data_dir: str, rules=DEFAULT_RULES) -> DataFrame:
    """The cleaned catalogue, computed lazily from the download (one narrow stage)."""
    return build_catalogue(raw_table(spark, data_dir), rules)


def write_catalogue(catalogue: DataFrame, path: str) -> DataFrame:
    """Write the catalogue as Parquet at ``path`` and return the written table."""
    catalogue.write.mode("errorifexists").parquet(path)
    return catalogue.sparkSession.read.parquet(path)


def run_build_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the whole download and write it as a new version of the catalogue table."""
    return write_catalogue(catalogue_table(spark, data_dir), new_version_dir(spark, "catalogue"))


def run_coerce_number(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_table(spark, data_dir)
    return coerce_numbers(raw).select("row_id", "mass", "reclat", "reclong")


def run_drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_table(spark, data_dir)
    return drop_incomplete(coerce_numbers(raw)).select("row_id", "mass", "reclat", "reclong")


def run_parse_year(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_table(spark, data_dir)
    return raw.select(
        "row_id",
        parse_year(F.col("year"), bounded=True).alias("year"),
        parse_year(F.col("year"), bounded=False).alias("year_unbounded"),
    )


def run_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_table(spark, data_dir)
    return raw.select("row_id", classify(F.col("recclass"), DEFAULT_RULES).alias("recclass_clean"))


def run_classify_specific_first(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_table(spark, data_dir)
    return raw.select("row_id", classify(F.col("recclass"), SPECIFIC_FIRST_RULES).alias("recclass_clean"))


def run_mass_category(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_table(spark, data_dir).select("row_id", coerce_number(F.col("mass")).alias("mass"))
    return raw.select(
        "row_id", mass_category(F.col("mass")).alias("mass_category"), band_ordinal(F.col("mass")).alias("band_ordinal")
    )


def run_century_label(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_table(spark, data_dir)
    return raw.select("row_id", century_label(parse_year(F.col("year"))).alias("century"))


def run_format_grams(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_table(spark, data_dir).select("row_id", coerce_number(F.col("mass")).alias("mass"))
    return raw.select(
        "row_id",
        format_grams(F.col("mass"), " ").alias("mass_formatted"),
        format_grams(F.col("mass"), "").alias("mass_formatted_dashboard"),
    )


def run_format_year(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_table(spark, data_dir)
    return raw.select("row_id", format_year(parse_year(F.col("year"))).alias("year_formatted"))


def run_year_bin(spark: SparkSession, data_dir: str, width: int = 5) -> DataFrame:
    raw = raw_table(spark, data_dir)
    return raw.select("row_id", year_bin(parse_year(F.col("year")), width).alias("year_bin"))


def run_format_mass_units(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = catalogue_table(spark, data_dir)
    return cat.select("row_id", format_mass_units(F.col("mass")).alias("mass_with_units"))


def run_marker_size(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = catalogue_table(spark, data_dir)
    return cat.select("row_id", marker_size(F.col("mass")).alias("size"))


def run_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_count(raw_table(spark, data_dir))


def run_cap_rows(spark: SparkSession, data_dir: str, n: int = 50000) -> DataFrame:
    return cap_rows(raw_table(spark, data_dir), n)


def run_has_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return has_rows(catalogue_table(spark, data_dir))


def run_catalogue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue_counts(raw_table(spark, data_dir))
