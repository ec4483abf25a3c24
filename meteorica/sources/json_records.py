"""Parsing landed JSON bodies (one object per row) of the sample feed.

Bodies are parsed JVM-side, each once.  Spark's reader keeps the last value of a repeated key and
hands every field over as a VARIANT, which tells a JSON string from a number, so each field keeps
exactly the typing rules of the feed without a Python parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteorica.functions import coerce_number, parse_year

FEED_KEY: tuple[str, ...] = ("seq", "fetch_id", "fetched_at")
SAMPLE_FIELDS = "specimen variant, recclass variant, year variant, weight variant, state variant, site struct<lat: variant, lon: variant>"
# Standard JSON only; a body that breaks the syntax anywhere lands in the last column.
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "columnNameOfCorruptRecord": "broken"}


def json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_number(v: Column) -> Column:
    return json_type(v).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$")


def string_value(v: Column) -> Column:
    """The decoded string; null when absent, null or not a JSON string."""
    return F.when(json_type(v) == "STRING", F.variant_get(v, "$", "string"))


def number_value(v: Column) -> Column:
    """A double from a JSON number, else null."""
    return F.when(is_number(v), F.variant_get(v, "$", "double"))


def is_one_json_value(body: Column) -> Column:
    """Whether nothing stands before or after a JSON value: it makes one alone and three between two others."""
    among = lambda before, after: F.json_array_length(F.concat(F.lit("[" + before), body, F.lit(after + "]")))
    return (among("", "") == 1) & (among("0,", ",0") == 3)


def parse_samples(feed: DataFrame, *kept: str | Column) -> DataFrame:
    """``kept`` columns of ``feed`` and the fields of every body that is exactly one complete JSON object.

    ``year_text`` is the year as it was sent, for integers of any length.  Other bodies are left out.
    """
    text = F.from_json("body", "year string, broken string", STRICT_JSON)
    is_object = F.col("body").rlike(r"^\s*\{") & is_one_json_value(F.col("body"))
    parsed = F.struct(F.from_json("body", SAMPLE_FIELDS, STRICT_JSON).alias("v"), text.alias("text"))
    # A generator that filters can't be pushed through: each body is parsed once.
    rows = feed.where(is_object).select(*kept, F.inline(F.array(parsed)))
    return rows.where(F.col("text").isNotNull() & F.col("text.broken").isNull()).select(*rows.columns[:-2], "v.*", F.col("text.year").alias("year_text"))


def scan_json_records(feed: DataFrame) -> DataFrame:
    """Sample records from JSON bodies; bodies that are not one JSON object are skipped.

    ``year`` is a JSON string as it is or a JSON integer's digits.  ``weight`` is a JSON number, or
    a string that reads as a plain decimal number.
    """
    year, weight = F.col("year"), F.col("weight")
    digits = F.when(is_number(year) & F.col("year_text").rlike("^-?[0-9]+$"), F.col("year_text"))
    return parse_samples(feed, *FEED_KEY).select(
        *FEED_KEY,
        string_value(F.col("specimen")).alias("specimen"),
        string_value(F.col("recclass")).alias("recclass"),
        F.coalesce(string_value(year), digits).alias("year"),
        F.coalesce(number_value(weight), coerce_number(string_value(weight))).alias("weight"),
        string_value(F.col("state")).alias("state"),
    )


def sample_year(v: Column) -> Column:
    """Year of a sample: a JSON integer is that year; text is read as a bounded date year."""
    integer = F.when(json_type(v) == "BIGINT", F.variant_get(v, "$", "bigint").try_cast("int"))
    return F.coalesce(integer, parse_year(string_value(v)))
