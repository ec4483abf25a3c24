"""Summaries of the second source, the landed sample feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteorica.functions import SAMPLE_PALETTE, coerce_number, palette_lookup
from meteorica.operators.catalogue import drop_incomplete, with_labels
from meteorica.sources.json_records import number_value, parse_samples, sample_year, string_value


def sample_points(feed: DataFrame) -> DataFrame:
    """Distinct bodies of the feed as ``(body_hash, year, recclass)``.

    Re-delivered bodies are identical text, so bodies are deduplicated on a SHA-256 of the
    text: the shuffle carries 32 bytes per body instead of the long body, and partial
    aggregation removes repeats before the shuffle.
    """
    parsed = parse_samples(feed, F.sha2("body", 256).alias("body_hash"))
    points = parsed.select("body_hash", sample_year(F.col("year")).alias("year"), string_value(F.col("recclass")).alias("recclass"))
    return points.dropDuplicates(["body_hash"])


def samples_catalogue(feed: DataFrame) -> DataFrame:
    """The samples in the catalogue's form, one row per different body with a mass and a place.

    ``sample_id`` is the SHA-256 of the body, so landing a body again changes nothing.  The place
    is that of the sample's site, if given in numbers.
    """
    weight = F.col("weight")
    records = parse_samples(feed, F.sha2("body", 256).alias("sample_id")).select(
        "sample_id",
        string_value(F.col("specimen")).alias("name"),
        string_value(F.col("recclass")).alias("recclass"),
        F.coalesce(number_value(weight), coerce_number(string_value(weight))).alias("mass"),
        sample_year(F.col("year")).alias("year"),
        number_value(F.col("site.lat")).alias("reclat"),
        number_value(F.col("site.lon")).alias("reclong"),
    )
    return with_labels(drop_incomplete(records.dropDuplicates(["sample_id"])))


def samples_timeline(feed: DataFrame) -> DataFrame:
    """Distinct bodies per (year, raw class), with the two-colour sample palette."""
    points = sample_points(feed).where(F.col("year").isNotNull())
    counts = points.groupBy("year", "recclass").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        F.col("year").cast("int").alias("year"),
        "recclass",
        F.col("n").cast("bigint").alias("n"),
        palette_lookup(F.col("recclass"), SAMPLE_PALETTE).alias("color"),
    )
