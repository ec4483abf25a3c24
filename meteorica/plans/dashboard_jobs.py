"""Jobs behind the dashboard's charts, class guide and density animation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteorica.operators import display, pairing, spacetime, summaries
from meteorica.operators.catalogue import has_rows
from meteorica.operators.samples import samples_catalogue, samples_timeline
from meteorica.plans.catalogue_jobs import catalogue_table, raw_table, write_catalogue
from meteorica.plans.source_jobs import DEFAULT_NOW, refresh_samples
from meteorica.plans.workspace import new_version_dir, read_table


def run_class_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.class_dimension(catalogue_table(spark, data_dir))


def run_lookup_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.lookup_class(catalogue_table(spark, data_dir))


def run_class_mass_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.class_mass_counts(catalogue_table(spark, data_dir))


def run_class_mass_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.class_mass_matrix(catalogue_table(spark, data_dir))


def run_radial_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.radial_series(catalogue_table(spark, data_dir))


def run_timeline_by_group(
    spark: SparkSession, data_dir: str, width: int = 1, year_range: tuple[int, int] | None = None
) -> DataFrame:
    return summaries.timeline_by_group(catalogue_table(spark, data_dir), width, year_range)


def run_timeline_by_raw_class(spark: SparkSession, data_dir: str, width: int = 1) -> DataFrame:
    return summaries.timeline_by_raw_class(raw_table(spark, data_dir), width)


def run_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.map_points(catalogue_table(spark, data_dir))


def run_distinct_year_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    return spacetime.distinct_year_bins(catalogue_table(spark, data_dir))


def run_frame_as_of(spark: SparkSession, data_dir: str, b: int = 1900) -> DataFrame:
    return spacetime.frame_as_of(catalogue_table(spark, data_dir), b)


def run_cumulative_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return spacetime.cumulative_frames(catalogue_table(spark, data_dir))


def run_first_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return spacetime.first_frame(catalogue_table(spark, data_dir))


def run_density_grid(spark: SparkSession, data_dir: str, cell_deg: float = 5, radius: int = 0) -> DataFrame:
    return spacetime.density_grid(catalogue_table(spark, data_dir), cell_deg, radius)


def run_density_grid_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spacetime.density_grid(catalogue_table(spark, data_dir), 5, 1)


def run_cumulative_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return spacetime.cumulative_density(catalogue_table(spark, data_dir))


def run_first_frame_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return spacetime.first_frame_density(catalogue_table(spark, data_dir))


def run_frame_point_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spacetime.frame_point_counts(catalogue_table(spark, data_dir))


def run_auto_binned_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return display.auto_binned_timeline(catalogue_table(spark, data_dir))


def run_pixel_density_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return display.pixel_density_frames(catalogue_table(spark, data_dir))


def run_map_detail_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """From which zoom level on the map shows each specimen, heavier ones first."""
    return display.map_detail_levels(catalogue_table(spark, data_dir))


def run_pairing_groups(spark: SparkSession, data_dir: str, distance: float = pairing.PAIRING_KM) -> DataFrame:
    """Specimens that probably belong to one fall: of one class, linked by finds at most ``distance`` km apart."""
    return pairing.pairing_groups(catalogue_table(spark, data_dir), distance)


class EmptyCatalogueError(RuntimeError):
    """Raised when the dashboard is asked for over a catalogue with no rows."""


def write_charts(charts: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each chart's table under ``out_dir`` and return ``(chart, rows)`` per table."""
    spark = next(iter(charts.values())).sparkSession
    counts = []
    for chart, table in charts.items():
        path = f"{out_dir}/{chart}"
        table.write.mode("errorifexists").parquet(path)
        counts.append((chart, spark.read.schema(table.schema).parquet(path).count()))
    return spark.createDataFrame(counts, "chart string, rows bigint")


def build_dashboard(catalogue: DataFrame, out_dir: str) -> DataFrame:
    """Write the four chart tables under ``out_dir`` and return ``(chart, rows)`` per table.

    An empty catalogue is refused before anything is written.  The cleaned catalogue is
    written once beside the charts, so the four chart plans read stored rows instead of
    cleaning the download four times; each chart is then one aggregation (the map is a
    projection).
    """
    if not has_rows(catalogue).first()["has_rows"]:
        raise EmptyCatalogueError("the catalogue has no rows; the dashboard is not built")
    catalogue = write_catalogue(catalogue, f"{out_dir}/catalogue")
    charts = {
        "radial": summaries.radial_series(catalogue),
        "timeline": summaries.timeline_by_group(catalogue, 1),
        "map": summaries.map_points(catalogue),
        "density": spacetime.cumulative_density(catalogue),
    }
    return write_charts(charts, out_dir)


def run_build_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_dashboard(catalogue_table(spark, data_dir), new_version_dir(spark, "dashboard"))


def build_samples_dashboard(feed: DataFrame, out_dir: str) -> DataFrame:
    """Write the cleaned samples and the second source's chart tables under ``out_dir``; return the samples.

    The timeline counts all samples by raw class; the other charts show those with a mass and a place.
    """
    samples = samples_catalogue(feed)
    samples.write.mode("errorifexists").parquet(f"{out_dir}/catalogue")
    samples = feed.sparkSession.read.schema(samples.schema).parquet(f"{out_dir}/catalogue")
    charts = {
        "timeline": samples_timeline(feed),
        "radial": summaries.radial_series(samples),
        "map": summaries.map_points(samples.withColumn("fall", F.lit(None).cast("string")), "sample_id"),
        "density": spacetime.cumulative_density(samples),
    }
    write_charts(charts, out_dir)
    return samples


def run_build_samples_catalogue(
    spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW, max_age_hours: float = 48.0
) -> DataFrame:
    """Fetch the second source's samples anew when they are stale, then build its catalogue and charts.

    A fetch is landed first and then read from where it was landed, beside the earlier ones.
    """
    feed = read_table(spark, data_dir, "sample_feed")
    _, landed = refresh_samples(spark, data_dir, now, max_age_hours)
    feed = feed if landed is None else feed.unionByName(landed)
    return build_samples_dashboard(feed, new_version_dir(spark, "samples_dashboard")).drop("sample_id")
