"""Jobs that bring mirrors' snapshots up to date from what the upstream delivers now."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteorica.operators.catalogue import CATALOGUE_COLUMNS
from meteorica.operators.joins import join_small
from meteorica.plans.source_jobs import ingest_snapshots, lines_table, refresh_on_count
from meteorica.plans.workspace import new_version_dir, read_table
from meteorica.session import materialise
from meteorica.sources.csv_lines import record_counts
from meteorica.sources.snapshots import wall_clock


def refresh_snapshots(lines: DataFrame, probes: DataFrame, downloads: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Refresh every source whose row count differs from the upstream's.

    Returns ``(decisions, taken)``.  ``decisions`` has a row per source with the rows of its
    snapshot, the reported count, the action, and the rows of the file that is current
    afterwards.  ``taken`` has the lines of the downloads that became current; they are written
    to ``folder`` as a new version, and no earlier snapshot is touched.  A download without a
    header or with a record longer than its header is rejected, and the old file stays.
    """
    spark = lines.sparkSession
    decided = materialise(refresh_on_count(lines, probes))
    landed_at = wall_clock(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    fresh = downloads.select("line_id", "source", landed_at.alias("written_at"), "line_no", "text")
    usable = record_counts(fresh).where("n_over_long = 0").select("source", F.col("n_records").alias("_fresh_rows"))
    wanted = decided.where(F.col("action").isin("load", "reload")).select("source")
    usable = materialise(usable.join(wanted, "source", "left_semi"))
    join_small(fresh, usable.select("source"), "source", "left_semi").write.parquet(folder)
    decisions = decided.join(usable, "source", "left").select(
        *decided.columns, F.coalesce("_fresh_rows", "snapshot_rows").alias("current_rows")
    )
    return decisions, spark.read.schema(fresh.schema).parquet(folder)


def _refresh(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    tables = [read_table(spark, data_dir, name) for name in ("count_probes", "mirror_downloads")]
    return refresh_snapshots(lines_table(spark, data_dir), *tables, new_version_dir(spark, "mirror_snapshots"))


def run_refresh_on_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, reload or keep each mirror's snapshot by its row count; one row per source."""
    return _refresh(spark, data_dir)[0]


def run_refresh_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all snapshots, then rebuild the catalogue from the files that are current now.

    The catalogue is written as a new version, with the files that lack required columns and
    the names of those columns beside it.  ``origin`` tells a refreshed source from a kept one.
    """
    _, taken = _refresh(spark, data_dir)
    kept = join_small(lines_table(spark, data_dir), taken.select("source").distinct(), "source", "left_anti")
    target = new_version_dir(spark, "refreshed_catalogue")
    for origin, lines in (("download", taken), ("snapshot", kept)):
        records, rejected = ingest_snapshots(lines)
        rows = records.select("source", F.lit(origin).alias("origin"), "line_no", *CATALOGUE_COLUMNS)
        rows.write.mode("append").parquet(f"{target}/records")
        rejected.write.mode("append").parquet(f"{target}/rejected_files")
    return spark.read.schema(rows.schema).parquet(f"{target}/records")
