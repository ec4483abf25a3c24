"""Raw CSV snapshots: versioned writes, read-back, and the refresh decisions.

A snapshot is written to a fresh version folder and never overwritten, so a plan that is
still reading the previous version keeps a consistent input.  Refresh decisions compare
counts or ages; they are one-row (or one-row-per-source) aggregates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteorica.sources.csv_lines import NA_TOKENS, null_tokens
from meteorica.sources.json_records import is_one_json_value

# CSV options that keep every value as written: white space is not trimmed, quotes inside
# values are doubled, and every field is quoted so commas, quotes and spaces survive.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}

SNAPSHOT_COLUMNS: tuple[str, ...] = (
    "row_id",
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
)


def write_csv_snapshot(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header row at a new ``path`` (which must not exist)."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a snapshot written by :func:`write_csv_snapshot`.

    Text columns follow the lenient snapshot rules: empty text and the missing-value
    tokens read as null; everything else is kept exactly, white space included.
    """
    read_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    df = spark.read.options(**CSV_READ_OPTIONS).schema(read_schema).csv(path)
    cols = []
    for f in schema.fields:
        c = null_tokens(F.col(f.name))
        cols.append((c if isinstance(f.dataType, T.StringType) else c.cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def snapshot_schema(columns: Sequence[str] = SNAPSHOT_COLUMNS) -> T.StructType:
    return T.StructType(
        [T.StructField(c, T.LongType() if c == "row_id" else T.StringType(), True) for c in columns]
    )


def write_snapshot(raw: DataFrame, path: str, columns: Sequence[str] = SNAPSHOT_COLUMNS) -> DataFrame:
    """Write the raw download as a CSV snapshot at a new ``path`` and return it read back."""
    write_csv_snapshot(raw.select(*columns), path)
    return read_csv_snapshot(raw.sparkSession, path, snapshot_schema(columns))


def count_decision(snapshot_rows, reported_count) -> F.Column:
    """``load`` without a snapshot, ``reload`` when the counts differ, else ``keep``.

    ``error`` when there is no usable upstream count.
    """
    return (
        F.when(reported_count.isNull(), F.lit("error"))
        .when(snapshot_rows.isNull(), F.lit("load"))
        .when(snapshot_rows != reported_count, F.lit("reload"))
        .otherwise(F.lit("keep"))
    )


def reported_count(body) -> F.Column:
    """The ``count`` of the first element of a JSON array body, if an integer or digit text."""
    v = F.when(is_one_json_value(body), F.try_parse_json(body))
    path = "$[0].count"
    t = F.schema_of_variant(F.variant_get(v, path, "variant"))
    text = F.variant_get(v, path, "string")
    return (
        F.when(t == "BIGINT", F.variant_get(v, path, "bigint"))
        .when((t == "STRING") & text.rlike("^[0-9]+$"), text.try_cast("bigint"))
    )


def newest_probes(probes: DataFrame) -> DataFrame:
    """Per source, the count reported by its newest probe (greatest probed_at, then probe_id)."""
    newest = probes.groupBy("source").agg(F.max(F.struct("probed_at", "probe_id", "body")).alias("_p"))
    return newest.select("source", reported_count(F.col("_p.body")).alias("reported_count"))


def wall_clock(moment: dt.datetime) -> F.Column:
    """``moment`` as written, whatever the time zones of the session and the process."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def age_decision(newest_fetched_at, now: dt.datetime, max_age_hours: float = 48.0) -> tuple[F.Column, F.Column]:
    """``(age_hours, action)``: ``load`` with nothing landed, ``reload`` from ``max_age_hours``."""
    age_hours = F.timestamp_diff("MICROSECOND", newest_fetched_at, wall_clock(now)).cast("double") / F.lit(3.6e9)
    action = (
        F.when(newest_fetched_at.isNull(), F.lit("load"))
        .when(age_hours >= F.lit(float(max_age_hours)), F.lit("reload"))
        .otherwise(F.lit("keep"))
    )
    return age_hours, action


def refresh_on_age(feed: DataFrame, now: dt.datetime, max_age_hours: float = 48.0) -> DataFrame:
    """One row: newest landing time, its age in hours at ``now``, and the refresh action.

    Late batches count by ``fetched_at``, whatever their sequence numbers.
    """
    newest = feed.agg(F.max("fetched_at").alias("newest_fetched_at"))
    age_hours, action = age_decision(F.col("newest_fetched_at"), now, max_age_hours)
    return newest.select("newest_fetched_at", age_hours.alias("age_hours"), action.alias("action"))


def snapshot_versions(spark: SparkSession, root: str) -> list[tuple[str, dt.datetime]]:
    """Committed snapshot versions under ``root`` as ``(folder, written time)``, oldest first.

    Versions are listed in a small manifest table beside them; a row is appended only after
    its version has been written completely, so a failed write is never listed.
    """
    try:
        rows = spark.read.parquet(f"{root.rstrip('/')}/manifest").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(((r["version"], r["written_at"]) for r in rows), key=lambda v: v[0])


def _new_version(root: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root.rstrip('/')}/v={stamp}"


def _write_version(download: DataFrame, root: str, columns: Sequence[str]) -> DataFrame:
    spark = download.sparkSession
    path = _new_version(root)
    snapshot = write_snapshot(download, path, columns)
    written_at = dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)
    entry = spark.createDataFrame([(path, written_at)], "version string, written_at timestamp_ntz")
    entry.write.mode("append").parquet(f"{root.rstrip('/')}/manifest")
    return snapshot


def refresh_snapshot_on_count(download: DataFrame, root: str, columns: Sequence[str] = SNAPSHOT_COLUMNS) -> tuple[DataFrame, str]:
    """Keep a CSV snapshot of ``download`` under ``root`` current by row count.

    Loads when there is no snapshot, reloads (as a new version) when the newest snapshot's
    row count differs from the download's, and otherwise keeps the snapshot unchanged even
    if values changed at the same count.  Returns the current snapshot and the action.
    """
    spark = download.sparkSession
    versions = snapshot_versions(spark, root)
    schema = snapshot_schema(columns)
    if versions:
        current = read_csv_snapshot(spark, versions[-1][0], schema)
        if current.count() == download.count():
            return current, "keep"
        action = "reload"
    else:
        action = "load"
    return _write_version(download, root, columns), action


def refresh_snapshot_on_age(
    download: DataFrame, root: str, now: dt.datetime, max_age_hours: float = 48.0, columns: Sequence[str] = SNAPSHOT_COLUMNS
) -> tuple[DataFrame, str]:
    """Keep a CSV snapshot of ``download`` under ``root`` fresh by age.

    Loads when there is no snapshot and reloads (as a new version) once the newest one is
    ``max_age_hours`` old at ``now``; otherwise keeps it.  Returns the current snapshot and
    the action.
    """
    spark = download.sparkSession
    versions = snapshot_versions(spark, root)
    schema = snapshot_schema(columns)
    if versions:
        written = versions[-1][1]
        age_hours = (now - written).total_seconds() / 3600.0
        if age_hours < max_age_hours:
            return read_csv_snapshot(spark, versions[-1][0], schema), "keep"
        action = "reload"
    else:
        action = "load"
    return _write_version(download, root, columns), action


__all__ = [
    "CSV_READ_OPTIONS",
    "CSV_WRITE_OPTIONS",
    "NA_TOKENS",
    "SNAPSHOT_COLUMNS",
    "age_decision",
    "count_decision",
    "newest_probes",
    "read_csv_snapshot",
    "refresh_on_age",
    "refresh_snapshot_on_age",
    "refresh_snapshot_on_count",
    "snapshot_versions",
    "reported_count",
    "snapshot_schema",
    "write_csv_snapshot",
    "write_snapshot",
]
