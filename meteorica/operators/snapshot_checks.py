"""What a load of snapshot files leaves out, and what a new download changes against a snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteorica.functions import coerce_number
from meteorica.operators.catalogue import COMPLETE_COLUMNS, REQUIRED_COLUMNS
from meteorica.operators.joins import join_small
from meteorica.session import materialise
from meteorica.sources.csv_lines import (
    FILE_KEY,
    IS_RECORD,
    RECORD_COLUMNS,
    current_files_of,
    field_count,
    file_table,
    missing_required,
    pick_fields,
    record_values,
    scan_csv_lines,
)

RECORD_ID = "id"
COMPARED_COLUMNS = tuple(c for c in RECORD_COLUMNS if c != RECORD_ID)
# Which side holds a record, as bits that add up.
OLD, NEW = 1, 2


def left_out_records(lines: DataFrame) -> DataFrame:
    """Each record of the sources' current files that gives no catalogue row, with ``reason`` and ``missing``.

    The reason is ``columns`` where the file's header lacks required columns (all of them, if there
    is no header), ``fields`` where the record is longer than the header, and ``values`` where a
    mass or a coordinate can't be read.  ``missing`` names those columns.
    """
    files = current_files_of(materialise(file_table(lines).drop("longest")))
    header = F.coalesce("header", F.array().cast("array<string>"))
    files = files.select(*FILE_KEY, header.alias("header"), missing_required(header).alias("_lacks"))
    records = join_small(lines.where(IS_RECORD), files, on=list(FILE_KEY))
    too_long = field_count(F.col("text")) > F.size("header")
    # Values are split only where the record fits a complete header.
    values = F.when((F.size("_lacks") == 0) & ~too_long, record_values(F.col("text")))
    split = records.select(*lines.columns, "header", "_lacks", values.alias("values"))
    fields = pick_fields(COMPLETE_COLUMNS)
    unread = F.array_compact(F.array(*(F.when(coerce_number(fields[c]).isNull(), F.lit(c)) for c in COMPLETE_COLUMNS)))
    reason = F.when(F.size("_lacks") > 0, "columns").when(F.col("values").isNull(), "fields").otherwise("values")
    none = F.array().cast("array<string>")
    missing = F.when(F.size("_lacks") > 0, F.col("_lacks")).when(F.col("values").isNull(), none).otherwise(unread)
    judged = split.select("line_id", "source", "written_at", "line_no", "text", F.inline(F.array(F.struct(reason.alias("reason"), missing.alias("missing")))))
    return judged.where((F.col("reason") != "values") | (F.size("missing") > 0))


def _common_headers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per source with a header on both sides, both headers without the names that the other side lacks."""
    both = old.where("header IS NOT NULL").select("source", F.col("written_at").alias("old_at"), F.col("header").alias("old")).join(
        new.where("header IS NOT NULL").select("source", F.col("written_at").alias("new_at"), F.col("header").alias("new")), "source"
    )
    shared = lambda mine, other: F.transform(mine, lambda name: F.when((name == RECORD_ID) | F.array_contains(other, name), name))
    return both.select("source", "old_at", "new_at", shared("old", F.col("new")).alias("old"), shared("new", F.col("old")).alias("new"))


def snapshot_changes(lines: DataFrame, downloads: DataFrame) -> DataFrame:
    """(source, id, change, changed_fields) of every record id whose values differ between the two sides.

    ``lines`` are snapshot files, of which each source's current one counts; ``downloads`` hold one
    file a source.  Values are compared as text.  A field is changed when the values it takes under
    an id, null among them, are not the same on both sides; fields that either header lacks are left
    out, and so are records without an id.  Repeated records count once.
    """
    fresh = downloads.select("line_id", "source", F.lit("1970-01-01").cast("timestamp_ntz").alias("written_at"), "line_no", "text")
    headers = materialise(_common_headers(current_files_of(materialise(file_table(lines).drop("longest"))), file_table(fresh)))
    sides = []
    for table, name, bit in ((lines, "old", OLD), (fresh, "new", NEW)):
        files = headers.select("source", F.col(f"{name}_at").alias("written_at"), F.col(name).alias("header"))
        records = scan_csv_lines(table, files=files).where(F.col(RECORD_ID).isNotNull())
        sides.append(records.select("source", RECORD_ID, *COMPARED_COLUMNS, F.lit(bit).alias("sides")))
    key = ["source", RECORD_ID]
    records = materialise(sides[0].unionByName(sides[1]).groupBy(*key, *COMPARED_COLUMNS).agg(F.bit_or("sides").alias("sides")))
    # Most ids hold the same records on both sides and are done with; the others are compared by field.
    differing = records.where(F.col("sides") != OLD | NEW).select(*key).distinct()
    fields = F.array(*(F.struct(F.lit(i).alias("place"), F.lit(c).alias("field"), F.col(c).alias("value")) for i, c in enumerate(COMPARED_COLUMNS)))
    values = records.join(differing, key, "left_semi").select(*key, "sides", F.inline(fields))
    values = values.groupBy(*key, "place", "field", "value").agg(F.bit_or("sides").alias("sides"))
    # At most one entry a field, however many values the field takes.
    by_field = values.groupBy(*key, "place", "field").agg(F.bit_or("sides").alias("sides"), (F.bit_and("sides") != OLD | NEW).alias("differs"))
    changed = F.sort_array(F.collect_list(F.when(F.col("differs"), F.struct("place", "field"))))
    found = by_field.groupBy(*key).agg(F.bit_or("sides").alias("sides"), F.transform(changed, lambda f: f["field"]).alias("fields"))
    change = F.when(F.col("sides") == NEW, "added").when(F.col("sides") == OLD, "removed").otherwise("changed")
    return found.where(F.size("fields") > 0).select(*key, change.alias("change"), F.when(F.col("sides") == OLD | NEW, F.col("fields")).alias("changed_fields"))
