"""Cleaning, load checks, search, paging and sorting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from meteorica.operators.catalogue import build_catalogue, catalogue_counts, has_rows, require_columns

RAW_SCHEMA = (
    "row_id bigint, name string, id string, nametype string, recclass string, mass string, fall string, "
    "year string, reclat string, reclong string, geolocation string"
)


def raw_rows(spark, rows):
    full = [(i, *r, "1", "Valid") for i, r in enumerate(rows)]
    df = spark.createDataFrame(
        full, "row_id bigint, name string, recclass string, mass string, year string, reclat string, reclong string, fall string, id string, nametype string"
    )
    return df.withColumn("geolocation", F.lit(None).cast("string"))


def test_require_columns_names_every_missing_one(spark):
    df = spark.createDataFrame([("a", "b", "c", "d")], "name string, year string, reclong string, recclass string")
    with pytest.raises(KeyError) as err:
        require_columns(df)
    assert "mass" in str(err.value) and "reclat" in str(err.value)
    fine = spark.createDataFrame([("a",) * 6], "name string, mass string, year string, reclat string, reclong string, recclass string")
    assert require_columns(fine) is fine
    assert build_catalogue(fine.withColumn("row_id", F.lit(1))).columns[6] == "fall"


def test_build_catalogue_drops_only_incomplete_rows(spark):
    raw = raw_rows(
        spark,
        [
            ("A", "L6", "5", "1979", "1", "2", "Fell"),
            ("B", "L6", "heavy", "1979", "1", "2", "Fell"),
            (None, None, "0", None, "0", "354.47", None),
            ("C", "H5", "-5", "undated", "east", "2", "Found"),
            ("A", "L6", "5", "1979", "1", "2", "Fell"),
        ],
    )
    cat = build_catalogue(raw).orderBy("row_id").collect()
    assert [r.row_id for r in cat] == [0, 2, 4]
    assert cat[1].recclass_clean == "Unknown" and cat[1].mass_category is None and cat[1].reclong == 354.47
    assert cat[1].year_formatted == "Unknown" and cat[1].century == "Unknown" and cat[1].mass_formatted == "0.00 g"
    counts = catalogue_counts(raw).first()
    assert (counts.raw_rows, counts.kept_rows, counts.no_band, counts.no_year) == (5, 3, 1, 1)


def test_build_catalogue_is_one_narrow_stage(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/landings_raw.parquet")
    plan = build_catalogue(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_has_rows(spark):
    raw = raw_rows(spark, [("A", "L6", "heavy", "1979", "1", "2", "Fell")])
    assert has_rows(build_catalogue(raw)).first().has_rows is False
    raw2 = raw_rows(spark, [("A", "L6", "1", "1979", "1", "2", "Fell")])
    assert has_rows(build_catalogue(raw2)).first().has_rows is True


@pytest.fixture()
def five(spark):
    names = ["Aachen", "Österplana", None, "St. Louis", "Stannern"]
    return build_catalogue(raw_rows(spark, [(n, "L6", "1", "1900", "1", "1", "Fell") for n in names]))
