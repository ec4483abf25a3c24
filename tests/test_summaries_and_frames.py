"""Cross-tabs, timelines, map points, frames and densities."""

from __future__ import annotations

import math
from collections import Counter

import plain_rules as R
from meteorica.functions import BAND_LABELS
from meteorica.operators import summaries
from meteorica.operators.catalogue import build_catalogue
from meteorica.operators.display import map_detail_levels


def catalogue(spark, rows):
    df = spark.createDataFrame(
        [(i, f"n{i}", c, m, y, lat, lon, "Found", "1", "Valid", None) for i, (c, m, y, lat, lon) in enumerate(rows)],
        "row_id bigint, name string, recclass string, mass string, year string, reclat string, reclong string, "
        "fall string, id string, nametype string, geolocation string",
    )
    return build_catalogue(df)


def test_cross_tab_zero_cells(spark):
    cat = catalogue(spark, [("L6", "5", "1900", "1", "1"), ("LL5", "10", "1900", "1", "1"), ("H5", "0", "1900", "1", "1")])
    cells = {(r.recclass_clean, r.mass_category): r.n for r in summaries.class_mass_counts(cat).collect()}
    assert len(cells) == 12
    assert cells[("L-type", "Microscopic (0-10g)")] == 2
    assert sum(cells.values()) == 2
    matrix = {r.recclass_clean: r for r in summaries.class_mass_matrix(cat).collect()}
    assert matrix["H-type"].microscopic == 0 and matrix["L-type"].microscopic == 2


def test_summaries_match_plain_counts(spark, odd_dir):
    cat = build_catalogue(spark.read.parquet(f"{odd_dir}/landings_raw.parquet"))
    rows = cat.select("recclass_clean", "mass_category", "year", "recclass").collect()
    groups = {r.recclass_clean for r in rows}
    want = Counter((r.recclass_clean, r.mass_category) for r in rows if r.mass_category is not None)
    got = {(r.recclass_clean, r.mass_category): r.n for r in summaries.class_mass_counts(cat).collect()}
    assert set(got) == {(g, b) for g in groups for b in BAND_LABELS}
    assert all(got[k] == want.get(k, 0) for k in got)
    dim = summaries.class_dimension(cat).collect()
    assert [r.ordinal for r in dim] == list(range(1, 14)) and sum(r.n for r in dim) == len(rows)
    assert all(r.description for r in dim)
    timeline = {(r.year_bin, r.recclass_clean): r.n for r in summaries.timeline_by_group(cat, 1).collect()}
    assert timeline == Counter((r.year, r.recclass_clean) for r in rows if r.year is not None)


def test_timeline_by_raw_class_keeps_raw_text(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/landings_raw.parquet")
    got = {(r.year_bin, r.recclass): (r.n, r.color) for r in summaries.timeline_by_raw_class(raw, 1).collect()}
    want = Counter((R.parse_year(r.year), r.recclass) for r in raw.select("year", "recclass").collect())
    want = {k: v for k, v in want.items() if k[0] is not None}
    assert {k: v[0] for k, v in got.items()} == want
    assert all(v[1] == {"Iron, ungrouped": "red", "L-chondrite": "blue"}.get(k[1]) for k, v in got.items())


def test_map_colour_uses_raw_class(spark):
    cat = catalogue(spark, [("Unknown", "5", "1900", "1", "1"), ("L6", "5", "1900", "1", "1")])
    colors = {r.recclass: r.color for r in summaries.map_points(cat).collect()}
    assert colors == {"Unknown": "#808080", "L6": None}
    assert {r.color for r in summaries.lookup_class(cat).collect()} == {"#808080", "#FF6B6B"}


def test_auto_binned_timeline(spark, odd_dir):
    from meteorica.operators.display import auto_bin_width, auto_binned_timeline

    assert auto_bin_width(1000, 30.0, 1.0) == 5.0
    assert auto_bin_width(10, 0.0, 1.0) == 2.0
    cat = build_catalogue(spark.read.parquet(f"{odd_dir}/landings_raw.parquet"))
    bins = auto_binned_timeline(cat).collect()
    dated = [r.year for r in cat.select("year").collect() if r.year is not None]
    assert sum(r.n for r in bins) == len(dated)
    width = bins[0].width
    assert all(r.bin_end - r.bin_start == width for r in bins)
    assert all((r.bin_start + 0.5) % width == 0 for r in bins)
    per_bin = Counter()
    for y in dated:
        per_bin[math.floor((y + 0.5) / width) * width - 0.5] += 1
    got = Counter()
    for r in bins:
        got[r.bin_start] += r.n
    assert got == per_bin


def test_map_shows_heavier_specimens_first(spark):
    rows = [(1, 5.0, 10.0, 20.0), (2, 9.0, 10.0, 380.0), (3, 9.0, 10.0, 20.0), (4, 1.0, 10.0, 20.001), (5, 1.0, 89.0, 0.0), (6, 2.0, 90.0, 0.0), (7, 0.5, 95.0, 0.0), (8, -1.0, -90.0, 180.0), (9, 3.0, 10.0, 21.0)]
    table = spark.createDataFrame(rows, "row_id long, mass double, reclat double, reclong double")
    # Specimens 3 and 4 share column 18204 at zoom 10 and have 36408 and 36409 at zoom 11.
    levels = {r.row_id: r.min_zoom for r in map_detail_levels(table).collect()}
    assert levels == {1: None, 2: 0, 3: None, 4: 11, 5: None, 6: 0, 7: None, 8: 0, 9: 4}
    assert map_detail_levels(table.limit(0)).count() == 0
