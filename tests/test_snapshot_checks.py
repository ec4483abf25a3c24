"""Comparison of downloads with snapshots, left-out records, and the samples' own catalogue."""

from __future__ import annotations

import csv
import datetime as dt
import json

import pytest

from meteorica.operators.samples import samples_catalogue
from meteorica.operators.snapshot_checks import  snapshot_changes
from meteorica.plans.dashboard_jobs import build_samples_dashboard, run_build_samples_catalogue
from meteorica.sources.json_records import scan_json_records

T0 = dt.datetime(2025, 1, 1)
REQUIRED = ("name", "mass", "year", "reclat", "reclong", "recclass")


def plain_files(rows):
    """{(source, written_at): (last line_id, header or None, [record row])} from line rows."""
    files = {}
    for r in rows:
        last, header, records = files.get((r.source, r.written_at), (-1, None, []))
        if r.line_no == 1:
            header = next(csv.reader([r.text]), [""])
        elif r.line_no > 1 and r.text:
            records.append(r)
        files[(r.source, r.written_at)] = (max(last, r.line_id), header, records)
    return files


def current(files):
    newest = {}
    for (source, at), file in files.items():
        newest[source] = max(newest.get(source, ((),)), ((at, file[0]), file), key=lambda f: f[0])
    return {s: f[1][1:] for s, f in newest.items()}


def test_exchanging_the_sides_exchanges_added_and_removed(spark):
    table = lambda texts: spark.createDataFrame([(n, "a", T0, n, t) for n, t in enumerate(texts, 1)], "line_id long, source string, written_at timestamp_ntz, line_no int, text string")
    old = table(["id,name,mass", "1,x,5", "1,y,5", "2,x,5", "3,x,NA", "4,x,1", "4,x,1", "NA,x,1"])
    new = table(["name,id,year", "y,1,7", "x,1,7", "z,2,7", "x,3,7", "x,5,7"])
    changes = lambda a, b: {r.id: (r.change, r.changed_fields) for r in snapshot_changes(a, b.drop("written_at")).collect()}
    assert changes(old, new) == {"2": ("changed", ["name"]), "4": ("removed", None), "5": ("added", None)}
    assert changes(new, old) == {"2": ("changed", ["name"]), "4": ("added", None), "5": ("removed", None)}
    assert changes(old, old) == changes(old.limit(0), new) == {}


def feed_of(spark, bodies, hours=0):
    rows = [(i, 1, T0 - dt.timedelta(hours=hours), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "seq long, fetch_id long, fetched_at timestamp_ntz, body string")


def sample(name, **fields):
    """A made-up sample body with a weight and a site."""
    return json.dumps({"specimen": name, "weight": 12, "year": 1990, "recclass": " L6", "site": {"lat": 1, "lon": 2.5}} | fields)


def test_repeated_keys_and_long_years(spark):
    # Made-up bodies: a repeated key keeps its last value, inside other values too.
    bodies = ['{"specimen":"a","specimen":"b","year":' + "9" * 50 + "}", '{"specimen":"c","site":{"lat":1,"lat":2}}', '{"specimen":"a"},0]', "{'specimen':'a'}", '{"specimen":"a",}', '{"specimen":"x"', "", "[{}]"]
    assert sorted((r.specimen, r.year) for r in scan_json_records(feed_of(spark, bodies)).collect()) == [("b", "9" * 50), ("c", None)]


def test_samples_in_the_form_of_the_catalogue(spark):
    bodies = [sample("a"), sample("a"), sample("b", site={"lat": "1", "lon": 2}), sample("c", weight="1,2"), sample("d", site=None), sample(None, weight="7.5", year="x"), sample("e") + " "]
    got = sorted(map(tuple, samples_catalogue(feed_of(spark, bodies)).drop("sample_id").collect()), key=str)
    assert [r[:8] for r in got] == [
        ("a", " L6", 12.0, 1990, 1.0, 2.5, "L-type", "Small (10-100g)"),
        ("e", " L6", 12.0, 1990, 1.0, 2.5, "L-type", "Small (10-100g)"),
        (None, " L6", 7.5, None, 1.0, 2.5, "L-type", "Microscopic (0-10g)"),
    ]


@pytest.mark.parametrize("hours,names", [(47, ["old"]), (48, ["new", "old"])])
def test_stale_samples_are_landed_and_read(spark, scratch, hours, names):
    feed_of(spark, [sample("old")], hours).write.parquet(f"{scratch}/sample_feed.parquet")
    feed_of(spark, [sample("new"), sample("old"), "{"]).select("seq", "body").write.parquet(f"{scratch}/sample_downloads.parquet")
    assert sorted(r.name for r in run_build_samples_catalogue(spark, scratch, T0).collect()) == names


def test_samples_dashboard_writes_all_charts(spark, scratch):
    build_samples_dashboard(feed_of(spark, [sample("a"), sample("b", site=None)]), f"{scratch}/out")
    rows = {chart: spark.read.parquet(f"{scratch}/out/{chart}").count() for chart in ("catalogue", "timeline", "radial", "map", "density")}
    assert rows == {"catalogue": 1, "timeline": 1, "radial": 6, "map": 1, "density": 1}
    assert spark.read.parquet(f"{scratch}/out/timeline").first().n == 2
