"""Refreshing mirrors' snapshots from new downloads."""

from __future__ import annotations

import datetime as dt
import time

from meteorica.operators import summaries
from meteorica.plans.refresh_jobs import run_refresh_catalogue, run_refresh_on_count
from meteorica.sources.snapshots import refresh_on_age

T0 = dt.datetime(2025, 1, 1)
HEADER = "name,id,nametype,recclass,mass,fall,year,reclat,reclong,geolocation"
OLD, NEW, LONG = (f"{name},1,Valid,L6,5,Fell,1990,1,2,g" for name in ("old", "new", "long"))
# source: (snapshot lines, download lines, reported count); None where there is none
MIRRORS = {
    "007": ([HEADER, OLD], [HEADER, NEW, NEW], 2),
    "kept": ([HEADER, OLD], [HEADER, NEW], 1),
    "loaded": (None, [HEADER, NEW], 1),
    "too long": ([HEADER, OLD], [HEADER, NEW, LONG + ",more"], 2),
    "no download": ([HEADER, OLD], None, 5),
    "no header": ([HEADER, OLD], [None, NEW], 5),
    "bad columns": ([HEADER, OLD], ["name,id", "new,1"], 3),
    "no probe": ([HEADER, OLD], [HEADER, NEW, NEW], None),
}


def write_tables(spark, folder):
    lines = lambda k: [(i * 100 + n, s, n, t) for i, (s, m) in enumerate(MIRRORS.items()) for n, t in enumerate(m[k] or [], 1)]
    old = [(i, s, T0, n, t) for i, s, n, t in lines(0)]
    spark.createDataFrame(old, "line_id long, source string, written_at timestamp_ntz, line_no int, text string").write.parquet(f"{folder}/snapshot_lines.parquet")
    spark.createDataFrame(lines(1), "line_id long, source string, line_no int, text string").write.parquet(f"{folder}/mirror_downloads.parquet")
    probes = [(i, s, T0, f'[{{"count": "{m[2]}"}}]') for i, (s, m) in enumerate(MIRRORS.items()) if m[2] is not None]
    spark.createDataFrame(probes, "probe_id long, source string, probed_at timestamp_ntz, body string").write.parquet(f"{folder}/count_probes.parquet")


def test_refresh_takes_only_sound_downloads(spark, scratch):
    write_tables(spark, scratch)
    got = {r.source: (r.snapshot_rows, r.action, r.current_rows) for r in run_refresh_on_count(spark, scratch).collect()}
    assert got == {
        "007": (1, "reload", 2), "kept": (1, "keep", 1), "loaded": (None, "load", 1), "too long": (1, "reload", 1),
        "no download": (1, "reload", 1), "no header": (1, "reload", 1), "bad columns": (1, "reload", 1), "no probe": (1, "error", 1),
    }
    rows = sorted((r.source, r.origin, r.name) for r in run_refresh_catalogue(spark, scratch).collect())
    kept = [(s, "snapshot", "old") for s in ("kept", "no download", "no header", "no probe", "too long")]
    assert rows == sorted([("007", "download", "new")] * 2 + [("loaded", "download", "new")] + kept)


def test_timeline_within_a_range_of_years(spark):
    years = spark.createDataFrame([(1899, "Iron"), (1900, "Iron"), (1950, "Iron"), (1951, "Iron"), (None, "Iron")], "year int, recclass_clean string")
    assert {r.year_bin for r in summaries.timeline_by_group(years, 1, (1900, 1950)).collect()} == {1900, 1950}


def test_age_does_not_depend_on_the_time_zone(spark):
    feed = spark.createDataFrame([(0, 0, T0, "{}")], "seq long, fetch_id long, fetched_at timestamp_ntz, body string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert refresh_on_age(feed, T0 + dt.timedelta(hours=47)).first()[1:] == (47.0, "keep")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
