"""Snapshot lines, JSON bodies, snapshot round trips, refresh decisions and exports."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

import plain_rules as R
from meteorica.sources.json_records import scan_json_records
from meteorica.sources.snapshots import refresh_on_age

T0 = dt.datetime(2025, 1, 1)


def lines_frame(spark, files):
    """``files``: {(source, written_at): [line text, ...]} -> a snapshot_lines table."""
    rows, line_id = [], 0
    for (source, written_at), texts in files.items():
        for n, text in enumerate(texts, start=1):
            rows.append((line_id, source, written_at, n, text))
            line_id += 1
    return spark.createDataFrame(rows, "line_id bigint, source string, written_at timestamp_ntz, line_no int, text string")


HEADER = "name,id,nametype,recclass,mass,fall,year,reclat,reclong,geolocation"


@pytest.mark.parametrize(
    "age,action", [(dt.timedelta(hours=47, minutes=59), "keep"), (dt.timedelta(hours=48), "reload")]
)
def test_refresh_on_age(spark, age, action):
    feed = spark.createDataFrame([(0, 0, T0, "{}"), (1, 1, T0 - dt.timedelta(days=3), "{}")], "seq bigint, fetch_id bigint, fetched_at timestamp_ntz, body string")
    row = refresh_on_age(feed, T0 + age).first()
    assert row.action == action and row.newest_fetched_at == T0
    empty = feed.limit(0)
    assert refresh_on_age(empty, T0).first().action == "load"


def test_json_records_match_python(spark, odd_dir):
    feed = spark.read.parquet(f"{odd_dir}/sample_feed.parquet")
    got = {r.seq: r for r in scan_json_records(feed).collect()}
    for row in feed.collect():
        try:
            obj = json.loads(row.body)
        except json.JSONDecodeError:
            obj = None
        if not isinstance(obj, dict):
            assert row.seq not in got
            continue
        r = got[row.seq]

        def text(k):
            return obj.get(k) if isinstance(obj.get(k), str) else None

        year = obj.get("year")
        year_text = year if isinstance(year, str) else (str(year) if isinstance(year, int) and not isinstance(year, bool) else None)
        weight = obj.get("weight")
        if isinstance(weight, bool):
            weight = None
        elif isinstance(weight, (int, float)):
            weight = float(weight)
        elif isinstance(weight, str):
            weight = R.coerce_number(weight)
        else:
            weight = None
        assert (r.specimen, r.recclass, r.year, r.state) == (text("specimen"), text("recclass"), year_text, text("state"))
        assert r.weight == weight


def test_refresh_snapshot_on_count_and_age(spark, odd_dir, scratch):
    from meteorica.sources.snapshots import refresh_snapshot_on_age, refresh_snapshot_on_count, snapshot_versions

    raw = spark.read.parquet(f"{odd_dir}/landings_raw.parquet")
    root = f"{scratch}/snapshots"
    first, action = refresh_snapshot_on_count(raw, root)
    assert action == "load" and first.count() == raw.count()
    same, action = refresh_snapshot_on_count(raw.withColumn("name", F.lit("changed")), root)
    assert action == "keep" and same.where(F.col("name") == "changed").count() == 0
    grown = raw.unionByName(raw.limit(3))
    current, action = refresh_snapshot_on_count(grown, root)
    assert action == "reload" and current.count() == raw.count() + 3
    assert len(snapshot_versions(spark, root)) == 2
    written = snapshot_versions(spark, root)[-1][1]
    _, action = refresh_snapshot_on_age(raw, root, written + dt.timedelta(hours=47, minutes=59))
    assert action == "keep"
    _, action = refresh_snapshot_on_age(raw, root, written + dt.timedelta(hours=48))
    assert action == "reload"
    _, action = refresh_snapshot_on_age(raw, f"{scratch}/empty", written)
    assert action == "load"


def test_bodies_must_be_one_json_object(spark):
    # Made-up bodies: the last two are the only right ones.
    bodies = ['{"specimen":"a"} junk', '{"specimen":"a"}{"specimen":"b"}', '{"specimen":"a"},{"specimen":"b"}', '{"specimen":"a"}] [{"b":1}',
              '{"specimen":"c"}', '{"specimen":"d","year":123456789012345678901}']
    feed = spark.createDataFrame([(i, 1, T0, b) for i, b in enumerate(bodies)], "seq long, fetch_id long, fetched_at timestamp_ntz, body string")
    assert [(r.specimen, r.year) for r in scan_json_records(feed).orderBy("seq").collect()] == [("c", None), ("d", "123456789012345678901")]
