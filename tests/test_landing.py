"""Landed files in the cell store, against a plain-Python statement; file contents here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

import brute
from cellar.sources import store
from cellar.sources.files import FILE_SCHEMA, arriving_files
from cellar.sources.streams import replay_files, replay_table
from cellar.sources.tables import read_table
from cellar.streaming import ingest, landing

AT = dt.datetime(2024, 3, 5, 8, 0, 0, 1000, tzinfo=dt.timezone.utc)
SAME_MS = AT.replace(microsecond=1999)


def lines_of(file):
    charset = "utf-8" if file["path"].startswith("/landing/utf-8/") else "gbk"
    return brute.split_keep_inner(bytes(file["content"]).decode(charset, errors="replace"), "\n")


def current(files):
    """The newest file's last good line of every key."""
    best = {}
    for f in files:
        at = brute.ts_millis(f["modification_time"].astimezone(dt.timezone.utc))
        for n, line in enumerate(lines_of(f)):
            pair = None if "�" in line else brute.ws_pair(line)
            if pair:
                best[pair[0]] = max(best.get(pair[0], ((-1,), None)), ((at, f["path"].encode(), n), pair[1]))
    return sorted((key, value, at, path.decode()) for key, ((at, path, _), value) in best.items())


def stored(spark, root):
    return sorted(tuple(r) for r in landing.read_landed_pairs(spark, root).collect())


def land(spark, root, inbox, checkpoint):
    files = replay_files(spark, inbox, schema=FILE_SCHEMA, max_files_per_trigger=1)
    landing.start_landing_ingest(files, root, checkpoint, interval=None).awaitTermination()


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_landed_file_ingest(spark, tables, scratch, name):
    files = [r.asDict() for r in read_table(spark, tables(name), "raw_files").collect()]
    got = landing.landed_file_ingest(spark, tables(name), run_dir=scratch)
    assert got.columns == ["row_key", "value", "version", "path"]
    assert sorted(tuple(r) for r in got.collect()) == current(files) != []


FILES = [
    ("/landing/utf-8/b", SAME_MS, "k first\nk last\nonly b\nempty  x"),
    ("/landing/utf-8/bé", AT, "k longer path\ntie 2"),
    ("/landing/utf-8/a", AT, "k smaller path\ntie 9\nK upper"),
    ("/landing/utf-8/old", AT.replace(year=2023), "k older\ngone stays\nbad"),
]


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 2, 1, 0], [1, 3, 0, 2]])
def test_the_order_of_arrival_does_not_matter(spark, scratch, order):
    root, inbox = scratch + "/store", scratch + "/inbox"
    rows = [(p, at, len(t.encode()), bytearray(t.encode())) for p, at, t in FILES]
    for n, i in enumerate(order):
        spark.createDataFrame([rows[i]], FILE_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        if n % 2:  # stopped and started again, with a compaction between
            land(spark, root, inbox, scratch + "/ck")
            store.compact(spark, root)
    want = current([dict(zip(("path", "modification_time", "length", "content"), r, strict=True)) for r in rows])
    assert stored(spark, root) == want
    assert ("k", "longer", 1709625600001, "/landing/utf-8/bé") in want and ("empty", "", 1709625600001, "/landing/utf-8/b") in want
    land(spark, root, inbox, scratch + "/other")  # every file delivered again
    assert stored(spark, root) == want
    bad = spark.read.parquet(root + "/quarantine/landed_pairs").select("path", "piece", "value", "bad_reason").distinct()
    assert [tuple(r) for r in bad.collect()] == [("/landing/utf-8/old", 3, "bad", "too_few_tokens")]


def test_files_and_camera_events_share_a_store(spark, tables, scratch):
    d, root = tables("odd"), scratch + "/store"
    records = [r.asDict() for r in read_table(spark, d, "camera_records").collect()]
    files = [r.asDict() for r in read_table(spark, d, "raw_files").collect()]
    landed = landing.start_landing_ingest(replay_table(spark, d, "raw_files", schema=FILE_SCHEMA), root, scratch + "/a", interval=None)
    store.ensure_catalog(spark, ingest.camera_table_definition(spark), root)
    events = ingest.start_camera_ingest(replay_table(spark, d, "camera_records"), root, scratch + "/b", interval=None)
    landed.awaitTermination()
    events.awaitTermination()
    assert stored(spark, root) == current(files)
    assert {r.row_key: r.value for r in ingest.read_camera_table(spark, root).collect()} == brute.ingest(records)


def test_files_of_a_real_folder(spark, scratch):
    inbox = scratch + "/in/gbk"
    os.makedirs(inbox)
    with open(inbox + "/one.txt", "wb") as f:
        f.write("键 值\n".encode("gbk"))
    files = arriving_files(spark, scratch + "/in")
    query = landing.start_landing_ingest(files, scratch + "/store", scratch + "/ck", interval=None, charsets={f"file:{inbox}/": "GBK"})
    query.awaitTermination()
    (row,) = landing.read_landed_pairs(spark, scratch + "/store").collect()
    assert (row.row_key, row.value, row.path) == ("键", "值", f"file:{inbox}/one.txt")
