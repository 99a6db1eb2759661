"""Streaming jobs: stream equals batch, and state survives a restart.

Input files are replayed in several micro-batches (one file per trigger);
the checkpoint is reused across two runs with more files arriving between.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

import brute
from cellar.plans import camera_reports as cr
from cellar.sources import store
from cellar.sources.streams import replay_files
from cellar.sources.tables import RECORD_SCHEMA
from cellar.streaming import counts, echo, ingest


def _split_records(spark, tables, scratch, parts=4):
    """Write the odd camera log as ``parts`` files, in offset order chunks."""
    recs = cr.records(spark, tables("odd"))
    rows = sorted(recs.collect(), key=lambda r: (r["partition"], r["offset"]))
    chunk = (len(rows) + parts - 1) // parts
    folders = []
    for i in range(parts):
        part = rows[i * chunk:(i + 1) * chunk]
        folder = os.path.join(scratch, f"chunk{i}")
        spark.createDataFrame(part, RECORD_SCHEMA).coalesce(1).write.parquet(folder)
        folders.append(folder)
    return [r.asDict() for r in rows], folders


def _land(folders, inbox):
    """Move chunk files into the stream's input folder (as an upstream writer would)."""
    os.makedirs(inbox, exist_ok=True)
    for f in folders:
        for name in sorted(os.listdir(f)):
            if name.endswith(".parquet"):
                os.rename(os.path.join(f, name), os.path.join(inbox, os.path.basename(f) + "-" + name))


def _run(start, *args, **kw):
    q = start(*args, **kw)
    q.awaitTermination()


def test_ingest_stream_equals_batch_across_restart(spark, tables, scratch):
    rows, folders = _split_records(spark, tables, scratch)
    inbox, root, ck = scratch + "/inbox", scratch + "/store", scratch + "/ck"
    store.write_catalog(ingest.camera_table_definition(spark), root)
    _land(folders[:2], inbox)
    _run(ingest.start_camera_ingest, replay_files(spark, inbox, max_files_per_trigger=1), root, ck, interval=None)
    _land(folders[2:], inbox)
    _run(ingest.start_camera_ingest, replay_files(spark, inbox, max_files_per_trigger=1), root, ck, interval=None)
    got = {r.row_key: r.value for r in ingest.read_camera_table(spark, root).collect()}
    assert got == brute.ingest(rows)
    bad = spark.read.parquet(root + "/quarantine/camera_events").select("topic", "partition", "offset", "reason")
    assert sorted(set(tuple(r) for r in bad.collect())) == sorted(brute.quarantine(rows))


def test_ingest_replay_changes_nothing(spark, tables, scratch):
    rows, folders = _split_records(spark, tables, scratch, parts=2)
    inbox, root = scratch + "/inbox", scratch + "/store"
    store.write_catalog(ingest.camera_table_definition(spark), root)
    _land(folders, inbox)
    _run(ingest.start_camera_ingest, replay_files(spark, inbox), root, scratch + "/ck1", interval=None)
    first = sorted(tuple(r) for r in ingest.read_camera_table(spark, root).collect())
    # A second consumer with a fresh checkpoint re-delivers the whole log.
    _run(ingest.start_camera_ingest, replay_files(spark, inbox), root, scratch + "/ck2", interval=None)
    assert sorted(tuple(r) for r in ingest.read_camera_table(spark, root).collect()) == first


@pytest.mark.parametrize("job", [ingest.camera_event_ingest, ingest.ingested_camera_range_scan], ids=lambda job: job.__name__)
def test_ingest_keeps_no_batch_in_memory(spark, tables, scratch, monkeypatch, job):
    plans, write_commit = [], store.write_commit

    def noted(session, mutations, *where):
        plans.append(mutations._jdf.queryExecution().executedPlan().toString())
        write_commit(session, mutations, *where)

    monkeypatch.setattr(store, "write_commit", noted)
    job(spark, tables("sf0.001"), run_dir=scratch + "/i")
    assert plans and not any("InMemoryTableScan" in plan for plan in plans)


def test_running_counts_across_restart(spark, tables, scratch, capsys):
    rows, folders = _split_records(spark, tables, scratch)
    inbox = scratch + "/inbox"
    _land(folders[:3], inbox)
    _run(counts.start_key_counts, replay_files(spark, inbox, max_files_per_trigger=1), scratch + "/k", scratch + "/kck", interval=None)
    _run(counts.start_camera_counts, replay_files(spark, inbox, max_files_per_trigger=1), scratch + "/c", scratch + "/cck", interval=None)
    _land(folders[3:], inbox)
    _run(counts.start_key_counts, replay_files(spark, inbox, max_files_per_trigger=1), scratch + "/k", scratch + "/kck", interval=None)
    _run(counts.start_camera_counts, replay_files(spark, inbox, max_files_per_trigger=1), scratch + "/c", scratch + "/cck", interval=None)

    from cellar.streaming.runner import latest_snapshot

    keys = {r.key: r["count"] for r in latest_snapshot(spark, scratch + "/k", "key string, count long").collect()}
    assert keys == dict(Counter(r["key"] for r in rows))
    assert sum(keys.values()) == len(rows)
    cams = {r.camera: r["count"] for r in counts.current_camera_counts(spark, scratch + "/c").collect()}
    assert cams == dict(Counter(e["camera"] for e in brute.good_events(rows)))
    assert "Batch: " in capsys.readouterr().out


def test_line_echo_and_preview(spark, tables, scratch, capsys):
    d = tables("odd")
    got = echo.socket_line_echo(spark, d, run_dir=scratch + "/echo")
    want = Counter(r.value for r in spark.read.parquet(d + "/text_lines.parquet").collect())
    assert Counter(r.value for r in got.collect()) == want
    shown = echo.preview_sink(spark, d, run_dir=scratch + "/preview")
    per_batch = Counter(r.batch_id for r in shown.collect())
    assert per_batch and all(n <= 10 for n in per_batch.values())
    assert "Batch: 0" in capsys.readouterr().out


def test_entry_shaped_ingest_matches_brute(spark, tables, scratch):
    d = tables("sf0.001")
    rows = [r.asDict() for r in cr.records(spark, d).collect()]
    got = {r.row_key: r.value for r in ingest.camera_event_ingest(spark, d, run_dir=scratch + "/i").collect()}
    assert got == brute.ingest(rows)
    assert all(isinstance(v, dt.datetime) for v in [rows[0]["timestamp"]])


def test_console_preview_runs(spark, tables, scratch):
    stream = replay_files(spark, tables("sf0.001"), file_glob="text_lines.parquet",
                          schema=echo.TEXT_LINE_SCHEMA).select("value")
    query = echo.start_console_preview(stream, scratch + "/ck", interval=None)
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] > 0


def test_ingested_camera_range_scan(spark, tables, scratch):
    d = tables("sf0.01")
    rows = [r.asDict() for r in cr.records(spark, d).collect()]

    def in_range(key):
        tail = key.rsplit("_", 1)[1]
        return key.startswith("CX00417_") and tail.isdigit() and 1709856000000 <= int(tail) < 1709942400000

    want = {k: v for k, v in brute.ingest(rows).items() if in_range(k)}
    got = {r.row_key: r.value for r in ingest.ingested_camera_range_scan(spark, d, run_dir=scratch + "/r").collect()}
    assert got == want and want


def test_camera_counts_without_position_state_on_unique_positions(spark, tables, scratch):
    rows, folders = _split_records(spark, tables, scratch, parts=2)
    unique = brute.once_per_position(rows)
    inbox = scratch + "/unique"
    spark.createDataFrame(unique, RECORD_SCHEMA).coalesce(2).write.parquet(inbox)
    _run(counts.start_camera_counts, replay_files(spark, inbox), scratch + "/c", scratch + "/ck",
         interval=None, dedupe_positions=False)
    cams = {r.camera: r["count"] for r in counts.current_camera_counts(spark, scratch + "/c").collect()}
    assert cams == dict(Counter(e["camera"] for e in brute.good_events(rows)))
