"""The command-line runner: a batch job and a bounded ingest run."""

from __future__ import annotations

import brute
from cellar.__main__ import main
from cellar.plans import camera_reports as cr
from cellar.streaming import ingest


def test_batch_job_writes_its_result(spark, tables, scratch):
    d = tables("sf0.001")
    main(["batch", "camera_reports.camera_day_counts", "--tables", d, "--out", scratch + "/out"])
    written = spark.read.parquet(scratch + "/out")
    assert brute.collected(written) == brute.collected(cr.camera_day_counts(spark, d))


def test_ingest_once_from_replayed_files_and_restart(spark, tables, scratch):
    d = tables("sf0.001")
    args = ["ingest", "--replay", d, "--replay-glob", "camera_records.parquet",
            "--store", scratch + "/store", "--checkpoint", scratch + "/ck", "--once"]
    main(args)
    main(args)
    rows = [r.asDict() for r in cr.records(spark, d).collect()]
    got = {r.row_key: r.value for r in ingest.read_camera_table(spark, scratch + "/store").collect()}
    assert got == brute.ingest(rows)
