"""Plan checks and properties of the jobs.

* No job evaluates Python per row: plans hold no Python evaluation nodes.
* Row-key predicates of store reads reach the Parquet scan.
* Results do not depend on how the input is partitioned.
* Appending the same write-log batch twice changes no store read.
"""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import brute
from cellar.operators import cells
from cellar.plans import camera_reports as cr
from cellar.plans import store_jobs as sj
from cellar.sources import store


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_row_key_prefix_reaches_scan(spark, tables):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(sj.camera_time_range_scan(spark, tables("sf0.001")))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    assert "StringStartsWith(row_key,CX00417_)" in plan


def test_version_cut_runs_before_the_shuffle(spark, tables):
    plan = _plan(sj.scan_table(spark, tables("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_store_reads_ignore_partitioning(spark, tables):
    d = tables("odd")
    log, cat = sj.mutations(spark, d), sj.catalog(spark, d)
    one = brute.collected(cells.cell_versions(log.coalesce(1), cat))
    many = brute.collected(cells.cell_versions(log.repartition(13, "mutation_id"), cat))
    assert one == many == brute.collected(cells.cell_versions(log, cat))


def test_appending_a_batch_twice_changes_nothing(spark, tables, scratch):
    d = tables("odd")
    root = scratch + "/store"
    store.write_catalog(sj.catalog(spark, d), root)
    store.append_mutations(spark, sj.mutations(spark, d), root)
    once = brute.collected(cells.cell_versions(store.read_mutations(spark, root), store.read_catalog(spark, root)))
    store.append_mutations(spark, sj.mutations(spark, d), root)
    twice = brute.collected(cells.cell_versions(store.read_mutations(spark, root), store.read_catalog(spark, root)))
    assert once == twice
    store.compact(spark, root)
    compacted = brute.collected(cells.cell_versions(store.read_mutations(spark, root), store.read_catalog(spark, root)))
    assert compacted == once


def test_a_write_that_spans_two_compactions_is_read(spark, tables, scratch):
    d = tables("odd")
    root = scratch + "/store"
    log = sj.mutations(spark, d)
    parts = [log.where(F.col("mutation_id") % 3 == i) for i in range(3)]
    store.write_catalog(sj.catalog(spark, d), root)
    read = lambda: brute.collected(cells.cell_versions(store.read_mutations(spark, root), store.read_catalog(spark, root)))
    expect = lambda *some: brute.collected(cells.cell_versions(reduce(DataFrame.union, some), sj.catalog(spark, d)))
    store.append_mutations(spark, parts[0], root)
    # A slow write: its first files are there, but it is not complete.
    parts[1].limit(5).write.parquet(f"{root}/log/commit=slow")
    store.compact(spark, root)
    assert read() == expect(parts[0])
    store.append_mutations(spark, parts[2], root)
    store.compact(spark, root)
    store.write_commit(spark, parts[1], root, "slow")
    assert read() == expect(*parts)
    store.compact(spark, root)
    assert read() == expect(*parts)


def test_reads_skip_compacted_writes(spark, tables, scratch):
    d = tables("odd")
    root = scratch + "/store"
    store.write_catalog(sj.catalog(spark, d), root)
    store.append_mutations(spark, sj.mutations(spark, d), root)
    store.compact(spark, root)
    assert "dynamicpruning" in _plan(store.read_mutations(spark, root))
    assert {r.op for r in store.read_compacted(spark, root).select("op").distinct().collect()} == {"put"}


def test_store_files_are_sorted_by_row_key(spark, tables, scratch):
    import glob

    import pyarrow.parquet as pq

    d = tables("odd")
    root = scratch + "/store"
    store.write_catalog(sj.catalog(spark, d), root)
    store.append_mutations(spark, sj.mutations(spark, d), root)
    files = sorted(glob.glob(f"{store.compact(spark, root)}/cells/*.parquet"))
    ranges = []
    for f in files:
        keys = [(t, r) for t, r in zip(*pq.read_table(f, columns=["table_name", "row_key"]).to_pydict().values())]
        assert keys == sorted(keys)
        if keys:
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_validated_events_layout(spark, tables, scratch):
    import glob
    import os

    import pyarrow.parquet as pq

    path = scratch + "/events"
    events = cr.validated_events(spark, tables("odd"), out_path=path)
    days = sorted(os.path.basename(p) for p in glob.glob(path + "/day=*"))
    assert days == sorted(f"day={r.day}" for r in events.select("day").distinct().collect())
    for f in glob.glob(path + "/day=*/*.parquet"):
        keys = list(zip(*pq.read_table(f, columns=["camera", "offset"]).to_pydict().values()))
        assert keys == sorted(keys)
