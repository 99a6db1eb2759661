"""What the store held at other times, and several writers of one store, against plain-Python statements."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from cellar.operators.cells import cell_versions
from cellar.operators.timeline import with_latest
from cellar.plans import store_jobs as sj
from cellar.sources import store
from cellar.sources.tables import MUTATION_SCHEMA, read_table
from cellar.streaming import ingest

ALL_VERSIONS = 10**9


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, spark, tables):
    d = tables(request.param)
    _, catalog = brute.run_ddl([r.asDict() for r in read_table(spark, d, "table_ddl").collect()])
    muts = [r.asDict() for r in read_table(spark, d, "cell_mutations").collect()]
    return d, catalog, muts


def newest(muts, catalog, until=None):
    known = [m for m in muts if until is None or m["version"] <= until]
    unlimited = {t: (families, ALL_VERSIONS) for t, (families, _) in catalog.items()}
    return {cell: versions[0] for cell, versions in brute.visible(known, unlimited).items()}


def millis(ts):
    return None if ts is None else brute.ts_millis(ts.astimezone(dt.timezone.utc))


def test_reads_as_of(spark, case):
    d, catalog, muts = case
    by_row, want = defaultdict(list), []
    for m in muts:
        by_row[m["table_name"], m["row_key"]].append(m)
    for r in read_table(spark, d, "lookup_requests").collect():
        if r.row_key is not None:
            for (_, _, f, q), (v, value) in newest(by_row[r.table_name, r.row_key], catalog, millis(r.requested_at)).items():
                want.append((r.request_id, f, q, v, value))
    assert brute.collected(sj.store_reads_as_of(spark, d)) == sorted(want, key=repr)


def test_changes_between(spark, case):
    d, catalog, muts = case
    old, new = newest(muts, catalog, sj.CHANGES_FROM_MS), newest(muts, catalog, sj.CHANGES_TO_MS)
    want = []
    for cell in old.keys() | new.keys():
        a, b = (state.get(cell, (None, None))[1] for state in (old, new))
        if cell not in old or cell not in new or a != b:
            want.append((*cell, "added" if cell not in old else "removed" if cell not in new else "changed", a, b))
    assert brute.collected(sj.store_changes_between(spark, d)) == sorted(want, key=repr)


def test_fault_periods(spark, case):
    d, catalog, muts = case
    states, want = defaultdict(dict), []
    declared = catalog.get("device_state", ([], 0))[0]
    for m in sorted(muts, key=lambda m: m["mutation_id"]):
        if m["table_name"] == "device_state" and m["op"] == "put" and "state" in declared and (m["family"], m["qualifier"]) == ("state", "status"):
            states[m["row_key"]][m["version"]] = m["value"] == "fault"
    for m in muts:
        if m["table_name"] == "device_state" and m["op"] == "delete" and "device_state" in catalog:
            states[m["row_key"]][m["version"]] = False
    for device, history in states.items():
        period = None
        for version, fault in sorted(history.items()):
            if fault:
                period = period or [device, version, None, 0]
                period[3] += 1
            elif period:
                want.append((device, period[1], version, period[3]))
                period = None
        if period:
            want.append(tuple(period))
    got = [(r.device, millis(r.started), millis(r.ended), r.reports) for r in sj.device_fault_periods(spark, d).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_reconciliation(spark, case):
    d, catalog, muts = case
    expected = brute.ingest([r.asDict() for r in read_table(spark, d, "camera_records").collect()])
    cells = newest(muts, catalog).items()
    stored = {row: value for (t, row, f, q), (_, value) in cells if (t, f, q) == ("camera_events", "info", "origin")}
    want = [(k, "missing", v, None) for k, v in expected.items() if k not in stored]
    want += [(k, "unexpected", None, v) for k, v in stored.items() if k not in expected]
    want += [(k, "different", expected[k], v) for k, v in stored.items() if k in expected and v != expected[k]]
    assert brute.collected(sj.ingest_reconciliation(spark, d)) == sorted(want, key=repr)


def test_live_store_profiles(spark, case, scratch):
    d, catalog, muts = case
    cells = {k[1:]: v for k, (_, v) in newest(muts, catalog).items() if k[0] == "user_profile"}
    want = [(row, *(cells.get((row, *cell)) for cell in sj.PROFILE_COLUMNS.values())) for row in {k[0] for k in cells}]
    assert brute.collected(sj.live_store_profiles(spark, d, store_root=scratch)) == sorted(want, key=repr)
    row = min(k[0] for k in cells)
    got = {(r.family, r.qualifier): r.value for r in store.read_row(spark, scratch, "user_profile", row).collect()}
    assert got == {k[1:]: v for k, v in cells.items() if k[0] == row}


def test_recovered_events(spark, case, scratch):
    d, _, _ = case
    got = ingest.recover_rejected_events(spark, d, run_dir=scratch)
    found = {(r.topic, r.partition, r.offset): (millis(r.event_time), r.row_key) for r in got.collect()}
    log = [r.asDict() for r in read_table(spark, d, "camera_records").collect()]
    bad = {p[:3] for p in brute.quarantine(log) if p[3] == "bad_time"}
    still = {(r.topic, r.partition, r.offset) for r in spark.read.parquet(f"{scratch}/reviewed").where("not recovered").collect()}
    assert found and found.keys() | still == bad and not found.keys() & still
    assert all(key.endswith(f"_{ms}") for ms, key in found.values())
    stored = ingest.read_camera_table(spark, f"{scratch}/store")
    assert {r.row_key for r in stored.collect()} == {key for _, key in found.values()}


def test_two_streams_fill_one_store(spark, tables, scratch):
    """The second stream has its own checkpoint, and starts after a compaction."""
    log = read_table(spark, tables("sf0.001"), "camera_records")
    root = f"{scratch}/store"
    store.write_catalog(ingest.camera_table_definition(spark), root)
    for part in range(2):
        log.where(f"offset % 2 = {part}").write.parquet(f"{scratch}/log{part}")
        stream = spark.readStream.schema(log.schema).parquet(f"{scratch}/log{part}")
        ingest.start_camera_ingest(stream, root, f"{scratch}/checkpoint{part}", interval=None).awaitTermination()
        if not part:
            store.compact(spark, root)
    got = {r.row_key: r.value for r in ingest.read_camera_table(spark, root).collect()}
    assert got == brute.ingest([r.asDict() for r in log.collect()])
    quarantined = spark.read.parquet(f"{root}/quarantine/camera_events").select("topic", "partition", "offset", "reason").distinct()
    assert brute.collected(quarantined) == sorted(brute.quarantine([r.asDict() for r in log.collect()]), key=repr)


@pytest.mark.parametrize("earlier_only", [False, True])
def test_latest_value_along_a_timeline(spark, earlier_only):
    made = [(k, t, t % 3 == 0) for k in ("a", None) for t in [0, 1, 3, 3, 9, 10, 11, 40, 41, -7]]
    frame = spark.createDataFrame(made, "k string, t long, known boolean")
    got = with_latest(frame, ["k"], "t", {"latest": F.when(F.col("known"), F.col("t"))}, earlier_only, slot_ms=10)
    want = [(k, t, known, max((u for j, u, c in made if j == k and c and (u < t or u == t and not earlier_only)), default=None)) for k, t, known in made]
    assert brute.collected(got) == sorted(want, key=repr)


def test_profile_history(spark, case):
    d, catalog, muts = case
    by_row, want = defaultdict(list), []
    for m in muts:
        if m["table_name"] == "user_profile":
            by_row[m["row_key"]].append(m)
    for row, own in by_row.items():
        last = None
        for at in [*sorted({m["version"] for m in own}), None]:
            state = newest(own, catalog, at)
            values = tuple(state.get(("user_profile", row, "info", q), (0, None))[1] for q in ("name", "seg", "city"))
            if last and (at is None or values != last[1]):
                if any(v is not None for v in last[1]):
                    want.append((row, last[0], at, *last[1]))
                last = None
            last = last or (at, values)
    got = [(r.row_key, millis(r.valid_from), millis(r.valid_to), r.name, r.seg, r.city) for r in sj.user_profile_history(spark, d).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_miss_reasons(spark, case):
    d, catalog, muts = case
    stored = {cell[:2] for cell in newest(muts, catalog)}
    fold = lambda key: "".join(c.lower() if "A" <= c <= "Z" else c for c in key.strip(" "))
    alike, written = defaultdict(list), defaultdict(set)
    for table, key in stored:
        alike[table, fold(key)].append(key)
    for m in muts:
        if m["op"] == "put":
            written[m["table_name"], m["row_key"]].add(m["family"] in catalog.get(m["table_name"], ([], 0))[0])
    want = []
    for r in read_table(spark, d, "lookup_requests").collect():
        row = (r.table_name, r.row_key)
        if row in stored:
            continue
        meant = [] if r.row_key is None else alike[r.table_name, fold(r.row_key)]
        reasons = {"null_key": r.row_key is None, "no_table": r.table_name not in catalog, "deleted": True in written[row],
                   "undeclared_family": bool(written[row]), "misspelt": bool(meant), "unknown": True}
        reason = next(name for name, holds in reasons.items() if holds)
        want.append((r.request_id, reason, min(meant, key=str.encode) if reason == "misspelt" else None))
    assert brute.collected(sj.lookup_miss_reasons(spark, d)) == sorted(want, key=repr)


def test_each_table_keeps_its_own_number_of_versions(spark):
    """One table with thousands of versions a cell, one with a single one, and a row of many cells."""
    put = lambda i, table, row, q, v: (i, table, row, "f", q, v, "put", str(i))
    made = [put(i, "deep", "r", "q", i) for i in range(6000)] + [put(i, "flat", "r", "q", i) for i in range(3000)]
    made += [put(i, "flat", "wide", f"q{i}", i) for i in range(3000)] + [(0, "flat", "wide", None, None, 999, "delete", None)]
    log = spark.createDataFrame(made, MUTATION_SCHEMA)
    tables = spark.createDataFrame([("deep", ["f"], 5000), ("flat", ["f"], 1)], "table_name string, families array<string>, max_versions int")
    got = {(r.table_name, r.row_key, r.qualifier, r.version) for r in cell_versions(log, tables).collect()}
    want = {("deep", "r", "q", i) for i in range(1000, 6000)} | {("flat", "r", "q", 2999)} | {("flat", "wide", f"q{i}", i) for i in range(1000, 3000)}
    assert got == want
