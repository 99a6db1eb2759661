"""Cell-store and catalog jobs against a plain-Python store."""

from __future__ import annotations

from collections import defaultdict

import pytest

import brute
from cellar.plans import store_jobs as sj
from cellar.sources import store
from cellar.sources.tables import read_table

FOLDERS = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark, tables):
    d = tables(request.param)
    ddl = [r.asDict() for r in read_table(spark, d, "table_ddl").collect()]
    results, catalog = brute.run_ddl(ddl)
    muts = [r.asDict() for r in read_table(spark, d, "cell_mutations").collect()]
    reqs = [r.asDict() for r in read_table(spark, d, "lookup_requests").collect()]
    return d, results, catalog, muts, reqs


def test_lifecycle(spark, case, scratch):
    d, results, catalog, _, _ = case
    got = {r.ddl_id: r.result for r in sj.table_lifecycle(spark, d, store_root=scratch + "/s").collect()}
    assert got == results
    kept = {r.table_name: (list(r.families), r.max_versions) for r in store.read_catalog(spark, scratch + "/s").collect()}
    assert kept == catalog


def _flat(vis):
    return sorted(((t, r, f, q, v, val) for (t, r, f, q), vs in vis.items() for v, val in vs), key=repr)


def test_scan_table_and_compaction(spark, case, scratch):
    d, _, catalog, muts, _ = case
    want = _flat(brute.visible(muts, catalog))
    assert brute.collected(sj.scan_table(spark, d)) == want
    assert brute.collected(sj.compact_cell_store(spark, d, store_root=scratch + "/s")) == want


def test_cell_counts(spark, case):
    d, _, catalog, muts, _ = case
    vis = brute.visible(muts, catalog)
    want = {t: (len({k[1] for k in vis if k[0] == t}), sum(1 for k in vis if k[0] == t),
                sum(len(v) for k, v in vis.items() if k[0] == t)) for t in catalog}
    got = {r.table_name: (r.rows, r.cells, r.versions) for r in sj.table_cell_counts(spark, d).collect()}
    assert got == want


def _nulls_first(t):
    return tuple((x is not None, x if x is not None else "") for x in t)


def _requested(reqs, table):
    return {r["row_key"] for r in reqs if r["table_name"] == table and r["row_key"] is not None}


def test_point_reads(spark, case):
    d, _, catalog, muts, reqs = case
    newest = brute.visible(muts, catalog, limit=1)
    keys = _requested(reqs, "user_profile")
    want = {}
    for k in keys:
        cells = sorted(((f, q, vs[0][1]) for (t, r, f, q), vs in newest.items() if t == "user_profile" and r == k),
                       key=lambda c: _nulls_first(c[:2]))
        want[k] = cells[0][2] if cells else ""
    assert {r.row_key: r.value for r in sj.get_first_value(spark, d).collect()} == want

    three = brute.visible(muts, catalog, limit=3)
    want_v = sorted(((r, f, q, v, val) for (t, r, f, q), vs in three.items() if t == "user_profile" and r in keys
                     for v, val in vs), key=repr)
    assert brute.collected(sj.get_versions(spark, d)) == want_v

    got = {r.request_id: [tuple(c) for c in r.cells] for r in sj.multi_get(spark, d).collect()}
    for q in reqs:
        cells = sorted(((f, qq, vs[0][0], vs[0][1]) for (t, r, f, qq), vs in newest.items()
                        if t == q["table_name"] and r == q["row_key"]), key=lambda c: _nulls_first(c[:2]))
        assert got[q["request_id"]] == cells


def test_scans(spark, case):
    d, _, catalog, muts, _ = case
    newest = brute.visible(muts, catalog, limit=1)
    dev = {k: vs[0] for k, vs in newest.items() if k[0] == "device_state"}
    match = sorted({k[1] for k, (v, val) in dev.items() if k[2] == "state" and k[3] == "status" and val == "fault"},
                   key=lambda s: s.encode())[:99_999]
    want = sorted(((k[1], k[2], k[3], v, val) for k, (v, val) in dev.items() if k[1] in match), key=repr)
    assert brute.collected(sj.scan_filter(spark, d)) == want

    users = {k: vs[0] for k, vs in newest.items() if k[0] == "user_profile"}
    first = set(sorted({k[1] for k in users}, key=lambda s: s.encode())[:99_999])
    want = sorted(((k[1], k[2], k[3], v, val) for k, (v, val) in users.items() if k[1] in first), key=repr)
    assert brute.collected(sj.scan_limit(spark, d)) == want

    def in_range(key):
        if not key.startswith("CX00417_"):
            return False
        tail = key.rsplit("_", 1)[1]
        return tail.isdigit() and 1709856000000 <= int(tail) < 1709942400000

    want = sorted(((k[1], vs[0][1]) for k, vs in newest.items() if k[0] == "camera_events"
                   and (k[2], k[3]) == ("info", "origin") and in_range(k[1])), key=repr)
    assert brute.collected(sj.camera_time_range_scan(spark, d)) == want


def test_delete_rows(spark, case, scratch):
    d, _, catalog, muts, reqs = case
    extra = [dict(mutation_id=10**15, table_name="device_state", row_key=k, family=None, qualifier=None,
                  version=sj.DELETE_AT, op="delete", value=None) for k in _requested(reqs, "device_state")]
    newest = brute.visible(muts + extra, catalog, limit=1)
    want = sorted(((k[1], k[2], k[3], vs[0][0], vs[0][1]) for k, vs in newest.items() if k[0] == "device_state"), key=repr)
    assert brute.collected(sj.delete_rows(spark, d, store_root=scratch + "/s")) == want


def test_writes(spark, case, scratch):
    d, _, catalog, muts, _ = case

    def ok(m):
        if m["table_name"] not in catalog:
            return False
        return m["op"] == "delete" or (m["op"] == "put" and m["family"] in catalog[m["table_name"]][0])

    accepted = sorted((tuple(m.values()) for m in muts if ok(m)), key=repr)
    got = sj.put_batch(spark, d, store_root=scratch + "/b")
    assert sorted((tuple(r) for r in got.collect()), key=repr) == accepted
    assert spark.read.parquet(scratch + "/b/quarantine").count() == len(muts) - len(accepted)

    best = {}
    for m in muts:
        if m["op"] == "put" and ok(m):
            k = (m["table_name"], m["row_key"], m["family"], m["qualifier"])
            rank = (m["version"], m["mutation_id"])
            if k not in best or rank > best[k][0]:
                best[k] = (rank, m["value"])
    want = sorted((k + (rank[0], v) for k, (rank, v) in best.items()), key=repr)
    assert brute.collected(sj.put_cells(spark, d, store_root=scratch + "/c")) == want


def test_export_by_family(spark, case, scratch):
    d, _, catalog, muts, _ = case
    newest = brute.visible(muts, catalog, limit=1)
    want = defaultdict(list)
    for (t, r, f, q), vs in newest.items():
        want[f].append("\t".join([t, r, q or "", vs[0][1] or ""]))
    assert all(line.count("\t") >= 3 for lines in want.values() for line in lines)
    got = sj.export_table_by_family(spark, d, base=scratch + "/x")
    assert sorted(tuple(r) for r in got.collect()) == sorted((f, line) for f, ls in want.items() for line in ls)
    for fam, lines in want.items():
        text = spark.read.option("lineSep", "\n").text(f"{scratch}/x/tag={fam}")
        assert sorted(r.value for r in text.collect()) == sorted("\n".join(lines).split("\n"))


def test_put_rows(spark, tables, scratch):
    d = tables("odd")
    cust = [r.asDict() for r in read_table(spark, d, "customer").collect()]
    want = sorted(((str(c["c_custkey"]), "info", col, 1, c[col]) for c in cust for col in ("c_name", "c_mktsegment")
                   if c[col] is not None), key=repr)
    assert brute.collected(sj.put_rows(spark, d, store_root=scratch + "/p")) == want


def test_store_audit(spark, case):
    d, _, catalog, muts, _ = case
    deleted = {}
    for m in muts:
        if m["op"] == "delete" and m["table_name"] in catalog:
            k = (m["table_name"], m["row_key"])
            deleted[k] = max(deleted.get(k, m["version"]), m["version"])
    accepted_puts = [m for m in muts if m["op"] == "put" and m["table_name"] in catalog
                     and m["family"] in catalog[m["table_name"]][0]]
    best, versions = {}, defaultdict(set)
    for m in accepted_puts:
        k = (m["table_name"], m["row_key"], m["family"], m["qualifier"], m["version"])
        rank = (m["mutation_id"], m["value"] is not None, m["value"] or "")
        best[k] = max(best.get(k, rank), rank)
        versions[k[:4]].add(m["version"])
    want = {}
    for m in muts:
        t = m["table_name"]
        if t not in catalog:
            want[m["mutation_id"]] = "unknown_table"
        elif m["op"] not in ("put", "delete"):
            want[m["mutation_id"]] = "unknown_op"
        elif m["op"] == "delete":
            want[m["mutation_id"]] = "applied"
        elif m["family"] not in catalog[t][0]:
            want[m["mutation_id"]] = "undeclared_family"
        else:
            k = (t, m["row_key"], m["family"], m["qualifier"], m["version"])
            top = sorted(versions[k[:4]], reverse=True)[:catalog[t][1]]
            if (t, m["row_key"]) in deleted and m["version"] <= deleted[(t, m["row_key"])]:
                want[m["mutation_id"]] = "deleted"
            elif (m["mutation_id"], m["value"] is not None, m["value"] or "") != best[k]:
                want[m["mutation_id"]] = "overwritten"
            elif m["version"] < min(top):
                want[m["mutation_id"]] = "surplus"
            else:
                want[m["mutation_id"]] = "visible"
    got = {r.mutation_id: r.status for r in sj.store_audit(spark, d).collect()}
    assert got == want
    visible = sorted(((m["table_name"], m["row_key"], m["family"], m["qualifier"], m["version"], m["value"])
                      for m in muts if want[m["mutation_id"]] == "visible"), key=repr)
    assert visible == _flat(brute.visible(muts, catalog))


def test_table_operations_on_a_store(spark, scratch):
    from cellar.operators import cells as cell_ops
    from cellar.sources.tables import MUTATION_SCHEMA

    root = scratch + "/ops"
    assert store.create_table(spark, root, "test-table", ["info"]) == "created"
    assert store.create_table(spark, root, "test-table", ["info", "raw"], 5) == "exists"
    assert store.create_table(spark, root, "dup", ["a", "a"]) == "error"
    assert store.table_exists(spark, root, "test-table") and not store.table_exists(spark, root, "dup")
    assert store.create_table(spark, root, "b_table", ["f"], 2) == "created"
    assert store.list_tables(spark, root) == ["b_table", "test-table"]
    assert store.drop_table(spark, root, "b_table") == "dropped"
    assert store.drop_table(spark, root, "b_table") == "error"
    assert store.list_tables(spark, root) == ["test-table"]
    # The one literal cell of a made-up row.
    cell = spark.createDataFrame([(1, "test-table", "test", "info", "origin", 1, "put", "test")], MUTATION_SCHEMA)
    store.append_mutations(spark, cell, root)
    got = cell_ops.newest_cells(store.read_mutations(spark, root), store.read_catalog(spark, root)).collect()
    assert [(r.row_key, r.family, r.qualifier, r.value) for r in got] == [("test", "info", "origin", "test")]
