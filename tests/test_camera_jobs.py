"""Camera-log jobs against a plain-Python statement of their rules.

Runs on the ``odd`` tables (nulls, redelivered copies, dirty JSON and times)
and on sf0.01.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

import brute
from cellar.plans import camera_reports as cr

FOLDERS = ["odd", "sf0.01"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark, tables):
    d = tables(request.param)
    recs = [r.asDict() for r in cr.records(spark, d).collect()]
    return d, recs


def test_quarantine(spark, case):
    d, recs = case
    got = brute.collected(cr.camera_event_quarantine(spark, d), "topic", "partition", "offset", "reason")
    assert got == sorted(brute.quarantine(recs), key=repr)


def test_day_counts(spark, case):
    d, recs = case
    got = {(r.camera, r.day): r.events for r in cr.camera_day_counts(spark, d).collect()}
    assert got == brute.camera_day_counts(recs)


def test_collisions(spark, case):
    d, recs = case
    groups = defaultdict(list)
    for e in brute.good_events(recs):
        groups[f"{e['camera']}_{e['event_ms']}"].append(e)
    want = {}
    for key, evs in groups.items():
        if len(evs) >= 2:
            kept = max(evs, key=lambda e: (e["broker_ms"], e["offset"], e["value"]))
            want[key] = (len(evs), kept["offset"])
    got = {r.row_key: (r.records, r.kept_offset) for r in cr.ingest_collision_report(spark, d).collect()}
    assert got == want


def test_lag_and_span(spark, case):
    d, recs = case
    per_cam = defaultdict(list)
    for e in brute.good_events(recs):
        per_cam[e["camera"]].append(e)
    lag = {r.camera: r for r in cr.camera_ingest_lag(spark, d).collect()}
    span = {r.camera: r for r in cr.camera_activity_span(spark, d).collect()}
    assert set(lag) == set(per_cam) == set(span)
    for cam, evs in per_cam.items():
        lags = [e["broker_ms"] - e["event_ms"] for e in evs]
        row = lag[cam]
        assert (row.events, row.min_lag_ms, row.max_lag_ms, row.late_events) == (
            len(lags), min(lags), max(lags), sum(1 for x in lags if x > 60000))
        assert row.avg_lag_ms == pytest.approx(sum(lags) / len(lags))
        first, last = min(e["event_ms"] for e in evs), max(e["event_ms"] for e in evs)
        assert span[cam].span_ms == last - first
        assert span[cam].span_text == brute.duration_text(last - first)


def test_late_events(spark, case):
    d, recs = case
    want = sorted((
        (e["offset"], e["camera"], e["broker_ms"] - e["event_ms"], brute.duration_text(e["broker_ms"] - e["event_ms"]))
        for e in brute.good_events(recs) if e["broker_ms"] - e["event_ms"] > 3_600_000), key=repr)
    got = brute.collected(cr.late_event_report(spark, d), "offset", "camera", "lag_ms", "lag_text")
    assert got == want


def test_top_cameras(spark, case):
    d, recs = case
    c = Counter(e["camera"] for e in brute.good_events(recs))
    ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
    want = [(i + 1, cam, n) for i, (cam, n) in enumerate(ranked)]
    got = sorted((r.rank, r.camera, r.events) for r in cr.top_cameras(spark, d).collect())
    assert got == want


def test_plates_within_error(spark, case):
    d, recs = case
    exact = defaultdict(set)
    for e in brute.good_events(recs):
        import datetime as dt
        day = dt.datetime.fromtimestamp(e["event_ms"] / 1000, dt.timezone.utc).strftime("%Y-%m-%d")
        exact[(e["camera"], day)]
        if e["plate"] is not None:
            exact[(e["camera"], day)].add(e["plate"])
    got = {(r.camera, r.day): r.plates for r in cr.distinct_plates_per_camera_day(spark, d).collect()}
    assert set(got) == set(exact)
    for k, plates in exact.items():
        assert abs(got[k] - len(plates)) <= max(0.15 * len(plates), 0)


def test_percentiles_within_rank_error(spark, case):
    import math
    d, recs = case
    by_key = defaultdict(list)
    for e in brute.good_events(recs):
        by_key[e["key"]].append(e["broker_ms"] - e["event_ms"])
    got = {r.key: r for r in cr.lag_percentiles_by_key(spark, d).collect()}
    assert set(got) == set(by_key)
    for k, lags in by_key.items():
        lags.sort()
        n = len(lags)
        assert got[k].events == n
        for p, v in ((0.5, got[k].p50_ms), (0.95, got[k].p95_ms), (0.99, got[k].p99_ms)):
            exact_rank = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(lags) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9


def test_payload_reports(spark, case):
    d, recs = case
    distinct = [r for r in brute.once_per_position(recs) if r["value"] is not None]
    sizes = defaultdict(lambda: [0, 0])
    for r in distinct:
        sizes[r["key"]][0] += 1
        sizes[r["key"]][1] += len(r["value"].encode("utf-8"))
    got = {r.key: (r.records, r.total_bytes, r.size_text) for r in cr.payload_size_report(spark, d).collect()}
    assert got == {k: (n, b, brute.size_text(b)) for k, (n, b) in sizes.items()}
    prints = Counter(brute.md5_upper(r["value"]) for r in distinct)
    got = {r.fingerprint: r.copies for r in cr.payload_fingerprint_duplicates(spark, d).collect()}
    assert got == {f: n for f, n in prints.items() if n >= 2}


def test_offset_gaps(spark, case):
    d, recs = case
    per = defaultdict(list)
    for r in recs:
        per[(r["topic"], r["partition"])].append(r["offset"])
    want = {}
    for k, offs in per.items():
        dist = len(set(offs))
        want[k] = (len(offs), min(offs), max(offs), dist, max(offs) - min(offs) + 1 - dist, len(offs) - dist)
    got = {(r.topic, r.partition): (r.rows, r.min_offset, r.max_offset, r.distinct_offsets, r.missing, r.redelivered)
           for r in cr.partition_offset_gaps(spark, d).collect()}
    assert got == want


def pos(r):
    return (r["topic"], r["partition"], r["offset"])


def test_per_record_columns(spark, case):
    d, recs = case
    distinct = brute.once_per_position(recs)
    parsed = {(r.topic, r.partition, r.offset): r.event_time for r in cr.parse_timestamp(spark, d).collect()}
    assert len(parsed) == len(distinct)
    lag = {(r.topic, r.partition, r.offset): (r.lag_ms, r.lag_text) for r in cr.format_duration_report(spark, d).collect()}
    dates = {(r.topic, r.partition, r.offset): r.day for r in cr.format_date(spark, d).collect()}
    times = {(r.topic, r.partition, r.offset): r.at for r in cr.format_datetime(spark, d).collect()}
    for r in distinct:
        reason, _, ms, _ = brute.classify(r)
        got_time = parsed[pos(r)]
        assert (None if got_time is None else brute.ts_millis(got_time)) == ms
        ts = r["timestamp"]
        assert times[pos(r)] == ts.astimezone(__import__("datetime").timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        assert dates[pos(r)] == times[pos(r)][:10]
        want_lag = None if ms is None else brute.ts_millis(ts) // 1000 * 1000 - ms
        assert lag[pos(r)] == (want_lag, brute.duration_text(want_lag))


def test_quarantine_summary(spark, case):
    d, recs = case
    per = defaultdict(list)
    for r in brute.once_per_position(recs):
        reason = brute.classify(r)[0]
        if reason:
            per[(r["key"], reason, r["topic"], r["partition"])].append(r)
    want = {k: (len(v), min(r["offset"] for r in v), max(r["offset"] for r in v))
            for k, v in per.items()}
    got = {(r.key, r.reason, r.topic, r.partition): (r.records, r.min_offset, r.max_offset)
           for r in cr.quarantine_summary(spark, d).collect()}
    assert got == want


def test_reports_on_validated_events_match_raw(spark, case, scratch):
    d, recs = case
    events = cr.validated_events(spark, d, out_path=scratch + "/events")
    good = brute.good_events(recs)
    assert events.count() == len(good)
    assert {(r.topic, r.partition, r.offset) for r in events.collect()} == {
        (e["topic"], e["partition"], e["offset"]) for e in good}
    pairs = [
        (cr.events_per_camera_day, cr.camera_day_counts),
        (cr.lag_per_camera, cr.camera_ingest_lag),
        (cr.late_events, cr.late_event_report),
        (cr.activity_spans, cr.camera_activity_span),
        (cr.busiest_cameras, cr.top_cameras),
        (cr.plates_per_camera_day, cr.distinct_plates_per_camera_day),
        (cr.collisions, cr.ingest_collision_report),
    ]
    for core, job in pairs:
        assert brute.collected(core(events)) == brute.collected(job(spark, d)), core.__name__
