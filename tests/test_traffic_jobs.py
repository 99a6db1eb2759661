"""Trips, outages, peak hours and hourly traffic against plain-Python statements."""

from __future__ import annotations

import datetime as dt
import re
import statistics
from collections import Counter, defaultdict

import pytest

import brute
from cellar.operators import traffic
from cellar.plans import camera_reports as cr
from cellar.sources.tables import read_table
from cellar.streaming import archive, counts

UTC = dt.timezone.utc
MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, spark, tables):
    d = tables(request.param)
    return d, [r.asDict() for r in read_table(spark, d, "camera_records").collect()]


def millis(ts):
    return None if ts is None else brute.ts_millis(ts.astimezone(UTC))


def rows(frame):
    return sorted((tuple(millis(x) if isinstance(x, dt.datetime) else x for x in r) for r in frame.collect()), key=repr)


def trips(events):
    seen = defaultdict(list)
    for e in events:
        if e["plate"] is not None:
            seen[e["plate"]].append((e["event_ms"], e["camera"].encode()))
    out = []
    for plate, sightings in seen.items():
        trip = []
        for at, camera in [*sorted(sightings), (None, None)]:
            if trip and (at is None or at - trip[-1][0] > 30 * MINUTE):
                cameras = [c.decode() for _, c in trip]
                out.append((plate, trip[0][0], trip[-1][0], cameras[0], cameras[-1], len(trip), len(set(cameras))))
                trip = []
            trip.append((at, camera))
    return sorted(out, key=repr)


def test_vehicle_trips(spark, case):
    d, recs = case
    assert rows(cr.vehicle_trips(spark, d)) == trips(brute.good_events(recs))


def test_trips_read_the_log_once(spark, tables):
    found = cr.vehicle_trips(spark, tables("sf0.01"))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan parquet") == 1


def test_trips_split_only_beyond_the_gap(spark):
    at = [0, 29, 59, 89, 90, 121, 152, 1000]
    events = [{"plate": "P", "camera": f"C{m % 3}", "event_ms": m * MINUTE} for m in at]
    events += [{"plate": "P", "camera": c, "event_ms": 0} for c in ("B", "é", "Z")]
    frame = spark.createDataFrame([(e["plate"], e["camera"], e["event_ms"]) for e in events], "plate string, camera string, event_ms long")
    assert rows(traffic.vehicle_trips(frame)) == trips(events)


def moves(events):
    seen = defaultdict(list)
    for e in events:
        if e["plate"] is not None:
            seen[e["plate"]].append((e["event_ms"], e["camera"].encode()))
    for sightings in seen.values():
        sightings.sort()
        for (left, a), (arrived, b) in zip(sightings, sightings[1:], strict=False):
            if a != b and arrived - left <= 30 * MINUTE:
                yield a.decode(), b.decode(), arrived, arrived - left


def test_travel_times(spark, case):
    """Plates are cut short, as no vehicle of the tables passes two cameras."""
    d, recs = case
    short = [r | {"value": r["value"] and re.sub('("plate": *"[^"])[^"]*', r"\1", r["value"])} for r in recs]
    took = defaultdict(list)
    for a, b, arrived, ms in moves([e for e in brute.good_events(short) if e["camera"] != "null"]):
        took[a, b, arrived // HOUR * HOUR].append(ms)
    want = [(*key, len(ms), min(ms), float(statistics.median(ms))) for key, ms in took.items()]
    schema = read_table(spark, d, "camera_records").schema
    log = spark.createDataFrame([tuple(r[c] for c in schema.names) for r in short], schema)
    assert len(want) > 1000 and any(row[3] > 1 for row in want)
    assert rows(cr.travel_times(log)) == sorted(want, key=repr)
    assert cr.camera_travel_times(spark, d).columns == ["from_camera", "to_camera", "hour", "vehicles", "fastest_ms", "median_ms"]


def test_moves_across_midnight_and_at_equal_times(spark):
    seen = [("A", -20), ("D", -10), ("B", 20), ("C", 20), ("A", 20), ("C", 50), ("B", 81), ("A", 1440), ("é", 1441), ("Z", 1441)]
    events = [{"plate": p, "camera": c, "event_ms": 9 * DAY + m * MINUTE} for p in ("P", "Q") for c, m in seen]
    events.append({"plate": None, "camera": "D", "event_ms": 9 * DAY})
    frame = spark.createDataFrame([(e["plate"], e["camera"], e["event_ms"]) for e in events], "plate string, camera string, event_ms long")
    got = rows(traffic.camera_moves(frame))
    assert got == sorted(moves(events), key=repr) and len(got) == 12
    times = {r[:2]: r[3:] for r in rows(traffic.travel_times(traffic.camera_moves(frame)))}
    assert times["D", "A"] == (2, 30 * MINUTE, 30.0 * MINUTE) and times["B", "C"] == (2, 0, 0.0)


def test_camera_outages(spark, case):
    d, recs = case
    times, want = defaultdict(set), []
    for e in brute.good_events(recs):
        times[e["camera"]].add(e["event_ms"])
    end = max(brute.ts_millis(r["timestamp"]) for r in recs)
    for camera, found in times.items():
        ordered = sorted(found)
        want += [(camera, a, b, b - a) for a, b in zip(ordered, ordered[1:], strict=False) if b - a > DAY]
        if end - ordered[-1] > DAY:
            want.append((camera, ordered[-1], None, end - ordered[-1]))
    assert rows(cr.camera_outages(spark, d)) == sorted(want, key=repr)


def test_exactly_a_day_is_no_outage(spark):
    events = spark.createDataFrame([("C", 5), ("C", 5 + DAY), ("C", 6 + 2 * DAY)], "camera string, event_ms long")
    assert rows(traffic.camera_outages(events, 6 + 3 * DAY)) == [("C", 5 + DAY, 6 + 2 * DAY, DAY + 1)]


def test_peak_hours(spark, case):
    d, recs = case
    quarters = defaultdict(Counter)
    for e in brute.good_events(recs):
        quarters[e["camera"], e["event_ms"] // DAY][e["event_ms"] % DAY // (15 * MINUTE)] += 1
    want = []
    for (camera, day), n in quarters.items():
        events, start = max((sum(n[q + i] for i in range(4)), -q) for q in range(93))
        fullest = max(n[i - start] for i in range(4))
        text = dt.datetime.fromtimestamp(day * 86400, UTC).strftime("%Y-%m-%d")
        want.append((camera, text, day * DAY - start * 15 * MINUTE, events, events / (4 * fullest)))
    assert rows(cr.camera_peak_hours(spark, d)) == sorted(want, key=repr)


def hourly(recs):
    groups = defaultdict(list)
    for e in brute.good_events(recs):
        event = brute.parse_json_object(e["value"])
        speed = event.get("speed")
        number = isinstance(speed, int | float) and not isinstance(speed, bool)
        groups[e["key"], e["event_ms"] // HOUR * HOUR, brute.field_text(event, "type")].append(speed if number else None)
    out = {}
    for group, speeds in groups.items():
        known = [s for s in speeds if s is not None]
        out[group] = (len(speeds), pytest.approx(sum(known) / len(known)) if known else None)
    return out


def test_traffic_by_hour(spark, case, scratch):
    d, recs = case
    got = {(r.key, millis(r.hour), r.type): (r.vehicles, r.avg_speed) for r in counts.traffic_by_hour(spark, d, scratch).collect()}
    assert got == hourly(recs)


def test_traffic_goes_on_after_a_restart_in_any_batches(spark, tables, scratch):
    """Each start reads what has arrived; copies of a record count once whenever they come."""
    log = read_table(spark, tables("sf0.001"), "camera_records")
    source = f"{scratch}/log"
    for part in range(3):
        late = log.where(f"offset % 3 = {part}").union(log.where(f"offset % 7 = {part}"))
        late.coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(log.schema).parquet(source)
        counts.start_hourly_traffic(stream, f"{scratch}/out", f"{scratch}/ck", interval=None).awaitTermination()
    got = {(r.key, millis(r.hour), r.type): (r.vehicles, r.avg_speed) for r in counts.current_hourly_traffic(spark, f"{scratch}/out").collect()}
    assert got == hourly([r.asDict() for r in log.collect()])


def test_topic_archive(spark, case, scratch):
    d, recs = case
    got = archive.topic_archive(spark, d, scratch)
    day = lambda ts: ts.astimezone(UTC).strftime("%Y-%m-%d")
    want = Counter((*(r[c] for c in got.columns[:-1]), day(r["timestamp"])) for r in recs)
    assert Counter(map(tuple, got.collect())) == want


def test_archive_resumes_without_loss_or_copies(spark, tables, scratch):
    log = read_table(spark, tables("sf0.001"), "camera_records")
    for part in range(2):
        log.where(f"offset % 2 = {part}").write.mode("append").parquet(f"{scratch}/log")
        for _ in range(2):
            stream = spark.readStream.schema(log.schema).parquet(f"{scratch}/log")
            archive.start_topic_archive(stream, f"{scratch}/out", f"{scratch}/ck", interval=None).awaitTermination()
    assert Counter(map(tuple, archive.read_archive(spark, f"{scratch}/out").drop("day").collect())) == Counter(map(tuple, log.collect()))
