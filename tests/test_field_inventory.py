"""The inventory of event fields against a plain-Python statement; the odd records are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

import brute
from cellar.plans import camera_reports as cr
from cellar.sources.tables import RECORD_SCHEMA, read_table

TYPES = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}


def fields(value, pointer=""):
    for name, inner in value.items():
        at = pointer + "/" + name.replace("~", "~0").replace("/", "~1")
        yield at, TYPES[type(inner)]
        if isinstance(inner, dict):
            yield from fields(inner, at)


def inventory(records):
    out = {}
    for r in brute.once_per_position(records):
        parsed = brute.parse_json_object(r["value"])
        for found in fields(parsed) if parsed is not None else ():
            n, first, last = out.get(found, (0, r["timestamp"], r["timestamp"]))
            out[found] = n + 1, min(first, r["timestamp"]), max(last, r["timestamp"])
    return sorted((*k, *v) for k, v in out.items())


def found(frame):
    return sorted(tuple(r) for r in frame.select("field", "type", "records", "first_seen", "last_seen").collect())


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_event_field_inventory(spark, tables, scratch, name):
    records = [r.asDict() for r in read_table(spark, tables(name), "camera_records").collect()]
    assert found(cr.event_field_inventory(spark, tables(name), run_dir=scratch)) == inventory(records) != []


def test_odd_names_nesting_and_repeats(spark, scratch):
    values = [
        '{"a/b":1,"c~d":{"":true,"x: STRING, y":null,"`":{"deep":[{"hidden":1}]}},"e":{}}',
        '{"n":1,"n":"last","m":{"k":1,"k":{"z":1.5e3}},"M":12345678901234567890123456789012345678901}',
        ' {"BIGINT":"OBJECT<a: STRING>", "é \U0001f600":[], "s":"x\\"}"} ',
        '{"d":%s1%s}' % ('{"d":' * 40, "}" * 40),
        "{}", '{"gone":1}] }', '{"gone":1},{"gone":2}', '{"gone":1} x', "[1]", "7", "", None,
    ]
    at = dt.datetime(2024, 3, 5, 8)
    rows = [("k", v, "t", 0, i, at + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    spark.createDataFrame(rows + rows[:2], RECORD_SCHEMA).write.parquet(scratch + "/camera_records.parquet")
    want = inventory([r.asDict() for r in spark.createDataFrame(rows, RECORD_SCHEMA).collect()])
    assert found(cr.event_field_inventory(spark, scratch, run_dir=scratch)) == want
    assert "/c~0d/`/deep" in {w[0] for w in want} and not any("gone" in w[0] or "hidden" in w[0] for w in want)
