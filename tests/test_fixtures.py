"""Small literal inputs with known answers, including edge cases the tables lack.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellar import functions as cf
from cellar.operators import camera, catalog, cells
from cellar.sources.tables import MUTATION_SCHEMA, RECORD_SCHEMA


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {typ}")


def col_values(df, expr):
    return [r[0] for r in df.select(expr).collect()]


# --- column functions --------------------------------------------------------


def test_format_duration(spark):
    cases = {-1500: "", 0: "", 999: "999毫秒", 60000: "1分", 3600001: "1小时1毫秒", 90061001: "1天1小时1分1秒1毫秒", None: None}
    df = one_col(spark, list(cases), "bigint")
    assert col_values(df, cf.format_duration("x")) == list(cases.values())


def test_md5_upper(spark):
    df = one_col(spark, ["abc", ""])
    assert col_values(df, cf.md5_upper("x")) == ["900150983CD24FB0D6963F7D28E17F72", "D41D8CD98F00B204E9800998ECF8427E"]


def test_strict_time_any_session_zone(spark):
    texts = ["2021-06-15 10:00:00", "2021-06-15", "2021-06-15T10:00:00", "2021-6-5 1:2:3", "2021-02-30 00:00:00",
             "2021-06-15 10:00:00.789", "2021-06-15 24:00:00", "2021-06-15 23:59:60", " 2021-06-15 10:00:00", None]
    want = [1623751200000] + [None] * 9
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "Asia/Shanghai", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert col_values(one_col(spark, texts), cf.epoch_millis(cf.parse_utc_strict("x"))) == want
            ts = one_col(spark, [1623751200789], "bigint").select(F.timestamp_millis("x").alias("t"))
            assert col_values(ts, cf.utc_datetime_text("t")) == ["2021-06-15 10:00:00"]
            assert col_values(ts, cf.utc_date_text("t")) == ["2021-06-15"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_interval_millis(spark):
    df = spark.createDataFrame([("2021-06-15 10:00:00", "2021-06-15 10:01:30")], "a string, b string")
    assert col_values(df, cf.interval_millis("a", "b")) == [90000]
    assert col_values(df, cf.interval_millis("b", "a")) == [-90000]


# --- pairs -----------------------------------------------------------------------

INLINE = [("cat", 3, 0), ("dog", 33, 0), ("cat", 16, 1), ("tiger", 66, 1)]


# --- camera records ---------------------------------------------------------------

T0 = dt.datetime(2021, 6, 15, 10, 0, 5, tzinfo=dt.timezone.utc)
CAMERA_ROWS = [
    ("a", '{"camera":"c1","time":"2021-06-15 10:00:00","n":1}', "t", 0, 0, T0),
    ("a", '{"camera":"c1","time":"2021-06-15 10:00:00","n":2}', "t", 0, 1, T0 + dt.timedelta(seconds=1)),
    ("b", '{"camera":7,"time":"2021-06-15 10:00:01"}', "t", 0, 2, T0 + dt.timedelta(seconds=2)),
    (None, '{"time":"2021-06-15 10:00:02"}', "t", 0, 3, T0 + dt.timedelta(seconds=3)),
    ("a", '{"camera":"c1","time":"2021-06-14 10:00:00"}', "t", 0, 4, T0 + dt.timedelta(seconds=4)),
    ("c", "{bad", "t", 0, 5, T0 + dt.timedelta(seconds=5)),
    ("c", "", "t", 0, 6, T0),
    ("c", None, "t", 0, 7, T0),
    ("c", '{camera:"u","time":"2021-06-15T10:00:00"}', "t", 0, 8, T0),
    ("c", '{"camera":"x","camera":"y","time":"2021-06-15 10:00:09"}', "t", 0, 9, T0),
    ("c", '{"camera":"x","camera":"y","time":"2021-06-15 10:00:09"}', "t", 0, 9, T0),
]


def test_camera_records(spark):
    recs = spark.createDataFrame(CAMERA_ROWS, RECORD_SCHEMA)
    good = camera.good_events(recs, ["row_key", "broker_ms", "value"])
    keys = sorted(r.row_key for r in good.collect())
    assert keys == ["7_1623751201000", "c1_1623664800000", "c1_1623751200000", "c1_1623751200000",
                    "null_1623751202000", "y_1623751209000"]
    bad = {r.offset: r.reason for r in camera.rejected_records(recs).collect()}
    assert bad == {5: "bad_json", 6: "bad_json", 7: "null_value", 8: "bad_time"}


# --- cell history -------------------------------------------------------------------

HISTORY = [
    ("r1", "info", "origin", 1, 0, "put", "v1"), ("r1", "info", "origin", 2, 0, "put", "v2"),
    ("r1", "info", "origin", 3, 0, "put", "v3"), ("r1", "info", "origin", 4, 0, "put", "v4"),
    ("r1", "info", "alpha", 1, 0, "put", "a1"), ("r2", "info", "origin", 2, 0, "put", "old"),
    ("r2", None, None, 2, 0, "delete", None), ("r3", "info", "origin", 1, 0, "put", "old"),
    ("r3", None, None, 2, 0, "delete", None), ("r3", "info", "origin", 3, 0, "put", "new"),
    ("r4", "info", "origin", 5, 0, "put", "first"), ("r4", "info", "origin", 5, 1, "put", "second"),
]


@pytest.fixture()
def history(spark):
    rows = [(seq, "t", r, f, q, v, op, val) for (r, f, q, v, seq, op, val) in HISTORY]
    log = spark.createDataFrame(rows, MUTATION_SCHEMA)
    cat = spark.createDataFrame([("t", ["info"], 3)], "table_name string, families array<string>, max_versions int")
    return log, cat


def test_cell_reads(spark, history):
    log, cat = history
    assert sorted(r.value for r in cells.newest_cells(log, cat).collect()) == sorted(["a1", "v4", "new", "second"])
    assert sorted(r.value for r in cells.cell_versions(log, cat).collect()) == sorted(
        ["a1", "v4", "v3", "v2", "new", "second"])
    r1 = cells.cell_versions(log, cat, rows=F.col("row_key") == "r1")
    assert sorted(r.value for r in r1.collect()) == sorted(["a1", "v4", "v3", "v2"])
    newest = cells.newest_cells(log, cat)
    assert sorted(r.value for r in newest.where("value = 'v3'").collect()) == []
    assert sorted(r.value for r in cells.first_rows(newest, 2).collect()) == sorted(["a1", "v4", "new"])


def test_ddl_results(spark):
    rows = [(1, "create", "a", ["f"], None), (2, "create", "a", ["g"], 2), (3, "create", "b", ["f", "f"], 1),
            (4, "list", None, None, None), (5, "drop", "a", None, None), (6, "drop", "a", None, None),
            (7, "exists", "a", None, None), (8, "create", "A", ["f"], 4), (9, "create", "a", ["h"], 3),
            (10, "list", None, None, None), (11, "exists", "a", None, None)]
    ddl = spark.createDataFrame(rows, "ddl_id bigint, action string, table_name string, families array<string>, max_versions int")
    got = {r.ddl_id: r.result for r in catalog.ddl_results(ddl).collect()}
    assert got == {1: "created", 2: "exists", 3: "error", 4: "a", 5: "dropped", 6: "error", 7: "false",
                   8: "created", 9: "created", 10: "A,a", 11: "true"}
    cat = {r.table_name: (list(r.families), r.max_versions) for r in catalog.catalog_from_ddl(ddl).collect()}
    assert cat == {"A": (["f"], 4), "a": (["h"], 3)}


def test_time_zone_and_lenient_parsing(spark):
    df = one_col(spark, ["2021-06-15 10:00:00"])
    assert col_values(df, cf.epoch_millis(cf.parse_datetime_strict("x", "Asia/Shanghai"))) == [1623722400000]
    lenient = one_col(spark, ["2021-6-5 1:2:3", "2021-02-30 00:00:00", "2021-06-15 10:00:00.789", "junk", None])
    assert col_values(lenient, cf.epoch_millis(cf.parse_datetime_lenient("x"))) == [
        1622854923000, 1614643200000, 1623751200000, None, None]


def test_first_keys_over_the_cap_uses_global_order(spark):
    # Made-up keys: more keys than the cap, spread over several partitions.
    keys = spark.createDataFrame([(f"u{i}",) for i in range(50)] + [("u7",)], "row_key string").repartition(5)
    got = [r.row_key for r in cells.first_keys(keys, 12).collect()]
    assert sorted(got) == sorted(sorted({f"u{i}" for i in range(50)})[:12])
    assert sorted(r.row_key for r in cells.first_keys(keys, 100).collect()) == sorted({f"u{i}" for i in range(50)})


def test_camera_time_range_keys(spark):
    # Made-up row keys around the edges of one day.
    keys = ["CX00417_1709856000000", "CX00417_1709942399999", "CX00417_1709942400000", "CX00417_1709855999999",
            "CX00417_x", "CX00417_", "CX004170_1709856000001", "A_B_1709856000001", "CX00417_A_1709856000001"]
    df = spark.createDataFrame([(k,) for k in keys], "row_key string")
    got = sorted(r.row_key for r in df.where(cf.camera_time_range("CX00417_", 1709856000000, 1709942400000)).collect())
    assert got == ["CX00417_1709856000000", "CX00417_1709942399999", "CX00417_A_1709856000001"]
