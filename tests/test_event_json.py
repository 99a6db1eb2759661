"""Which texts count as camera events; all of them are made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellar.functions.events import json_fields, json_number
from cellar.functions.timefmt import parse_utc_rolling, utc_datetime_text
from cellar.operators.camera import parse_records
from cellar.sources.tables import RECORD_SCHEMA

TIME = '"time":"2024-03-05 08:02:03"'


def parse(spark, value):
    row = ("k", value, "t", 0, 0, dt.datetime(2024, 3, 5, 8, 2, 4))
    return parse_records(spark.createDataFrame([row], RECORD_SCHEMA)).first()


@pytest.mark.parametrize("camera", ["1.50", "1e3", "-0.10", "17"])
def test_numeric_camera_keeps_its_digits(spark, camera):
    got = parse(spark, f'{{"camera":{camera},{TIME}}}')
    assert (got.camera, got.reason) == (camera, None)


@pytest.mark.parametrize(
    "value",
    [
        '{"camera":"A",%s} more' % TIME,
        '{"camera":"A",%s}{"camera":"B",%s}' % (TIME, TIME),
        '{"camera":"A",%s},{"camera":"B",%s}' % (TIME, TIME),
        "{'camera':'A',%s}" % TIME,
        '{"camera":NaN,%s}' % TIME,
        '{"camera":"A",%s' % TIME,
        '{"camera":"A",%s}] }' % TIME,
        '{"camera":"A",%s}],[{}' % TIME,
        '{"camera":"A",%s},' % TIME,
        "[1]",
        "null",
        "7",
        "",
    ],
)
def test_anything_but_one_object_is_rejected(spark, value):
    assert parse(spark, value).reason == "bad_json"


def test_objects_with_space_around_and_bare_names_are_good(spark):
    got = parse(spark, ' {camera: "1.5", %s} ' % TIME)
    assert (got.camera, got.reason) == ("1.5", None)


@pytest.mark.parametrize(
    ("speed", "number"), [("62", 62.0), ("6.25e1", 62.5), ('"62"', None), ('"NaN"', None), ("true", None), ("null", None), ("[1]", None), ('1,"speed":"x"', None)]
)
def test_only_numbers_count_as_numbers(spark, speed, number):
    texts = spark.createDataFrame([(f'{{"speed":{speed},{TIME}}}',)], "value string")
    parsed = texts.select(json_fields("value", variants=("speed",)).alias("j"))
    assert parsed.select(json_number(F.col("j.speed"))).first()[0] == number


@pytest.mark.parametrize(
    ("text", "read"),
    [
        ("2024-3-5 8:2:3", "2024-03-05 08:02:03"),
        (" \t2024-\t03- 5  08:02: 03.250Z", "2024-03-05 08:02:03"),
        ("2024-02-30 00:00:00", "2024-03-01 00:00:00"),
        ("2023-13-00 24:60:99", "2024-01-01 01:01:39"),
        ("2024-00-01 00:00:00", "2023-12-01 00:00:00"),
        ("2024-03-05 08:02:033", None),
        ("2024-03-05T08:02:03", None),
        ("2024-03-05", None),
        ("24-03-05 08:02:03", None),
        ("", None),
        (None, None),
    ],
)
def test_looser_times_carry_over(spark, text, read):
    time = parse_utc_rolling("t")
    got = spark.createDataFrame([(text,)], "t string").select(F.when(time.isNotNull(), utc_datetime_text(time))).first()[0]
    assert got == read
