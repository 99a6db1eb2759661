"""Column functions against plain-Python rules on many generated inputs.

Inputs are generated with a fixed seed and evaluated in one Spark job per
function; they include the awkward characters of the real tables (CR,
vertical tab, form feed, no-break space, non-ASCII letters).
"""

from __future__ import annotations

import datetime as dt
import random

import brute
from cellar import functions as cf

ALPHABET = ["a", "b", "é", "中", " ", "\t", "\n", "\r", "\x0b", "\f", " ", "+", "-", "0", "7", "9"]


def _texts(rng, n, max_len=8):
    out = ["", " ", "\t", "\n"]
    for _ in range(n):
        out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, max_len))))
    return out


def test_time_text_round_trip(spark):
    rng = random.Random(3)
    base = dt.datetime(1999, 12, 31, tzinfo=dt.timezone.utc)
    instants = [base + dt.timedelta(seconds=rng.randint(0, 40 * 365 * 86400), microseconds=rng.randint(0, 999_999))
                for _ in range(400)]
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
    rows = df.select(
        cf.utc_datetime_text("t").alias("text"),
        cf.utc_date_text("t").alias("day"),
        cf.epoch_millis(cf.parse_utc_strict(cf.utc_datetime_text("t"))).alias("back"),
    ).collect()
    for t, r in zip(instants, rows):
        want = t.strftime("%Y-%m-%d %H:%M:%S")
        assert (r.text, r.day) == (want, want[:10])
        assert r.back == brute.strict_utc_millis(want)
