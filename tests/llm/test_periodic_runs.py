"""Periodic runs against a plain scan of every period.  The texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np
import pytest

from cellar.llm.periodic_runs import CommonExtensions, add_runs, run_report

SCHEMA = "doc_id long, text string, runs string, _c0 string"


def every_run(words, min_words, min_repeats):
    """``start, length, period`` of every run, by following each period through the text."""
    found = {}
    for period in range(1, len(words) // min_repeats + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(min_words, min_repeats * period) and end > at:
                found.setdefault((at, end - at + period), period)
            at = max(end, at + 1)
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda run: (run[0], run[2]))


def without_repeats(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def texts():
    rng = random.Random(5)
    out = [None, "", " \n\t", "one", "la " * 23, "la " * 24, " la\n" * 3000, "a b c d e f g h " * 3, "a b " * 11 + "a b x " * 9]
    for size in (1, 2, 3, 40):
        for _ in range(12):
            parts = [[f"w{rng.randrange(size)}" for _ in range(rng.randint(1, 30))] * rng.randint(1, 6) for _ in range(5)]
            out.append(" ".join(word for part in parts for word in part[: rng.randint(1, 120)]))
    long = [f"é{rng.randrange(500)}" for _ in range(900)]
    return [*out, " ".join(long * 3 + ["end"]), " ".join(long * 3 + ["end"])]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if i == 3 else i, text, "clash", "kept") for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.mark.parametrize(("min_words", "min_repeats"), [(24, 3), (5, 2), (1, 4)])
def test_runs_and_what_is_left(docs, min_words, min_repeats):
    rows = add_runs(docs, min_words, min_repeats).collect()
    assert len(rows) == len(texts())
    for row in rows:
        text = texts()[3 if row.doc_id is None else row.doc_id]
        words = (text or "").split()
        runs = every_run(words, min_words, min_repeats)
        assert [(r.start, r.length, r.period) for r in row.runs] == runs
        assert (row.n_words, row.collapsed, row["_c0"]) == (len(words), without_repeats(words, runs), "kept")


def test_report(docs):
    for row in run_report(docs).collect():
        words = (texts()[3 if row.doc_id is None else row.doc_id] or "").split()
        runs = every_run(words, 24, 3)
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(without_repeats(words, runs).encode()).hexdigest()


def test_no_documents(spark):
    assert run_report(spark.createDataFrame([], SCHEMA)).collect() == []


def test_common_extensions():
    rng = np.random.default_rng(2)
    words = np.append(np.tile(rng.integers(1, 3, 70), 5), 0)
    left, right = rng.integers(0, len(words), (2, 2000))
    left, right = left[left != right], right[left != right]
    got = CommonExtensions(words)(left, right)
    for a, b, n in zip(left, right, got, strict=True):
        assert (words[a : a + n] == words[b : b + n]).all() and words[a + n] != words[b + n]
