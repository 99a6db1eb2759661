"""Collocations against plain counting.  The texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow.dataset as ds
import pytest

from cellar.llm import collocations
from cellar.llm.collocations import best_collocations

SCHEMA = "doc_id long, text string, lang string, words string, _block string"


def counted(rows, max_words):
    """By language: all words, and how often each phrase stands within a piece."""
    total, phrases = Counter(), defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, max_words + 1):
                phrases[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return total, phrases


def expected(rows, max_words, min_count, percent, best):
    total, phrases = counted(rows, max_words)
    out = []
    for lang, f in phrases.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        held = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    held[p[i : i + size]] = max(held[p[i : i + size]], a)
        found = []
        for p, a in candidates.items():
            if held[p] and 100 * held[p] >= percent * a:
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["The", "the", "of", "É", "é", "\U0001f600", "x\x00y", "a-b", " ", "New", "York", "City", "ing"]
    out = [(0, None, "en"), (1, "", None), (None, " \t\n", "en"), (3, "of the " * 3000, "en"), (3, "of the " * 3000, "en")]
    for i in range(60):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "\x0b"]) for _ in range(rng.randint(1, 200)))
        out.append((i, text + " New York City", rng.choice(["en", "de", None, "und", ""])))
    return [(*row, "clash", "clash") for row in out]


@pytest.mark.parametrize(("max_words", "min_count", "percent", "best"), [(3, 10, 50, 2000), (4, 3, 80, 25), (2, 1, 50, 2000)])
def test_best_collocations(spark, rows, max_words, min_count, percent, best):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = best_collocations(docs, max_words, min_count, percent, best)
    assert sorted(map(tuple, got.collect())) == expected(rows, max_words, min_count, percent, best)


def test_blocks_and_partitions_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 900)
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, best_collocations(docs.repartition(2)).collect())) == expected(rows, 3, 10, 50, 2000)


def test_products_beyond_64_bits(spark):
    phrases = [("en", "a b", 2, 3_000_000_000), ("en", "a", 1, 4_000_000_000), ("en", "b", 1, 5_000_000_000)]
    row = collocations._weakest_cut(spark.createDataFrame(phrases, "lang string, phrase string, words int, occurrences long")).first()
    assert row.score == 10**6 * 3_000_000_000**2 // (4_000_000_000 * 5_000_000_000)


def test_no_documents(spark):
    assert best_collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_readers_hold_few_blocks_at_a_time(spark, scratch, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 1000)
    monkeypatch.setitem(collocations._LARGE_ROWS, "parquet.block.size", "2000")
    monkeypatch.setattr(collocations, "new_run_dir", lambda *_: scratch)
    docs = spark.createDataFrame([(" ".join(f"w{i * j}" for j in range(300)), "en") for i in range(1, 41)], "text string, lang string").coalesce(1)
    best_collocations(docs)
    files = list(ds.dataset(f"{scratch}/occurrences", format="parquet").get_fragments())
    sizes = [group.num_rows for file in files for group in file.row_groups]
    assert sum(sizes) == 40 and max(sizes) <= 2
    relation = spark.read.parquet(f"{scratch}/occurrences")
    assert collocations.phrase_ranges(relation) == 20
