"""Operators for training data against plain restatements, on small made-up texts.

The texts are invented for the tests and include null, empty, blank, repeated
and long ones; ids repeat and are null; one more column has a clashing name.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark import TaskContext
from pyspark.sql import functions as F

from cellar.llm import arrays, byte_repeats, language_model, licenses, mixing, packing, passages, quality_rules, simhash
from cellar.llm import fingerprints, subword_classifier, suffix_index, training
from cellar.llm.tokens import word_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block string"


def texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioustrné", k=rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared, base = prose(70), prose(260)
    near = base.split(" ")
    near[100] = "changed"
    out = [None, "", " \n\t", "one", "Two  words\n", base, base, " ".join(near), shared + "\n" + prose(40), prose(55) + " " + shared]
    return out + [prose(30) + " " + shared + " " + prose(9), "la " * 400, "x" * 3000, prose(4000)] + [prose(rng.randint(1, 200)) for _ in range(26)]


@pytest.fixture(scope="module")
def rows():
    made = [(i * 3, t, "en", [None, "a", "b", "c"][i % 4], len(t or ""), "kept") for i, t in enumerate(texts())]
    return made[:-2] + [made[-2], made[-2], (None, *made[-1][1:])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def order(row):
    return math.inf if row[0] is None else row[0]


def earlier_windows(rows, items, size):
    """Per row, the marks of items in windows that a row with a smaller id also holds."""
    first = {}
    for row in rows:
        own = items(row[1] or "")
        for i in range(len(own) - size + 1):
            window = tuple(own[i : i + size])
            first[window] = min(first.get(window, math.inf), order(row))
    for row in rows:
        own, gone = items(row[1] or ""), set()
        for i in range(len(own) - size + 1):
            if first[tuple(own[i : i + size])] < order(row):
                gone.update(range(i, i + size))
        yield row, own, gone


def test_words_and_hashes_follow_bytes(rows):
    data = [(r[1] or "").encode() for r in rows]
    words = arrays.split_words(data)
    plain = [w for t in data for w in t.split()]
    assert words.counts.tolist() == [len(t.split()) for t in data]
    assert len(set(zip(plain, words.hashes().tolist(), strict=True))) == len(set(plain)) == len(set(words.hashes().tolist()))


@pytest.mark.parametrize("period", passages.COVERS)
def test_covers_give_every_remainder(period):
    cover = passages.COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_repeated_passages(docs, nothing, rows):
    got = passages.remove_repeated_passages(docs)
    assert got.columns == [*docs.columns, "n_words", "n_removed"]
    want = Counter((r[0], len(w), len(g), " ".join(x for i, x in enumerate(w) if i not in g)) for r, w, g in earlier_windows(rows, str.split, 50))
    assert Counter((r.doc_id, r.n_words, r.n_removed, " ".join(r.text.split())) for r in got.collect()) == want
    assert any(key[2] for key in want)
    assert passages.remove_repeated_passages(nothing).count() == 0


def test_repeated_bytes(docs, nothing, rows):
    got = byte_repeats.remove_repeated_bytes(docs).collect()
    want = Counter()
    for r, data, gone in earlier_windows(rows, lambda t: t.encode(), 50):
        spans = sum(i - 1 not in gone for i in gone)
        want[r[0], len(data), len(gone), spans, bytes(b for i, b in enumerate(data) if i not in gone)] += 1
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == want
    assert byte_repeats.remove_repeated_bytes(nothing).count() == 0


def test_collections_keep_equal_minimizers_together():
    keys = np.repeat(np.arange(6), [9, 1, 1, 7, 2, 3])
    parts = np.split(keys, byte_repeats.collection_bounds(keys, 3))
    assert all(len(p) for p in parts) and len(parts) == 5
    assert sum(len(set(p.tolist())) for p in parts) == 6
    assert len(byte_repeats.collection_bounds(keys[:0], 3)) == 0


def test_collection_index_sorts_all_suffixes():
    rng = np.random.default_rng(5)
    for _ in range(50):
        strings = [bytes(rng.integers(97, 100, rng.integers(1, 12)).astype(np.uint8)) for _ in range(7)]
        sizes = np.array([len(s) for s in strings])
        transform, common = suffix_index.collection_index(np.frombuffer(b"".join(strings), np.uint8), np.cumsum(sizes) - sizes, sizes)
        suffixes = sorted((s[i:], j, i) for j, s in enumerate(strings) for i in range(len(s) + 1))
        assert transform.tolist() == [strings[j][i - 1] + 1 if i else 0 for _, j, i in suffixes]
        shared = [len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:], strict=False)]
        assert common.tolist() == [0, *shared]


def test_collection_index_sorts_only_equal_suffixes_again(monkeypatch):
    keys, in_order = [], suffix_index._in_order
    monkeypatch.setattr(suffix_index, "_in_order", lambda k, bits: keys.append(len(k)) or in_order(k, bits))
    strings = np.random.default_rng(6).integers(97, 123, 80 * 500).astype(np.uint8)
    strings[-80:] = strings[:80]
    sizes = np.full(500, 80)
    _, common = suffix_index.collection_index(strings, np.cumsum(sizes) - sizes, sizes)
    assert common.max() == 80
    assert sum(keys) < 1.2 * len(common)


def test_near_duplicate_groups(docs, nothing, rows):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    least = {g: min(order(r) for r, h in zip(rows, group, strict=True) if h == g) for g in group}
    want = Counter((r[0], p, None if least[g] == math.inf else least[g]) for r, p, g in zip(rows, prints, group, strict=True))
    got = simhash.near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.simhash % (1 << 64), r.component_id) for r in got) == want
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.one_of_each_group(nothing).count() == 0


def test_equal_and_null_ids_do_not_join_different_texts(spark):
    different = [" ".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=60)) for i in range(6)]
    ids = [None, None, 7, 7, 5, None]
    made = [*zip(ids, different, strict=True), (9, different[0]), (None, different[5]), (7, different[4])]
    frame = spark.createDataFrame(made, "doc_id long, text string")
    kept = [(9, different[0]), *zip(ids[1:], different[1:], strict=True)]
    assert Counter(map(tuple, simhash.one_of_each_group(frame).collect())) == Counter(kept)
    groups = Counter((r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(frame).collect())
    assert groups == Counter([(None, 9), (None, None), (7, 7), (7, 7), (5, 5), (None, None), (9, 9), (None, None), (7, 5)])


def test_chains_of_neighbours_are_one_group(spark):
    prints = [sum(3 << 2 * k for k in range(n)) for n in range(12)] + [0xFFFF << 40]
    made = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "simhash long, node long")
    groups = simhash.smallest_reachable(simhash.link_fingerprints(made)).collect()
    assert sorted(map(tuple, groups)) == [(i, 0) for i in range(1, 12)]


def test_language_model(docs, nothing, rows):
    got = language_model.score_documents(docs, F.col("doc_id") % 2 == 0).collect()
    split = lambda t: (t or "").encode().lower().split() + [None]
    seen = Counter(w for r in rows if r[0] is not None and r[0] % 2 == 0 for w in split(r[1]))
    total, known = seen.total(), len(seen)
    for r in got:
        own = split(r.text)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + known + 1)) for w in own))
        assert -math.inf < r.score < 0
    assert sum(r.score for r in got) > sum(r.base_score for r in got)
    assert language_model.score_documents(nothing, F.lit(True)).count() == 0


def test_fingerprints_estimate_generalised_jaccard(docs, rows):
    got = fingerprints.add_fingerprints(docs, {"print": "text"}).select("text", "print").distinct().collect()
    errors = []
    for a in got[:25]:
        for b in got[:25]:
            x, y = Counter((a.text or "").split()), Counter((b.text or "").split())
            pairs = [(a.print[i : i + 4], b.print[i : i + 4]) for i in range(0, len(a.print), 4)]
            true = (x & y).total() / (x | y).total() if x or y else 1
            errors.append(sum(p == q for p, q in pairs) / fingerprints.SAMPLES - true)
    assert abs(np.mean(errors)) < 0.01 and max(map(abs, errors)) < 0.15


def test_likeness_is_close_to_the_true_similarity(docs):
    prints = fingerprints.add_fingerprints(docs.select("text").distinct(), {"print": "text"})
    other = prints.select(F.col("text").alias("other"), F.col("print").alias("other_print"))
    errors = []
    for r in prints.crossJoin(other).withColumn("like", fingerprints.likeness(F.col("print"), F.col("other_print"))).collect():
        x, y = Counter((r.text or "").split()), Counter((r.other or "").split())
        errors.append(r.like - ((x & y).total() / (x | y).total() if x or y else 1))
    assert max(map(abs, errors)) < 3 / 32  # three standard errors


def test_text_statistics_and_classifiers(spark, docs, nothing, rows):
    bad = [" ".join(w + "$%" for w in (t or "").split()) for t in texts()]
    made = [(1000 + i, t) for i, t in enumerate([t for t in texts() * 3 if t and len(t) > 40] + [t for t in bad * 3 if len(t) > 40])]
    labelled = spark.createDataFrame(made, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int("$%" not in t)) for i, t in made] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality_rules.fit_quality_rules(labelled, labels)
    judged = quality_rules.judge_quality(labelled, model).collect()
    assert np.mean([(r.quality > 0.5) == ("$%" not in r.text) for r in judged]) > 0.95
    scored = subword_classifier.score_texts(labelled, subword_classifier.fit_classifier(labelled, labels)).collect()
    assert np.mean([(r.score > 0.5) == ("$%" not in r.text) for r in scored]) > 0.95
    assert quality_rules.fit_quality_rules(labelled, labels.limit(0)) is None
    for r in quality_rules.judge_quality(docs, None).collect():
        words = (r.text or "").split()
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        twice = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(twice))
        assert r.kept == (not r.base_failed) == (len(words) >= 50 and 2 * len(twice) <= len(words))
    assert quality_rules.judge_quality(nothing, model).count() == 0


def test_sampled_rows_are_read_by_many_tasks(spark):
    task = F.udf(lambda _: TaskContext.get().partitionId(), "int")
    sample = spark.range(8, numPartitions=4).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), task("id").alias("label"))
    assert training.fit_in_task(sample, lambda texts, labels: (len(texts), len(set(labels.tolist())))) == (8, 4)


def test_duplicate_lines_and_symbols():
    got = quality_rules.text_statistics([b"a\nb\na\n\n\n a\na", b"#$x <|>\n&", b""])
    assert got["n_dup_lines"].tolist() == [2, 0, 0] and got["n_symbols"].tolist() == [0, 6, 0]


def test_source_mix(docs, nothing, rows):
    weight = mixing.repeating_weights(5, 2, 1)
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[3]] += len((r[1] or "").split())
    targets = {r.source: r.target for r in mixing.source_targets(sized, weight).collect()}
    names, level = ["a", "b", "c", None], 0.0
    weights = dict(zip(names, [5, 2, 1, 5], strict=True))
    lo, hi = 0.0, 1e9
    for _ in range(200):
        level = (lo + hi) / 2
        lo, hi = (level, hi) if sum(min(2 * sizes[n], level * weights[n]) for n in names) < 1.5 * sum(sizes.values()) else (lo, level)
    assert targets == pytest.approx({n: min(2 * sizes[n], level * weights[n]) for n in names})
    mixed = mixing.mix_sources(docs, weight)
    assert mixed.columns == docs.columns
    taken, before = Counter(map(tuple, mixed.collect())), Counter(rows)
    assert all(taken[r] <= 2 * before[r] for r in taken)
    assert taken == Counter(map(tuple, mixing.mix_sources(docs, weight).collect()))
    assert mixing.mix_sources(nothing, weight).count() == 0


def test_packing(docs, nothing, rows):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = packing.pack_pieces(packing.cut_into_pieces(docs, vocabulary, 256), 256).collect()
    library = word_tokenizer(vocabulary)._tokenizer
    want = Counter()
    for r in rows:
        ids = [*library.encode(r[1] or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 256):
            want[r[0], k // 256, k, len(ids[k : k + 256]), zlib.crc32(np.array(ids[k : k + 256], "<u4").tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 256
    assert len(sequences) <= math.ceil(sum(r.length for r in got) / 256) + 1
    assert packing.pack_pieces(packing.cut_into_pieces(nothing, vocabulary)).count() == 0


def test_licence_scan(spark, nothing):
    made = [
        (1, "Some words.\nReleased under the MIT License.\nMore words here.", "MIT"),
        (2, "LICENSED under the apache license version 2.0", "Apache-2.0"),
        (3, "A licence is mentioned, released under pressure.", None),
        (4, None, None),
        (5, "", None),
        (6, "first\n\n" + licenses.TEMPLATES["ISC"][0].replace(" for any", "\nfor any") + "\n\nlast", "ISC"),
    ]
    frame = spark.createDataFrame([r[:2] for r in made], "doc_id long, text string")
    assert {r.doc_id: r.license for r in licenses.scan_licenses(frame).collect()} == {r[0]: r[2] for r in made}
    assert licenses.scan_licenses(nothing).count() == 0


def test_customary_licence_notices_anywhere_in_a_line(spark):
    gnu = (
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public "
        "License as published by\n# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version."
    )
    grant = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    # Names and years are made up for the test.
    made = [
        (1, "Licensed under the MIT License.", "MIT"),
        (2, "This project is licensed under the MIT License.", "MIT"),
        (3, "Copyright 2024 Acme. All rights reserved. Released under the MIT License.", "MIT"),
        (4, gnu.format(2), "GPL-2.0"),
        (5, gnu.format(3), "GPL-3.0"),
        (6, gnu.format(9), "GPL"),
        (7, "Copyright Acme. " + grant, "BSD"),
        (8, "Acme tools\n\nMIT License\n", "MIT"),
        (9, "Yesterday we read about the MIT License and its history.", None),
        (10, "// SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
    ]
    frame = spark.createDataFrame([r[:2] for r in made], "doc_id long, text string")
    assert {r.doc_id: r.license for r in licenses.scan_licenses(frame).collect()} == {r[0]: r[2] for r in made}


def test_digest_of_kept_words(spark, tables):
    got = passages.passage_deduplication(spark, tables("odd")).where("n_words = 0").first()
    assert got is None or got.kept_sha256 == hashlib.sha256(b"").hexdigest()


def test_links_connect_what_differs_in_two_bits_or_less(spark):
    rng = random.Random(6)
    values = [rng.getrandbits(64) for _ in range(150)] + [0, (1 << 64) - 1, 1 << 63, 3 << 62]
    values += [v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in values for _ in range(2)]
    values += [v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in values[:100]]
    values = sorted(set(values))
    group = {v: v for v in values}
    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {v: low if g == high else g for v, g in group.items()}
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    prints = spark.createDataFrame([(signed(v), i) for i, v in enumerate(values)], "simhash long, node long")
    merged = {i: i for i in range(len(values))}
    for a, b in simhash.link_fingerprints(prints).collect():
        assert group[values[a]] == group[values[b]]
        low, high = sorted((merged[a], merged[b]))
        merged = {v: low if g == high else g for v, g in merged.items()}
    assert merged == {i: values.index(group[v]) for i, v in enumerate(values)}


def test_scores_do_not_depend_on_the_number_of_partitions(spark, docs):
    before, scores = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for partitions in (1, 8, 64):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            rows = language_model.score_documents(docs, F.col("doc_id") % 2 == 0).select("text", "score").collect()
            scores.append(sorted((r.text or "", round(r.score, 6)) for r in rows))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert scores[0] == scores[1] == scores[2]


def test_columns_named_like_those_made_inside(docs):
    names = {"lang": "copies", "n_chars": "_id", "block": "_trained"}
    named = docs.withColumnsRenamed(names)
    count = docs.count()
    assert simhash.one_of_each_group(named).columns == named.columns
    assert simhash.one_of_each_group(named).count() == simhash.one_of_each_group(docs).count()
    mixed = mixing.mix_sources(named, mixing.repeating_weights(5, 2, 1))
    assert mixed.columns == named.columns and mixed.count() == mixing.mix_sources(docs, mixing.repeating_weights(5, 2, 1)).count()
    assert language_model.score_documents(named, F.lit(True)).where("_trained = 'kept'").count() == count


def test_samples_do_not_depend_on_what_was_seen_before():
    rng = random.Random(8)
    many = [" ".join(f"w{rng.randint(0, 10**6)}" for _ in range(30_000)).encode() for _ in range(4)]
    made = [b"a a b", b"", many[0], b"a " * 70, " ".join(f"x{i}" for i in range(150_000)).encode(), b"a a b"]
    warm = fingerprints.Sampler(16)
    fingerprints.fingerprint_texts(many, warm)
    together = fingerprints.fingerprint_texts(made, warm)
    assert together == [fingerprints.fingerprint_texts([t], fingerprints.Sampler(16))[0] for t in made]
    assert together[0] == together[-1] and together[1] == "0" * 64


def test_repeated_words_count_as_often_as_they_occur():
    sampler = fingerprints.Sampler(4096)
    for left, right in [("a a a b", "a b b"), ("a " * 9 + "b", "a " * 3 + "c c"), ("a b c d", "a b c d " * 3), ("a", "a a")]:
        x, y = Counter(left.split()), Counter(right.split())
        p, q = fingerprints.fingerprint_texts([left.encode(), right.encode()], sampler)
        same = np.mean([p[i : i + 4] == q[i : i + 4] for i in range(0, len(p), 4)])
        assert same == pytest.approx((x & y).total() / (x | y).total(), abs=0.035)
