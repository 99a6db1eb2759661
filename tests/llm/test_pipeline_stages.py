"""Each stage of the corpus pipeline by itself, on small documents that the tests make up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioustrn", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def frame(spark):
    return lambda texts: spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in texts.items()], SCHEMA)


def kept(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_quality_keeps_clean_documents(spark, frame, scratch):
    clean = {i: prose(i, 120) for i in range(60)}
    junk = {i: " ".join(w + "$%#" for w in prose(i, 120).split()) for i in range(60, 120)}
    brief = {200: None, 201: "", 202: prose(202, 49), 203: "the same three words " * 40}
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)], "doc_id long, quality int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    docs = frame({**clean, **junk, **brief})
    left = pipeline.keep_good_quality(spark, docs, scratch)
    assert left.columns == docs.columns
    assert kept(left) == clean


def test_one_near_duplicate_stays(spark, frame, scratch):
    long = prose(1, 900)
    texts = {4: long, 7: long, 9: long.upper(), 11: prose(2, 900), 12: None, 15: ""}
    left = pipeline.drop_near_duplicates(spark, frame(texts), scratch)
    assert kept(left) == {4: long, 11: texts[11], 12: None}


def test_repeated_passages_go(spark, frame, scratch):
    passage, tail = prose(3, 60), prose(4, 30)
    docs = frame({1: passage, 2: f"{tail} {passage}", 3: passage, 4: tail, 5: None})
    left = pipeline.drop_repeated_passages(spark, docs, scratch)
    assert left.columns == docs.columns
    assert all(r.n_chars == len(r.text) for r in left.collect())
    # A null text counts as empty, and comes back so.
    assert {i: text.split() for i, text in kept(left).items()} == {1: passage.split(), 2: tail.split(), 4: tail.split(), 5: []}


def test_mix_repeats_whole_documents(spark, frame, scratch):
    texts = {i: prose(i, 20) for i in range(200)}
    mixed = pipeline.mix_to_weights(spark, frame(texts), scratch).collect()
    copies = Counter(r.doc_id for r in mixed)
    assert all(r.text == texts[r.doc_id] for r in mixed) and max(copies.values()) <= 2
    # 150% of 4000 words at 5 to 2: the first source stops at twice its 2000 words, the second takes the rest.
    words = [20 * sum(n for i, n in copies.items() if i % 2 == source) for source in (0, 1)]
    assert words[0] == 4000 and abs(words[1] - 2000) <= 20


def test_sequences_hold_every_document(spark, frame, scratch):
    packed = pipeline.pack_sequences(spark, frame({1: prose(1, 3000), 2: prose(2, 40), 3: None}), scratch).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == sum(pieces[r.doc_id])
        pieces[r.doc_id].append(r.length)
        places[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == {1, 2, 3} and pieces[3] == [1] and set(pieces[1][:-1]) == {2048}
    for held in places.values():
        held.sort()
        assert [at for at, _ in held] == [sum(n for _, n in held[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= 2048
