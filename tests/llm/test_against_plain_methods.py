"""Licence scores against plain Dice coefficients, quality scores on unseen texts, and very long texts."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from cellar.llm import byte_repeats, language_model, licenses, passages, periodic_runs, quality_rules, simhash, subword_classifier
from cellar.sources.tables import read_table

# Made up for the test; no pair of words is in both.
NOTICES = {
    "RED": ["you may copy this red work if every copy names its maker and nobody is charged"],
    "BLUE": ["blue works are free for all to change and sell as long as changes stay free"],
}


def plain_scan(text, least=0.8):
    """The best notice of a text by comparing every text, paragraph, line and run of words with every notice."""
    pairs = lambda words: Counter(zip(words, words[1:], strict=False))
    lines = text.split("\n")
    spans = [[word for line in lines for word in line.split()], *(line.split() for line in lines)]
    paragraphs = [[]]
    for line in lines:
        paragraphs = paragraphs + [[]] if not line.strip() else [*paragraphs[:-1], paragraphs[-1] + line.split()]
    found = []
    for name, (notice,) in NOTICES.items():
        own = pairs(notice.split())
        size = own.total()
        runs = [(spans[0][i : i + size + 1], size) for i in range(len(spans[0]))]
        for words, length in [(s, len(s) - 1) for s in spans + paragraphs if len(s) > 1] + runs:
            shared = (own & pairs(words)).total()
            if 2 * shared >= least * (size + length):
                found.append((-shared, -2 * shared / (size + length), name))
    return (min(found)[2], -min(found)[1]) if found else (None, 0.0)


def test_licences_by_plain_dice(spark):
    rng = random.Random(5)
    filler = "some other words of a page about gardens rivers copy this and trade".split()
    texts = []
    for i in range(300):
        words = rng.choice(list(NOTICES.values()))[0].split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(filler)
        words = rng.choices(filler, k=rng.randint(0, 12)) + words + rng.choices(filler, k=rng.randint(0, 12))
        texts.append("".join(w + rng.choice([" "] * 12 + ["\n", "\n\n"]) for w in words))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.license, round(r.dice, 9)) for r in licenses.scan_licenses(frame, NOTICES, headings={}).collect()}
    want = {i: (name, round(dice, 9)) for i, (name, dice) in enumerate(map(plain_scan, texts))}
    assert got == want
    assert len({name for name, _ in want.values()}) == 3


def test_quality_of_unseen_documents(spark, tables):
    folder = tables("sf0.01")
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    scored = subword_classifier.subword_quality(spark, folder).where("held_out").join(labels, "doc_id").select("quality", "score").collect()
    good, bad = ([r.score for r in scored if r.quality == q] for q in (1, 0))
    assert len(good) > 20 and len(bad) > 5
    assert sum(g > b for g in good for b in bad) >= 0.95 * len(good) * len(bad)


def test_a_very_long_text(spark):
    """Two million bytes in one text: a later copy of its end goes, and every operator takes the whole of it."""
    rng = random.Random(6)
    words = ["".join(rng.choices("aeioustrnlm", k=6)) for _ in range(300_000)]
    end = " ".join(words[-80:])
    docs = spark.createDataFrame([(1, " ".join(words)), (2, end), (3, None)], "doc_id long, text string")
    by_id = lambda frame, column: {r.doc_id: r[column] for r in frame.select("doc_id", column).collect()}
    assert by_id(passages.remove_repeated_passages(docs), "n_removed") == {1: 0, 2: 80, 3: 0}
    assert by_id(byte_repeats.remove_repeated_bytes(docs), "n_removed") == {1: 0, 2: len(end), 3: 0}
    assert by_id(language_model.score_documents(docs, F.lit(True)), "n_tokens") == {1: 300_001, 2: 81, 3: 1}
    assert by_id(quality_rules.judge_quality(docs, None), "n_words") == {1: 300_000, 2: 80, 3: 0}
    assert by_id(simhash.near_duplicate_groups(docs), "component_id") == {1: 1, 2: 2, 3: 3}
    assert by_id(licenses.scan_licenses(docs), "license") == {1: None, 2: None, 3: None}
    assert by_id(periodic_runs.run_report(docs), "n_runs") == {1: 0, 2: 0, 3: 0}
