"""Quality rules: text statistics with fixed limits, then a calibrated linear classifier.

The classifier is a logistic regression on the mean of hashed word and
character n-gram weights, fitted on labelled documents.  Its raw output is
turned into a probability by a logistic curve fitted on documents that the
weights were not fitted on.  Scoring runs over Arrow batches next to the
scan: no text is shuffled.

Defined results: a null text counts as empty; an empty text has zero words and
fails the rules.  Repeated rows are judged row by row.  Without labels of both
classes there is no classifier and the statistics alone decide.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cellar.llm.arrays import combine, feature_sums, hash_spans, slices, split_words, text_column
from cellar.llm.frames import add_columns
from cellar.llm.training import count_features, fit_in_task, labelled_sample
from cellar.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_PROBABILITY = 0.5
BUCKETS = 1 << 18
GRAM_SIZES = (3, 5)
VERDICT = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, quality double, kept boolean"

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_CONTINUES = (np.arange(256) & 0xC0) == 0x80


class LinearModel(NamedTuple):
    """``probability = sigmoid(slope * mean(weights[feature]) + offset)``."""

    weights: np.ndarray
    slope: float
    offset: float


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_linear(texts: list[bytes], labels: np.ndarray, epochs: int = 6, rate: float = 0.5) -> LinearModel | None:
    """Stochastic gradient descent with per-weight step sizes; every fifth text calibrates."""
    if len(set(labels.tolist())) < 2:
        return None
    bounds, features, shares = count_features(texts, BUCKETS, GRAM_SIZES)
    weights, seen = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8)
    raw = lambda i: weights[features[bounds[i] : bounds[i + 1]]] @ shares[bounds[i] : bounds[i + 1]]
    calibrating = np.arange(len(texts)) % 5 == 4
    fitting = np.flatnonzero(~calibrating)
    balance = {c: len(labels) / (2 * (labels == c).sum()) for c in (0, 1)}
    rng = np.random.default_rng(7)
    for _ in range(epochs):
        for i in rng.permutation(fitting):
            own = slice(bounds[i], bounds[i + 1])
            slope = balance[labels[i]] * (sigmoid(raw(i)) - labels[i]) * shares[own]
            seen[features[own]] += slope**2
            weights[features[own]] -= rate * slope / np.sqrt(seen[features[own]])
    held = np.flatnonzero(calibrating)
    return LinearModel(weights, *fit_curve(np.array([raw(i) for i in held]), labels[held]))


def fit_curve(raw: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve from raw outputs to probabilities (Newton steps).

    The targets are drawn in slightly from 0 and 1, so separable data stay finite.
    """
    good = labels.sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    inputs, curve = np.stack([raw, np.ones_like(raw)], 1), np.array([1.0, 0.0])
    for _ in range(steps):
        p = sigmoid(inputs @ curve)
        bend = inputs.T @ (inputs * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
        curve = curve - np.linalg.solve(bend, inputs.T @ (p - target))
    return (float(curve[0]), float(curve[1])) if np.isfinite(curve).all() and curve[0] > 0 else (1.0, 0.0)


def text_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each text."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    out = {name: np.zeros(len(texts), dtype=np.int64) for name in names}
    for first, part in slices(texts):
        own = slice(first, first + len(part))
        words = split_words(part)
        data, at = words.data, words.text_starts
        out["n_words"][own] = words.counts
        characters = np.concatenate([[0], np.cumsum(~_CONTINUES[data], dtype=np.int64)])
        out["word_chars"][own] = np.bincount(
            words.texts, characters[words.ends] - characters[words.starts], len(part)
        )
        out["n_symbols"][own] = np.add.reduceat(_IS_SYMBOL[data].astype(np.int64), at)

        ends = np.flatnonzero(data == 10)[: 1 - 8 or None]
        starts = np.concatenate([[0], ends[:-1] + 1])
        with_word = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
        starts, ends = starts[with_word], ends[with_word]
        text = np.searchsorted(at, starts, side="right") - 1
        lines = combine(hash_spans(data, starts, ends), text.astype(np.uint64))
        _, firsts = np.unique(lines, return_index=True)
        out["n_dup_lines"][own] = np.bincount(text, minlength=len(part)) - np.bincount(text[firsts], minlength=len(part))

        hashes, text = words.hashes(), words.texts
        if len(hashes) > 2:
            window = combine(combine(hashes[:-2], hashes[1:-1]), hashes[2:])
            whole = np.flatnonzero(text[:-2] == text[2:])
            window = combine(window[whole], text[whole].astype(np.uint64))
            order = np.argsort(window)
            same = window[order[1:]] == window[order[:-1]]
            twice = np.zeros(len(hashes), dtype=bool)
            at = whole[np.union1d(order[1:][same], order[:-1][same])]
            for k in range(3):
                twice[at + k] = True
            out["n_repeat_words"][own] = np.bincount(text[twice], minlength=len(part))
    return out


def judge_quality(docs: DataFrame, model: LinearModel | None, keep_probability: float = KEEP_PROBABILITY) -> DataFrame:
    """Add the statistics, ``base_failed``, ``quality`` (probability of good) and ``kept`` to every row."""

    def judge(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        texts = text_column(batch, "text")
        out = text_statistics(texts)
        failed = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
        quality = np.ones(len(texts))
        if model is not None:
            sums, counts = feature_sums(texts, model.weights, GRAM_SIZES)
            quality = sigmoid(model.slope * sums / np.maximum(counts, 1) + model.offset)
        return out | {"base_failed": failed, "quality": quality, "kept": ~failed & (quality >= keep_probability)}

    return add_columns(docs, ["text"], judge, VERDICT)


def fit_quality_rules(docs: DataFrame, labels: DataFrame, max_rows: int = 4000) -> LinearModel | None:
    """Fit the classifier on at most ``max_rows`` documents with a ``quality`` label."""
    return fit_in_task(labelled_sample(docs, labels, "quality", max_rows), fit_linear)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality_rules(docs, read_table(spark, tables_dir, "labels"))
    judged = judge_quality(docs.select("doc_id", "text"), model)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
