"""Substring de-duplication: removing long word passages seen in an earlier document.

A passage is a window of 50 consecutive words.  A word goes if it lies in a
window whose words also start somewhere in a document with a smaller id.

Comparing all windows would mean one key per word of the corpus.  Instead,
shorter anchors are hashed only where a word's position, modulo a period, lies
in a difference cover: a set whose differences give every remainder.  However
two equal passages are placed, some shift below the period brings both onto
the cover, so they share an anchor inside the passage.  Anchors that occur once
rule out all windows around them; where an anchor recurs, it is extended to the
50-word windows that contain it, and those are compared in full by 64-bit hash:
the smallest id holding each window decides.

Defined results: a null text is empty; rows that repeat an id are one document
for each other, so neither loses words to the other; a null id counts as the
largest.  What is left keeps its own white space.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.llm.arrays import Words, combine, slices, split_words
from cellar.llm.lookup import (
    answer, ask, block_texts, in_blocks, key_ranges, lowest_and_highest, read_answers, recurs, yes_or_no,
)
from cellar.sources.tables import read_table

PASSAGE_WORDS = 50
#: Difference covers by period: the differences of their members give every remainder.
COVERS = {1: (0,), 7: (0, 1, 3), 13: (0, 1, 3, 9), 31: (1, 5, 11, 24, 25, 27)}
REPEATED, EARLIER = 0, 1


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` consecutive items, built from runs of doubled length."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    out, at, run, part = None, 0, 1, hashes
    while True:
        if width & run:
            piece = part[at : at + count]
            out, at = piece if out is None else combine(out, piece), at + run
        if 2 * run > width:
            return out
        part, run = combine(part[:-run], part[run:]), 2 * run


class _Passages:
    """The anchors and windows of a block's texts, for one window length."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.period = max(p for p in COVERS if p == 1 or 8 * p <= 5 * window)
        self.on_cover = np.isin(np.arange(self.period), COVERS[self.period])
        self.anchor = window - self.period + 1

    def anchors(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word positions of the anchors, and their hashes."""
        first = np.cumsum(words.counts) - words.counts
        text = words.texts
        place = np.arange(len(text)) - first[text]
        at = np.flatnonzero(self.on_cover[place % self.period] & (place + self.anchor <= words.counts[text]))
        return at, window_hashes(hashes, self.anchor)[at]

    def ask_anchors(self, block: pa.Table, _: dict) -> tuple[np.ndarray, np.ndarray]:
        """Every anchor once, marked if the block itself holds it in several documents."""
        ids, texts = block_texts(block)
        found, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, part in slices(texts):
            words = split_words(part)
            at, keys = self.anchors(words, words.hashes())
            found.append(keys)
            owner.append(ids[first + words.texts[at]])
        keys, low, high = lowest_and_highest(np.concatenate(found), np.concatenate(owner))
        return keys, (low != high).astype(np.uint8)

    def candidates(self, block: pa.Table, recurring: np.ndarray, known: np.ndarray):
        """By slice: the words, and the start and hash of every window around a recurring anchor."""
        _, texts = block_texts(block)
        for first, part in slices(texts):
            words = split_words(part)
            hashes = words.hashes()
            at, keys = self.anchors(words, hashes)
            hits = at[recurring[np.searchsorted(known, keys)]] if len(keys) else at
            edges = np.zeros(len(hashes) + self.window + 1, dtype=np.int64)
            np.add.at(edges, np.maximum(hits + self.anchor - self.window, 0), 1)
            np.add.at(edges, hits + 1, -1)
            text = words.texts
            last = len(hashes) - self.window + 1
            starts = np.flatnonzero(np.cumsum(edges)[: max(last, 0)] > 0)
            starts = starts[text[starts] == text[starts + self.window - 1]]
            yield first, part, words, starts, window_hashes(hashes, self.window)[starts]


def _held_earlier(_: np.ndarray, ids: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Whether another block holds the key in a document before all of this block's."""
    lowest = np.full(group.max() + 1, ids.max())
    np.minimum.at(lowest, group, ids)
    return lowest[group] < ids


def remove_repeated_passages(docs: DataFrame, window: int = PASSAGE_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, plus ``n_words`` and ``n_removed``."""
    passages, buckets, rows = _Passages(window), key_ranges(docs), in_blocks(docs)

    def ask_windows(block: pa.Table, answers: dict) -> tuple[np.ndarray, np.ndarray]:
        ids, _ = block_texts(block)
        anchors, _ = passages.ask_anchors(block, {})
        recurring = yes_or_no(answers.get(REPEATED), anchors, buckets)
        found, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, _, words, starts, keys in passages.candidates(block, recurring, anchors):
            found.append(keys)
            owner.append(ids[first + words.texts[starts]])
        keys, low, _ = lowest_and_highest(np.concatenate(found), np.concatenate(owner))
        return keys, low

    names = [f"_c{i}" for i, c in enumerate(docs.columns) if c != "text"]
    made = T.StructType.fromDDL("_text string, _words long, _removed long")
    schema = T.StructType([*(f for f in rows.schema if f.name in names), *made])

    def cut(block: pa.Table, known: pa.Table) -> pa.Table:
        answers = read_answers(known)
        ids, texts = block_texts(block)
        anchors, _ = passages.ask_anchors(block, {})
        recurring = yes_or_no(answers.get(REPEATED), anchors, buckets)
        keys, lowest = ask_windows(block, answers)
        earlier = yes_or_no(answers.get(EARLIER), keys, buckets)
        kept, counts, removed = list(texts), np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for first, part, words, starts, found in passages.candidates(block, recurring, anchors):
            at = np.searchsorted(keys, found)
            seen = starts[earlier[at] | (lowest[at] < ids[first + words.texts[starts]])] if len(found) else starts
            edges = np.bincount(seen, minlength=len(words.starts) + 1) - np.bincount(seen + window, minlength=len(words.starts) + 1)
            gone = np.cumsum(edges)[: len(words.starts)] > 0
            counts[first : first + len(part)] = words.counts
            removed[first : first + len(part)] = np.bincount(words.texts[gone], minlength=len(part))
            for i in np.flatnonzero(removed[first : first + len(part)]).tolist():
                kept[first + i] = cut_words(part[i], words, i, gone)
        columns = [block.column(n) for n in names]
        return pa.Table.from_arrays([*columns, pa.array([t.decode() for t in kept], pa.string()), pa.array(counts), pa.array(removed)], names=schema.names)

    recurring = answer(ask(rows, buckets, passages.ask_anchors), REPEATED, recurs, np.uint8)
    held = answer(ask(rows, buckets, ask_windows, recurring), EARLIER, _held_earlier, np.int64)
    out = rows.groupBy("_block").cogroup(recurring.union(held).groupBy("block")).applyInArrow(cut, schema)
    ordered = [F.col("_text" if c == "text" else f"_c{i}").alias(c) for i, c in enumerate(docs.columns) if c not in ("n_words", "n_removed")]
    return out.select(*ordered, F.col("_words").alias("n_words"), F.col("_removed").alias("n_removed"))


def cut_words(text: bytes, words: Words, index: int, gone: np.ndarray) -> bytes:
    """``text``, the slice's ``index``-th, without its words marked in ``gone`` and the space after them."""
    first, count = words.counts[:index].sum(), words.counts[index]
    gone = gone[first : first + count]
    starts = np.append(words.starts[first : first + count] - words.text_starts[index], len(text))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    pieces, at = [], 0
    for lo, hi in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        pieces.append(text[at : starts[lo]])
        at = starts[hi]
    return b"".join([*pieces, text[at:]])


def passage_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to passages of earlier ones, and a digest of the words it keeps."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.array_join(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""), " ")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256")
    )
