"""Periodic runs: stretches of a text that repeat the same few words again and again.

A run is a stretch of consecutive words in which words one period apart are
identical, and which no neighbouring word continues.  Runs are found document
by document, whatever their length, in time that is nearly linear:

1. *Common extensions.*  How far two places of a text go on alike is answered
   from suffixes that start at the positions of a difference cover only.  Any
   two places reach a pair of such positions after a few words, which are
   compared one by one; from there a sparse table of range minima over the
   sorted suffixes' common prefixes gives the rest.
2. *Harmonic grid.*  A run of period ``q`` that is long enough contains one of
   the grid positions ``0, s, 2s, ...`` with ``s`` growing with ``q``.  Each is
   compared with the word a period later; where they match, the extensions to
   both sides are the run.

Defined results: a null, empty or blank text has no words and no runs; repeated
rows get equal results; columns that clash with the added ones are replaced.  A
text is held whole, in arrays of about a hundred bytes a word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.arrays import combine, ranges, slices, text_column
from cellar.llm.frames import add_columns

MIN_WORDS = 24
MIN_REPEATS = 3
# A perfect difference cover: every distance modulo 13 lies between two of these residues.
COVER = (0, 1, 3, 9)
MODULUS = 13
_PAIRS_AT_ONCE = 1 << 20


class Runs(NamedTuple):
    """Runs in order of start, then period; ``starts`` count from the first word given."""

    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray


class CommonExtensions:
    """How many words two positions of ``words`` have in common from there on.

    The last word must occur nowhere else, so that extensions end before it.
    """

    def __init__(self, words: np.ndarray) -> None:
        self._words = words
        covered = np.isin(np.arange(MODULUS), COVER)
        residues = np.arange(MODULUS)
        both = covered[(residues[:, None, None] + residues) % MODULUS] & covered[(residues[None, :, None] + residues) % MODULUS]
        self._ahead = both.argmax(axis=2)
        places = np.flatnonzero(covered[np.arange(len(words)) % MODULUS])
        self._slot = np.zeros(len(words), dtype=np.int64)
        self._slot[places] = np.arange(len(places))
        self._sort(places)

    def _sort(self, places: np.ndarray) -> None:
        """Sort the covered suffixes block by block of ``MODULUS`` words, doubling the sorted length."""
        padded = np.concatenate([self._words, np.full(MODULUS, -1)]).astype(np.uint64)
        blocks = np.zeros(len(places), dtype=np.uint64)
        for ahead in range(MODULUS):
            blocks = combine(blocks, padded[places + ahead])
        _, group, sizes = np.unique(blocks, return_inverse=True, return_counts=True)
        rank = (np.cumsum(sizes) - sizes)[group]
        levels, reach = [rank], MODULUS
        while True:
            open_ = np.flatnonzero(np.bincount(rank, minlength=len(rank))[rank] > 1)
            if not len(open_):
                break
            later = rank[self._slot[places[open_] + reach]]
            order = np.lexsort((later, rank[open_]))
            first, second = rank[open_][order], later[order]
            at = np.arange(len(order))
            new_group = np.concatenate([[True], first[1:] != first[:-1]])
            new_part = new_group | np.concatenate([[True], second[1:] != second[:-1]])
            into_group = np.maximum.accumulate(np.where(new_part, at, 0)) - np.maximum.accumulate(np.where(new_group, at, 0))
            rank = rank.copy()
            rank[open_[order]] = first + into_group
            levels.append(rank)
            reach *= 2
        self._rank = rank
        self._minima = self._range_minima(places, levels)

    def _range_minima(self, places: np.ndarray, levels: list[np.ndarray]) -> list[np.ndarray]:
        """Common words of neighbours in sorted order, and their minima over 2, 4, 8, ... neighbours."""
        suffixes = np.argsort(self._rank)
        left, right = places[suffixes[:-1]], places[suffixes[1:]]
        common = np.zeros(len(left), dtype=np.int64)
        for level in range(len(levels) - 1, -1, -1):
            alike = np.flatnonzero(levels[level][self._slot[left + common]] == levels[level][self._slot[right + common]])
            common[alike] += MODULUS << level
        table = [common]
        while 2 << len(table) - 1 <= len(common):
            half = 1 << len(table) - 1
            table.append(np.minimum(table[-1][:-half], table[-1][half:]))
        return table

    def _compare(self, left: np.ndarray, right: np.ndarray, known: np.ndarray, until: np.ndarray) -> np.ndarray:
        """Extend ``known`` common words one by one, up to ``until``."""
        known, open_ = known.copy(), np.flatnonzero(known < until)
        while len(open_):
            here = known[open_]
            open_ = open_[self._words[left[open_] + here] == self._words[right[open_] + here]]
            known[open_] += 1
            open_ = open_[known[open_] < until[open_]]
        return known

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The number of common words from each of two different positions on."""
        ahead = self._ahead[left % MODULUS, right % MODULUS]
        known = self._compare(left, right, np.zeros(len(left), dtype=np.int64), ahead)
        met = np.flatnonzero(known == ahead)
        ranks = [self._rank[self._slot[side[met] + ahead[met]]] for side in (left, right)]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        size = np.frexp((high - low).astype(float))[1] - 1
        for level, minima in enumerate(self._minima):
            here = np.flatnonzero(size == level)
            known[met[here]] += np.minimum(minima[low[here]], minima[high[here] - (1 << level)])
        known[met] = self._compare(left[met], right[met], known[met], known[met] + MODULUS)
        return known


def _grid(words: int, longest: int, min_words: int, min_repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grid positions and periods up to ``longest``, in bounded pieces."""
    periods = np.arange(1, min(longest, words - 1) + 1)
    steps = np.maximum(min_words - periods, (min_repeats - 1) * periods)
    counts = -(-(words - periods) // steps)
    pieces = np.cumsum(counts) // _PAIRS_AT_ONCE
    for part in np.split(np.arange(len(periods)), np.flatnonzero(np.diff(pieces)) + 1):
        yield ranges(np.zeros(len(part), dtype=np.int64), counts[part]) * np.repeat(steps[part], counts[part]), np.repeat(periods[part], counts[part])


def find_runs(words: np.ndarray, longest: int, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> Runs:
    """All runs of at least ``min_words`` words and ``min_repeats`` (2 or more) periods of at most ``longest`` words.

    ``words`` are numbers; the first and the last must occur nowhere else.
    """
    found = [
        np.stack([at[same], period[same]])
        for at, period in _grid(len(words), longest, min_words, min_repeats)
        for same in [np.flatnonzero(words[at] == words[at + period])]
    ]
    at, periods = np.concatenate([np.zeros((2, 0), dtype=np.int64), *found], axis=1)
    if not len(at):
        return Runs(at, at, periods)
    after = CommonExtensions(words)(at, at + periods)
    last = len(words) - 1
    before = CommonExtensions(words[::-1])(last - at + 1, last - at - periods + 1)
    starts, lengths = at - before, before + after + periods
    long = np.flatnonzero(lengths >= np.maximum(min_words, min_repeats * periods))
    # A run also shows under every multiple of its period: the smallest counts.
    order = long[np.lexsort((periods[long], lengths[long], starts[long]))]
    same = (np.diff(starts[order], prepend=-1) == 0) & (np.diff(lengths[order], prepend=-1) == 0)
    order = order[~same]
    order = order[np.lexsort((periods[order], starts[order]))]
    return Runs(starts[order], lengths[order], periods[order])


def _runs_of_texts(texts: list[bytes], min_words: int, min_repeats: int) -> tuple[list[np.ndarray], list[bytes], np.ndarray]:
    """Of each text: runs as rows ``start, length, period``; its words without the repeats; its number of words."""
    split = [text.split() for text in texts]
    sizes = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
    numbers = defaultdict(count(len(split) + 1).__next__)
    # Texts stand one after the other, with numbers of their own before, between and after them.
    words = np.zeros(sizes.sum() + len(split) + 1, dtype=np.int64)
    firsts = np.cumsum(sizes + 1) - sizes
    words[np.append(firsts - 1, len(words) - 1)] = np.arange(len(split) + 1)
    for first, own in zip(firsts.tolist(), split, strict=True):
        words[first : first + len(own)] = np.fromiter(map(numbers.__getitem__, own), dtype=np.int64, count=len(own))
    runs = find_runs(words, int(sizes.max(initial=0)) // min_repeats, min_words, min_repeats)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs.starts + runs.periods, 1)
    np.add.at(change, runs.starts + runs.lengths, -1)
    kept = np.cumsum(change) == 0
    owner = np.searchsorted(firsts, runs.starts, side="right") - 1
    table = np.stack([runs.starts - firsts[owner], runs.lengths, runs.periods], axis=1)
    by_text = np.split(table, np.searchsorted(owner, np.arange(1, len(split))))
    left = [
        b" ".join(compress(own, kept[first : first + len(own)].tolist()) if len(own_runs) else own)
        for first, own, own_runs in zip(firsts.tolist(), split, by_text, strict=True)
    ]
    return by_text, left, sizes


def add_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Append ``n_words``, the ``runs`` of each ``text`` and its ``collapsed`` text.

    Runs have a ``start`` (word number from 0), ``length`` and ``period``, and
    stand in order of start, then period.  The collapsed text holds, joined by
    single spaces, all words but those after a run's first period.
    """

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        runs, collapsed, n_words = [], [], [np.zeros(0, dtype=np.int64)]
        for _, part in slices(text_column(batch, "text")):
            found, left, sizes = _runs_of_texts(part, min_words, min_repeats)
            runs += found
            collapsed += left
            n_words.append(sizes)
        table = np.concatenate([np.zeros((0, 3), dtype=np.int64), *runs])
        offsets = np.cumsum([0, *map(len, runs)]).astype(np.int32)
        items = pa.StructArray.from_arrays([pa.array(c) for c in table.T.copy()], names=["start", "length", "period"])
        return {
            "n_words": np.concatenate(n_words),
            "runs": pa.ListArray.from_arrays(pa.array(offsets), items),
            "collapsed": pa.array(collapsed, pa.string()),
        }

    return add_columns(docs, ["text"], run, "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def most_repeated(runs: Column) -> Column:
    """The run with the most periods, exactly compared; the first of equal ones, null if there is none."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.aggregate(runs, F.try_element_at(runs, F.lit(1)), lambda best, run: F.when(more(run, best), run).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: its number of runs, the most repeated one, and digests of all runs and of what is left."""
    found = add_runs(docs.select("doc_id", "text"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.withColumn("best", most_repeated(F.col("runs")))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"best.{name}").alias(name) for name in ("start", "length", "period")),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )
