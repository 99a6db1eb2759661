"""Licence scans: which documents carry a licence notice, and which one.

Texts are normalised (lower case, punctuation as space) and compared with
licence templates by the Dice coefficient of their word pairs: twice the shared
pairs over all pairs of both.  Compared are a text, each of its paragraphs and
lines, and every run of words as long as the template, so a notice is found
wherever it stands.  Only where enough pairs of a template lie close together
is the coefficient computed.  A licence's bare name is a notice only where it
fills a line, paragraph or text.

Licences with nearly equal notices, such as two versions of one, are told apart
by the pairs that only one of them has: a passage must hold more than half.

Defined results: a null or empty text has no licence; repeated rows get the
same answer; of several notices the one that shares most pairs with its
template is reported, then the more similar one, then the first by name.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cellar.llm.arrays import Words, combine, slices, split_words, text_column
from cellar.llm.frames import add_columns
from cellar.llm.license_templates import all_notices
from cellar.sources.tables import read_table

LEAST_DICE = 0.8
#: Licence notices as they stand in texts, by SPDX identifier, and headings that count as whole lines only.
TEMPLATES, HEADINGS = all_notices()

_KEPT = bytes(range(48, 58)) + bytes(range(97, 123)) + bytes(range(128, 256)) + b"\n"
_PLAIN = bytes(c if c in _KEPT else 32 for c in bytes(range(256)).lower())


def normalise(text: bytes) -> bytes:
    return text.translate(_PLAIN)


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each word's pair with the next one, and whether both are of one text."""
    hashes, text = words.hashes(), words.texts
    return combine(hashes[:-1], hashes[1:]), text[1:] == text[:-1]


class Hit(NamedTuple):
    """A notice; of two, the one that sorts first counts."""

    minus_shared: int
    minus_dice: float
    name: str


class LicenceScanner:
    """Compares passages and runs of words with templates, by numbered word pairs."""

    def __init__(self, templates: dict[str, list[str]], headings: dict[str, list[str]], least: float) -> None:
        self.least = least
        every = [(name, text) for kind in (templates, headings) for name, texts in kind.items() for text in texts]
        self.names = [name for name, _ in every]
        self.heading = np.arange(len(every)) >= sum(map(len, templates.values()))
        words = split_words([normalise(text.encode()) for _, text in every])
        pairs, whole = _pairs(words)
        self.keys, number = np.unique(pairs[whole], return_inverse=True)
        self.held = np.zeros((len(self.names), len(self.keys)), dtype=np.int16)
        np.add.at(self.held, (words.texts[1:][whole], number), 1)
        self.sizes = self.held.sum(1, dtype=np.int64)
        self.known = np.zeros(1 << 20, dtype=bool)
        self.known[self.keys >> np.uint64(44)] = True
        self.marks: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _marks(self, template: int) -> tuple[np.ndarray, np.ndarray]:
        """A template's pairs, and for each similar template of another licence, which of them that one lacks."""
        if template not in self.marks:
            own = np.flatnonzero(self.held[template])
            others = self.held[:, own]
            shared = np.minimum(others, self.held[template, own]).sum(1)
            alike = 2 * shared >= self.least * (self.sizes + self.sizes[template])
            alike &= np.array([name != self.names[template] for name in self.names])
            self.marks[template] = own, others[alike] == 0
        return self.marks[template]

    def _is_told_apart(self, template: int, numbers: np.ndarray) -> bool:
        own, lacking = self._marks(template)
        found = (lacking & np.isin(own, numbers)).sum(1)
        return bool(np.all((2 * found > lacking.sum(1)) | ~lacking.any(1)))

    def compare(self, numbers: np.ndarray, size: int, among: np.ndarray | slice = slice(None)) -> Hit | None:
        """The best notice in a passage of ``size`` pairs, of which ``numbers`` are in templates."""
        some, counts = np.unique(numbers, return_counts=True)
        shared = np.minimum(self.held[among][:, some], counts).sum(1)
        score = 2 * shared / (self.sizes[among] + size)
        place = np.arange(len(self.names))[among]
        enough = score >= np.where(self.heading[among], 1, self.least)
        hits = sorted((Hit(-int(shared[i]), -float(score[i]), self.names[place[i]]), int(place[i])) for i in np.flatnonzero(enough))
        return next((hit for hit, template in hits if self._is_told_apart(template, some)), None)

    def scan(self, texts: list[bytes]) -> list[tuple[str | None, float, int]]:
        """Each normalised text's licence, its coefficient, and how many lines hold a notice."""
        out: list[tuple[str | None, float, int]] = [(None, 0.0, 0)] * len(texts)
        words = split_words(texts)
        if len(words.starts) < 2:
            return out
        pairs, whole = _pairs(words)
        at = np.flatnonzero(self.known[pairs >> np.uint64(44)] & whole)
        number = np.minimum(np.searchsorted(self.keys, pairs[at]), len(self.keys) - 1)
        exact = self.keys[number] == pairs[at]
        at, number = at[exact], number[exact]
        text, line = words.texts, np.cumsum(words.data == 10)[words.starts]
        best: dict[int, Hit] = {}
        lines: dict[int, set[int]] = defaultdict(set)

        def note(first: int, last: int, hit: Hit | None) -> None:
            if hit:
                owner = int(text[first])
                best[owner] = min(hit, best.get(owner, hit))
                if line[first] == line[last]:
                    lines[owner].add(int(line[first]))

        for first, last in self._passages(text, line, at):
            lo, hi = np.searchsorted(at, [first, last])
            note(first, last, self.compare(number[lo:hi], last - first))
        ends = np.cumsum(words.counts) - 1
        for template, first in self._runs(text, at, number):
            last = min(first + int(self.sizes[template]), int(ends[text[first]]))
            lo, hi = np.searchsorted(at, [first, last])
            note(first, last, self.compare(number[lo:hi], int(self.sizes[template]), np.array([template])))
        for owner, hit in best.items():
            out[owner] = hit.name, -hit.minus_dice, len(lines[owner])
        return out

    def _passages(self, text: np.ndarray, line: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int]]:
        """First and last word of the texts, paragraphs and lines with enough pairs that templates hold."""
        other, step = text[1:] != text[:-1], np.diff(line)
        spans = []
        for new in (other, other | (step > 1), other | (step > 0)):
            edges = np.flatnonzero(new)
            spans.append(np.stack([np.append(0, edges + 1), np.append(edges, len(text) - 1)]))
        first, last = np.unique(np.concatenate(spans, axis=1), axis=1)
        hits = np.searchsorted(at, last) - np.searchsorted(at, first)
        # A template shares no more pairs than it has, so this many are needed whatever its size.
        enough = (last > first) & (hits * (2 - self.least) >= self.least * (last - first))
        return zip(first[enough].tolist(), last[enough].tolist(), strict=True)

    def _runs(self, text: np.ndarray, at: np.ndarray, number: np.ndarray) -> Iterator[tuple[int, int]]:
        """Templates, and words where a run as long as the template has enough of its pairs.

        A run that starts between matching pairs shares no more than the one
        that starts at the next of them.
        """
        within = self.held[:, np.unique(number)].sum(1) >= self.least * self.sizes
        for template in np.flatnonzero(within & (self.sizes > 0) & ~self.heading).tolist():
            size = int(self.sizes[template])
            need = math.ceil(self.least * size - 1e-9)
            own = at[self.held[template, number] > 0]
            first, last = own[: max(len(own) - need + 1, 0)], own[need - 1 :]
            for start in first[(last - first < size) & (text[last] == text[first])].tolist():
                yield template, start


@cache
def _scanner(fixed: tuple[tuple[tuple[str, tuple[str, ...]], ...], ...], least: float) -> LicenceScanner:
    return LicenceScanner(*({name: list(texts) for name, texts in kind} for kind in fixed), least)


def scan_licenses(
    docs: DataFrame,
    templates: dict[str, list[str]] = TEMPLATES,
    least: float = LEAST_DICE,
    headings: dict[str, list[str]] = HEADINGS,
) -> DataFrame:
    """Add ``license`` (null: none), its ``dice`` coefficient and ``n_notices`` (lines) to every row."""

    fixed = tuple(tuple((name, tuple(texts)) for name, texts in kind.items()) for kind in (templates, headings))

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        scanner = _scanner(fixed, least)
        found = [hit for _, part in slices([normalise(t) for t in text_column(batch, "text")]) for hit in scanner.scan(part)]
        names, scores, lines = zip(*found, strict=True) if found else ([], [], [])
        return {"license": pa.array(names, pa.string()), "dice": pa.array(scores, pa.float64()), "n_notices": pa.array(lines, pa.int32())}

    return add_columns(docs, ["text"], run, "license string, dice double, n_notices int")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's licence notice, if it has one."""
    docs = read_table(spark, tables_dir, "documents")
    return scan_licenses(docs.select("doc_id", "text")).select("doc_id", "license", "dice", "n_notices")
