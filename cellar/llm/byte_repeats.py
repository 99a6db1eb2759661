"""Suffix-array de-duplication: removing long byte strings seen in an earlier document.

A byte goes if it lies in a 50-byte string that also starts somewhere in a
document with a smaller id.  Equal strings are found in a suffix index of many
texts (see :mod:`cellar.llm.suffix_index`).

The corpus is cut into collections that fit a task.  Every 50-byte window goes
to the collection of its minimizer, the smallest hash among its 16-byte
substrings, so equal windows meet wherever they come from; neighbouring windows
with one minimizer travel as one short string.  Minimizers that occur in one
document only are ruled out first.  In a collection's index, suffixes that
share 50 bytes or more stand together, and the smallest id among them tells
which of their windows an earlier document holds.

Defined results: a null text is empty; rows that repeat an id are one document
for each other, so neither loses bytes to the other; a null id counts as the
largest.  What is left is bytes, as a cut can fall inside a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellar.llm.arrays import combine, hash_spans, join_texts, mix, ranges, slices
from cellar.llm.lookup import (
    answer, answer_bucket, ask, block_texts, from_planes, in_blocks, key_ranges, lowest_and_highest, numbers, planes,
    read_answers, recurs, yes_or_no,
)
from cellar.llm.suffix_index import collection_index, suffix_places
from cellar.sources.tables import read_table

REPEAT_BYTES = 50
SEED_BYTES = 16
REPEATED, HELD_EARLIER = 0, 1
_MOST_WINDOWS = 64  # in one string, so that an answer is one bit each
_COLLECTION_STRINGS = 1 << 10  # indexed together, so that its arrays stay in the processor's cache; more if they share a minimizer


class Strings(NamedTuple):
    """Stretches of windows with one minimizer, in a slice's joined texts."""

    data: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray
    texts: np.ndarray
    text_starts: np.ndarray


def running(reduce: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``reduce`` over every ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values, done = reduce(values[:-done], values[done:]), 2 * done
    more = width - done
    return reduce(values[:-more], values[more:]) if more else values


def minimizer_strings(texts: list[bytes], length: int = REPEAT_BYTES) -> Strings:
    """Cut texts into the strings that travel together."""
    data, text_starts = join_texts(texts)
    lanes = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,)).copy()
    seeds = combine(lanes[:-8], lanes[8:]) if len(lanes) > 8 else lanes[:0]
    if len(seeds) < length - SEED_BYTES + 1:
        none = np.zeros(0, np.int64)
        return Strings(data, none, none, none.astype(np.uint64), none, text_starts)
    least = running(np.minimum, seeds, length - SEED_BYTES + 1)
    sizes = np.diff(np.append(text_starts, text_starts[-1] + len(texts[-1]) + 1)) - 1
    whole = np.flatnonzero(sizes >= length)
    opens = np.concatenate([[True], least[1:] != least[:-1]])
    opens[text_starts[whole]] = True
    last = text_starts + sizes - length + 1  # where a text's windows end
    starts = np.flatnonzero(opens)
    text = np.searchsorted(text_starts, starts, side="right") - 1
    inside = starts < last[text]
    ends = np.minimum(np.append(starts[1:], len(data)), last[text])
    starts, ends, text = starts[inside], ends[inside], text[inside]
    # Only periodic text has longer stretches than one minimizer reaches.
    most = min(length - SEED_BYTES + 1, _MOST_WINDOWS)
    parts = -(-(ends - starts) // most)
    step = (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)) * most
    begin = np.repeat(starts, parts) + step
    windows = np.minimum(np.repeat(ends, parts) - begin, most)
    return Strings(data, begin, windows, mix(least[begin] + np.uint64(1)), np.repeat(text, parts), text_starts)


def collection_bounds(keys: np.ndarray, size: int = _COLLECTION_STRINGS) -> np.ndarray:
    """Where to cut ascending ``keys`` into runs of about ``size``, never between equal ones."""
    bounds = np.unique(np.searchsorted(keys, keys[size::size]))
    return bounds[bounds > 0]


class _Repeats:
    """What a block asks about its strings, for one length of repeats."""

    def __init__(self, length: int, buckets: int) -> None:
        self.length, self.buckets = length, buckets

    def cut_up(self, block: pa.Table) -> list[tuple[int, list[bytes], Strings]]:
        return [(first, part, minimizer_strings(part, self.length)) for first, part in slices(block_texts(block)[1])]

    def ask_minimizers(self, block: pa.Table, _: dict) -> tuple[np.ndarray, np.ndarray]:
        return self.minimizers(block_texts(block)[0], self.cut_up(block))

    def minimizers(self, ids: np.ndarray, cuts: list[tuple[int, list[bytes], Strings]]) -> tuple[np.ndarray, np.ndarray]:
        """The block's minimizers, and whether several of its documents have each."""
        found, owner = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for first, _, strings in cuts:
            found.append(strings.keys)
            owner.append(ids[first + strings.texts])
        keys, low, high = lowest_and_highest(np.concatenate(found), np.concatenate(owner))
        return keys, (low != high).astype(np.uint8)

    def candidates(self, block: pa.Table, answers: dict) -> list[tuple[int, list[bytes], Strings, np.ndarray]]:
        """By slice: the strings whose minimizer recurs, and a hash of each."""
        cuts = self.cut_up(block)
        minimizers, _ = self.minimizers(block_texts(block)[0], cuts)
        recurring = yes_or_no(answers.get(REPEATED), minimizers, self.buckets)
        out = []
        for first, part, s in cuts:
            kept = np.flatnonzero(recurring[np.searchsorted(minimizers, s.keys)]) if len(s.keys) else s.texts
            s = Strings(s.data, s.starts[kept], s.windows[kept], s.keys[kept], s.texts[kept], s.text_starts)
            out.append((first, part, s, hash_spans(s.data, s.starts, s.starts + s.windows + self.length - 1)))
        return out

    def distinct(self, block: pa.Table, candidates: list[tuple[int, list[bytes], Strings, np.ndarray]], with_bytes: bool):
        """The block's different strings by key: keys, hashes, smallest ids and, if wanted, the bytes."""
        ids, _ = block_texts(block)
        keys, hashes, owner, spans = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], []
        sizes, data, before = [np.zeros(0, np.int64)], [np.zeros(0, np.uint8)], 0
        spans.append(np.zeros(0, np.int64))
        for first, _, s, hashed in candidates:
            keys.append(s.keys)
            hashes.append(hashed)
            owner.append(ids[first + s.texts])
            spans.append(before + s.starts)
            sizes.append(s.windows + self.length - 1)
            if with_bytes:
                data.append(s.data)
                before += len(s.data)
        keys, hashes, owner = map(np.concatenate, (keys, hashes, owner))
        order = np.lexsort((owner, hashes, keys))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (keys[order[1:]] != keys[order[:-1]]) | (hashes[order[1:]] != hashes[order[:-1]])
        one = order[new]
        return keys[one], hashes[one], owner[one], np.concatenate(data), np.concatenate(spans)[one], np.concatenate(sizes)[one]

    def ask_strings(self, block: pa.Table, answers: dict):
        keys, _, lowest, data, starts, sizes = self.distinct(block, self.candidates(block, answers), True)

        def pack(lo: int, hi: int) -> bytes:
            text = data[ranges(starts[lo:hi], sizes[lo:hi])]
            return planes(lowest[lo:hi]) + sizes[lo:hi].astype(np.uint8).tobytes() + text.tobytes()

        return keys, pack

    def held_earlier(self, keys: list[bytes], values: list[bytes]) -> list[bytes]:
        """For each string of each block, a bit for each window that a document before the block's first holds."""
        counts = [len(k) // 8 for k in keys]
        ids = np.concatenate([from_planes(v[: 8 * n], np.int64) for v, n in zip(values, counts, strict=True)])
        sizes = np.concatenate([np.frombuffer(v, np.uint8, n, 8 * n) for v, n in zip(values, counts, strict=True)]).astype(np.int64)
        data = np.frombuffer(b"".join([v[9 * n :] for v, n in zip(values, counts, strict=True)] + [b"\0" * 8]), np.uint8)
        starts = np.cumsum(sizes) - sizes
        _, one, copy_of = np.unique(hash_spans(data, starts, starts + sizes), return_index=True, return_inverse=True)
        lowest = np.full(len(one), np.iinfo(np.int64).max)
        np.minimum.at(lowest, copy_of, ids)
        minimizers = np.concatenate([np.frombuffer(k, np.uint64) for k in keys])[one]
        order = np.argsort(minimizers, kind="stable")
        earliest = np.empty((int(sizes.max()) - self.length + 1, len(one)), dtype=np.int64)
        for own in np.split(order, collection_bounds(minimizers[order])):
            data_of = data[ranges(starts[one[own]], sizes[one[own]])]
            found = self.earliest_holders(data_of, np.cumsum(sizes[one[own]]) - sizes[one[own]], sizes[one[own]], lowest[own])
            earliest[: len(found), own] = found
        bits = np.zeros(len(ids), dtype=np.uint64)
        windows = sizes - self.length + 1
        for k in range(len(earliest)):
            bits |= ((earliest[k, copy_of] < ids) & (k < windows)).astype(np.uint64) << np.uint64(k)
        return [planes(part) for part in np.split(bits, np.cumsum(counts)[:-1])]

    def earliest_holders(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Row ``k``: the smallest id holding the ``k``-th window of each string."""
        transform, common = collection_index(data, starts, sizes)
        places = suffix_places(transform, sizes)
        group = np.cumsum(common < self.length)
        lowest = np.full(group[-1] + 1, np.iinfo(np.int64).max)
        windows = sizes - self.length + 1
        for k in range(int(windows.max())):
            own = np.flatnonzero(windows > k)
            np.minimum.at(lowest, group[places[sizes[own] - k, own]], ids[own])
        out = np.full((int(windows.max()), len(starts)), np.iinfo(np.int64).max)
        for k in range(len(out)):
            own = np.flatnonzero(windows > k)
            out[k, own] = lowest[group[places[sizes[own] - k, own]]]
        return out

    def removed_bytes(self, block: pa.Table, answers: dict) -> Iterator[tuple[int, list[bytes], np.ndarray, np.ndarray]]:
        """By slice: which bytes of its joined texts go."""
        ids, _ = block_texts(block)
        candidates = self.candidates(block, answers)
        keys, hashes, lowest, *_ = self.distinct(block, candidates, False)
        bits, names = numbers(answers.get(HELD_EARLIER), np.uint64), combine(keys, hashes)
        order = np.argsort(names)
        for first, part, s, hashed in candidates:
            gone = np.zeros(len(s.data) + 1, dtype=np.int32)
            if len(s.starts):
                mine = order[np.searchsorted(names[order], combine(s.keys, hashed))]
                seen = np.where(lowest[mine] < ids[first + s.texts], ~np.uint64(0), bits[mine])
                at, step = ranges(s.starts, s.windows), ranges(np.zeros_like(s.starts), s.windows)
                at = at[(np.repeat(seen, s.windows) >> step.astype(np.uint64) & np.uint64(1)).astype(bool)]
                gone[at] += 1  # windows are cut once, so no place comes twice
                gone[at + self.length] -= 1
            yield first, part, np.cumsum(gone[:-1]) > 0, s.text_starts


def remove_repeated_bytes(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """``docs`` with what is left of each text as ``kept`` (binary) in its place, and three counts."""
    rows = in_blocks(docs)
    repeats = _Repeats(length, key_ranges(docs))
    names = [f"_c{i}" for i, c in enumerate(docs.columns) if c != "text"]
    made = T.StructType.fromDDL("kept binary, n_bytes long, n_removed long, n_spans long")
    schema = T.StructType([*(f for f in rows.schema if f.name in names), *made])

    def cut(block: pa.Table, known: pa.Table) -> pa.Table:
        kept, counts = [], []
        for _, part, gone, text_starts in repeats.removed_bytes(block, read_answers(known)):
            for text, start in zip(part, text_starts.tolist(), strict=True):
                own = gone[start : start + len(text)]
                removed = int(own.sum())
                spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()) if removed else 0
                kept.append(np.frombuffer(text, np.uint8)[~own].tobytes() if removed else text)
                counts.append((len(text), removed, spans))
        sums = [pa.array([c[i] for c in counts], pa.int64()) for i in range(3)]
        return pa.Table.from_arrays([*(block.column(n) for n in names), pa.array(kept, pa.binary()), *sums], names=schema.names)

    recurring = answer(ask(rows, repeats.buckets, repeats.ask_minimizers), REPEATED, recurs, np.uint8)
    held = answer_bucket(ask(rows, repeats.buckets, repeats.ask_strings, recurring), HELD_EARLIER, repeats.held_earlier)
    out = rows.groupBy("_block").cogroup(recurring.union(held).groupBy("block")).applyInArrow(cut, schema)
    others = [F.col(f"_c{i}").alias(c) for i, c in enumerate(docs.columns) if c != "text" and c not in made.names]
    return out.select(*others, *made.names)


def byte_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to strings of earlier ones, and a digest of the bytes it keeps."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
