"""Vectorised text primitives for Arrow batches: words, span hashes, n-gram features.

Texts are UTF-8 bytes.  A word is a maximal run of bytes outside the ASCII
white space ``\\x20`` and ``\\x09-\\x0D``.  Everything here works on a slice of
a batch (see :func:`slices`), so memory follows the slice, not the table.  A
text is never cut: a longer one is a slice of its own, and the arrays made from
it take many times its size, which a task must be able to hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, *range(9, 14)]] = True
PAD = b"\n" * 8
_LONG_SPAN = 256
_LANE_MASK = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_M1, _M2, _M3 = (np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (a multiply-xorshift finaliser)."""
    x = x * _M2
    x ^= x >> np.uint64(29)
    x *= _M3
    x ^= x >> np.uint64(32)
    return x


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of the ordered pair ``(left, right)``."""
    return mix(left * _M1 + right)


def slices(texts: list[bytes], limit: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of consecutive texts of at most ``limit`` bytes (a longer text stands alone)."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, texts[start:]


class Words(NamedTuple):
    """The words of several texts: byte spans in ``data`` and how many each text has."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    text_starts: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        """For each word, the position of its text in the slice."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def join_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end, each followed by a line feed, and where each starts."""
    data = np.frombuffer(b"\n".join(texts) + PAD, dtype=np.uint8)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
    return data, np.cumsum(lengths) - lengths


def split_words(texts: list[bytes], lower: bool = False) -> Words:
    """Find the words of ``texts``; ``lower`` maps A-Z to a-z first."""
    if lower:
        texts = [text.lower() for text in texts]
    data, text_starts = join_texts(texts)
    space = IS_SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[::2], edges[1::2]
    counts = np.diff(np.searchsorted(starts, np.append(text_starts, len(data))))
    return Words(data, starts, ends, counts, text_starts)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal bytes give equal hashes wherever they lie."""
    lanes = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    lengths = ends - starts
    out = lengths.astype(np.uint64) * _M1
    open_ = np.flatnonzero(lengths <= _LONG_SPAN)
    at = starts[open_]
    left = lengths[open_]
    while len(open_):
        lane = lanes[np.minimum(at, len(lanes) - 1)] & _LANE_MASK[np.clip(left, 0, 8)]
        out[open_] = combine(out[open_], lane)
        more = left > 8
        open_, at, left = open_[more], at[more] + 8, left[more] - 8
    for i in np.flatnonzero(lengths > _LONG_SPAN):
        out[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return out


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``[start, start + length)``, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def text_column(batch: pa.RecordBatch | pa.Table, name: str) -> list[bytes]:
    """A text column as UTF-8 bytes, null as empty."""
    column = batch.column(name)
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]


def feature_sums(texts: list[bytes], table: np.ndarray, sizes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Per text: the sum of ``table[feature]`` over its features, and their number."""
    sums, counts = np.zeros(len(texts)), np.zeros(len(texts), dtype=np.int64)
    for first, part in slices(texts):
        for features, owner in text_features(part, len(table), sizes):
            sums[first : first + len(part)] += np.bincount(owner, table[features], len(part))
            counts[first : first + len(part)] += np.bincount(owner, minlength=len(part))
    return sums, counts


def text_features(texts: list[bytes], buckets: int, sizes: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of texts as ``(feature, text)`` arrays, in bounded pieces.

    Features are the words, pairs of neighbouring words in either order (a word
    repeated at once is the same pair for all words) and the words' byte n-grams
    of the given ``sizes``, 8 at most.  An n-gram may take in the white space on either side of its word, so
    beginnings and endings differ from the middle.  ``buckets`` is a power of two.
    """
    shift = np.uint64(64 - int(buckets).bit_length() + 1)
    words = split_words(texts)
    if len(words.starts):
        hashes, text = words.hashes(), words.texts
        yield hashes >> shift, text
        pairs = text[1:] == text[:-1]
        yield mix((hashes[1:] ^ hashes[:-1])[pairs] + _M1) >> shift, text[1:][pairs]
    data = np.concatenate([np.frombuffer(b"\n", np.uint8), words.data])
    data = np.where(IS_SPACE[data], np.uint8(32), data)
    lanes = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    piece = 1 << 19
    for lo in range(0, len(lanes), piece):
        hi = min(lo + piece, len(lanes))
        spaces = np.concatenate([[0], np.cumsum(data[lo : hi + 8] == 32, dtype=np.int32)])
        owner = np.searchsorted(words.text_starts + 1, np.arange(lo, hi) + 1, side="right") - 1
        for size in sizes:
            n = min(hi - lo, len(spaces) - size)
            inner = spaces[size - 1 : size - 1 + n] - spaces[1 : 1 + n]
            keep = np.flatnonzero(inner == 0)
            gram = lanes[lo + keep] & _LANE_MASK[size]
            yield mix(gram * _M1 + np.uint64(size)) >> shift, owner[keep]
