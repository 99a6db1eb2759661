"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often each occurs.  For every sample
and word, gamma and uniform numbers drawn from a hash of the word turn its
weight into a level and a priority; the word with the least priority, together
with its level, is the text's sample.  Two texts draw the same sample with a
probability equal to their generalised Jaccard similarity: the sum of the
smaller weights over the sum of the larger ones.  The share of equal samples in
two fingerprints estimates it, with a standard error of at most 1/32.

Defined results: texts with the same words as often each have equal
fingerprints; null, empty and blank texts have that of no words, all zeros.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.arrays import combine, mix, slices, split_words, text_column
from cellar.llm.frames import add_columns

SAMPLES = 256
_DIGITS = 4  # hexadecimal digits for each sample
_REMEMBERED = 1 << 16  # weighted words whose samples are kept at a time: a kilobyte each


def sample_words(words: np.ndarray, weights: np.ndarray, samples: int = SAMPLES) -> np.ndarray:
    """Per weighted word, a row with its priority (upper 16 bits, ascending) and a 16-bit name of word and level.

    With exponential numbers a, b and f, the method's two gamma numbers are
    a + b and r = log((a + b) / a) + f, and its uniform shift is f / r.  At
    level 0, which is that of every word that occurs once, the priority is then
    a itself, so one draw is enough.
    """
    draws = mix(words[:, None] + np.arange(1, 3 * samples, 3, dtype=np.uint64))
    least = _uniform(draws >> np.uint64(32))
    names = draws.astype(np.uint16)
    often = np.flatnonzero(weights > 1)
    if len(often):
        own, chance = draws[often], least[often]
        more = mix(own + np.uint64(0x632BE59BD9B4E019))
        a = -np.log1p(-np.minimum(chance, np.float32(1 - 2**-24)))
        f = -np.log(_uniform(more & np.uint64(0xFFFFFFFF)))
        rate = np.log1p(-np.log(_uniform(more >> np.uint64(32))) / a) + f + np.float32(2**-32)
        level = np.floor((np.log(weights[often].astype(np.float32))[:, None] + f) / rate)
        raised = np.maximum(-np.expm1(-a * np.exp(-rate * level)), np.float32(2**-32))
        least[often] = np.where(level > 0, raised, chance)
        names[often] = np.where(level > 0, mix(own + level.astype(np.uint64)) >> np.uint64(48), names[often])
    # The leading bits of a float: its power of two, from -32 to 0, and 11 more, so that few words of a text tie.
    leading = np.minimum((least.view(np.uint32) - np.uint32(95 << 23)) >> np.uint32(12), np.uint32(0xFFFF))
    return leading << np.uint32(16) | names


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Numbers of 32 bits as fractions above 0, up to 1."""
    return (bits.astype(np.uint32).astype(np.float32) + np.float32(1)) * np.float32(2**-32)


class Sampler:
    """Draws the samples of weighted words, and remembers them: most words occur equally often in many texts."""

    def __init__(self, samples: int = SAMPLES) -> None:
        self.samples = samples
        self.table = np.zeros((0, samples), dtype=np.uint32)
        self._keys, self._rows = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def places(self, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The rows of ``table`` that hold the samples of at most ``_REMEMBERED`` weighted words, until the next call."""
        if not len(self.table):
            self.table = np.empty((_REMEMBERED, self.samples), dtype=np.uint32)
        keys = combine(words, weights.astype(np.uint64))
        at = np.searchsorted(self._keys, keys)
        known = np.append(self._keys, np.uint64(0))[at] == keys
        known &= at < len(self._keys)
        unknown = np.flatnonzero(~known)
        new, one = np.unique(keys[unknown], return_index=True)
        if len(self._keys) + len(new) > _REMEMBERED:
            recurring = np.unique(at[known])
            self.table[: len(recurring)] = self.table[self._rows[recurring]]
            self._keys, self._rows = self._keys[recurring], np.arange(len(recurring))
        start = len(self._keys)
        for lo in range(0, len(new), 64):
            own = unknown[one[lo : lo + 64]]
            self.table[start + lo : start + lo + len(own)] = sample_words(words[own], weights[own], self.samples)
        at = np.searchsorted(self._keys, new)
        self._keys = np.insert(self._keys, at, new)
        self._rows = np.insert(self._rows, at, start + np.arange(len(new)))
        return self._rows[np.searchsorted(self._keys, keys)]


def fingerprint_texts(texts: list[bytes], sampler: Sampler) -> list[str]:
    """The fingerprint of each text: four hexadecimal digits for each sample."""
    out: list[str] = []
    for _, part in slices(texts):
        words = split_words(part)
        hashes, text = words.hashes(), words.texts
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        starts = np.flatnonzero(new)
        hashes, text = hashes[starts], text[starts]
        weights = np.diff(np.append(starts, len(order)))
        drawn = np.full((len(part), sampler.samples), np.iinfo(np.uint32).max, dtype=np.uint32)
        for lo in range(0, len(text), _REMEMBERED):
            places = sampler.places(hashes[lo : lo + _REMEMBERED], weights[lo : lo + _REMEMBERED])
            some, firsts = np.unique(text[lo : lo + _REMEMBERED], return_index=True)
            for i, own in zip(some, np.split(places, firsts[1:]), strict=True):
                for piece in range(0, len(own), 1024):
                    np.minimum(drawn[i], sampler.table[own[piece : piece + 1024]].min(axis=0), out=drawn[i])
        drawn[words.counts == 0] = 0
        out += [row.tobytes().hex() for row in drawn.astype(">u2")]
    return out


def add_fingerprints(df: DataFrame, columns: Mapping[str, str], samples: int = SAMPLES) -> DataFrame:
    """Add fingerprint columns: ``columns`` maps each new name to a text column of ``df``.

    Texts that several columns or neighbouring rows share are fingerprinted once.
    """
    sources = list(dict.fromkeys(columns.values()))
    sampler = Sampler(samples)  # each task has its own

    def run(batch: pa.RecordBatch) -> dict[str, list[str]]:
        texts = {name: text_column(batch, name) for name in sources}
        # Row by row, as the texts of a row often share words.
        different = list(dict.fromkeys(t for row in zip(*texts.values(), strict=True) for t in row))
        known = dict(zip(different, fingerprint_texts(different, sampler), strict=True))
        return {new: [known[t] for t in texts[name]] for new, name in columns.items()}

    return add_columns(df, sources, run, ", ".join(f"{name} string" for name in columns))


def likeness(left: Column, right: Column, samples: int = SAMPLES) -> Column:
    """The share of equal samples in two fingerprints, 0 to 1."""
    # Bytes are cut in constant time, characters by counting from the start.
    both = F.struct(left.cast("binary").alias("left"), right.cast("binary").alias("right"))
    sample = lambda print_, i: print_.substr(i * _DIGITS + 1, F.lit(_DIGITS))
    places = F.sequence(F.lit(0), F.lit(samples - 1))
    equal = F.transform(F.array(both), lambda b: F.size(F.filter(places, lambda i: sample(b["left"], i) == sample(b["right"], i))))
    return equal[0] / F.lit(float(samples))
