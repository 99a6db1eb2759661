"""Token ids of whole texts, with a vocabulary file of the ``tokenizers`` library.

For vocabularies that lower-case a text, then split it at white space and
between letters and punctuation, so that a text's ids are its words' ids one
after the other.  Words repeat far more than
texts do: each worker encodes a word once and remembers it.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cellar.llm.arrays import ranges

_REMEMBERED_WORDS = 400_000
_ENDS = ".,;:!?"


def _packed(ids: list[int]) -> bytes:
    """Ids as 32-bit numbers; remembered words are many, and lists of integers are large."""
    return array("I", ids).tobytes()


class WordTokenizer:
    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` end to end, and how many each text has."""
        words = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).cast(pa.large_string()))
        coded = words.flatten().dictionary_encode()
        spelled = self._spell(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, spelled), dtype=np.int64, count=len(spelled)) // 4
        flat = np.frombuffer(b"".join(spelled), dtype=np.uint32)
        index = coded.indices.to_numpy(zero_copy_only=False)
        starts, lengths = (np.cumsum(sizes) - sizes)[index], sizes[index]
        before = np.concatenate([[0], np.cumsum(lengths)])
        bounds = words.offsets.to_numpy()
        return flat[ranges(starts, lengths)], np.diff(before[bounds - bounds[0]])

    def _spell(self, words: list[str]) -> list[bytes]:
        """The ids of each word; letters with punctuation after them are spelled apart."""
        if len(self._known) > _REMEMBERED_WORDS:
            self._known = {}
        known, whole = self._known, []
        for word in words:
            if word in known:
                continue
            core = word.rstrip(_ENDS)
            lower = core.lower()
            if core.isalpha() and lower.isalpha() and "\u03a3" not in core and is_normalized("NFC", core):
                if lower not in known:
                    known[lower] = self._spell_letters(lower)
                end = word[len(core) :]
                if end and end not in known:
                    known[end] = _packed(self._tokenizer.encode(end, add_special_tokens=False).ids)
                known[word] = known[lower] + known[end] if end else known[lower]
            else:
                whole.append(word)
        encoded = self._tokenizer.encode_batch_fast(whole, add_special_tokens=False)
        known.update(zip(whole, (_packed(e.ids) for e in encoded), strict=True))
        return [known[word] for word in words]

    def _spell_letters(self, letters: str) -> bytes:
        """Ids of lower-case letters, which normalising and splitting would leave as they are."""
        if not letters.isascii():
            letters = self._bytes.pre_tokenize_str(letters)[0][0]
        return _packed([token.id for token in self._tokenizer.model.tokenize(letters)])


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer, and one memory of words, for all the batches of a worker."""
    return WordTokenizer(path)
