"""Phrase collocations: neighbouring words that occur together more often than their parts suggest.

Phrases grow by one word at a time, as relations of occurrences:

1. The *occurrence relation* holds every word with its piece and position.  It
   is written once, in order, as blocks of a few million words, each with its
   own list of words.
2. Phrases of one more word come from a merge join of the relation with
   itself: an occurrence, and one in the same piece a position later.  Blocks
   hold whole pieces in order, so the merge is a step along the block.
3. Each block counts its phrases, and the counts of all blocks are added up by
   phrase.  Only occurrences of frequent phrases stay in the relation for the
   next length: a phrase can't be frequent unless its parts are.

Blocks ask about their distinct phrases, so a phrase that stands everywhere is
one entry a block.  Phrases are told apart by 64-bit hashes of their words.

Defined results: null, empty and blank texts have no words; repeated rows count
as often as they stand; other columns are not looked at.  A text is held whole.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cellar.llm.arrays import combine, hash_spans, join_texts, text_column
from cellar.llm.lookup import answer, ask, key_ranges, numbers, read_answers
from cellar.session import new_run_dir
from cellar.sources.tables import read_table, write_table

MAX_WORDS = 3
MIN_COUNT = 10
CONTAINED_PERCENT = 50
BEST = 2000
NO_LANGUAGE = "und"
BLOCK_BYTES = 8 << 20
BLOCKS_PER_TASK = 4096
_BLOCKS_PER_RANGE = 2
# Rows hold megabytes, so each is a page, and a few are a row group: readers hold one of those at a time.
_LARGE_ROWS = {"parquet.page.row.count.limit": "1", "parquet.page.size.row.check.min": "1", "parquet.block.size.row.check.min": "1", "parquet.block.size": str(2 * BLOCK_BYTES)}

# Pieces end at these characters; words are what is left between spaces and tabs.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_TO_LINE_FEEDS = bytes.maketrans(PIECE_ENDS, b"\n" * len(PIECE_ENDS))

# A row of the relation: its languages and how many words each has; the distinct words and the language of each;
# the number of words of every piece, and the words of all pieces as numbers of distinct words.
_RELATION = pa.schema(
    [("_block", pa.int32()), ("langs", pa.list_(pa.string())), ("lang_words", pa.list_(pa.int64()))]
    + [(name, pa.binary()) for name in ("words", "word_langs", "pieces", "codes")]
)
_PHRASES = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("occurrences", pa.int64())])


class _BlockWriter:
    """Gathers occurrences: the sizes of pieces, and their words as codes into a list of words."""

    def __init__(self) -> None:
        self.size = 0
        number = count().__next__
        self._known: dict[str, dict[bytes, int]] = defaultdict(lambda: defaultdict(number))
        self._pieces: list[int] = []
        self._codes: list[np.ndarray] = []
        self._lang_words: dict[str, int] = defaultdict(int)

    def add(self, lang: str, text: bytes) -> None:
        words: list[bytes] = []
        for piece in text.lower().translate(_TO_LINE_FEEDS).split(b"\n"):
            own = piece.split()
            if own:
                words += own
                self._pieces.append(len(own))
        self._codes.append(np.fromiter(map(self._known[lang].__getitem__, words), dtype=np.int32, count=len(words)))
        self._lang_words[lang] += len(words)
        self.size += len(text)

    def batch(self, name: int) -> pa.RecordBatch:
        listed = sorted((code, lang, word) for lang, known in enumerate(self._known.values()) for word, code in known.items())
        row = {
            "_block": name,
            "langs": list(self._known),
            "lang_words": [self._lang_words[lang] for lang in self._known],
            "words": b"\n".join(word for _, _, word in listed),
            "word_langs": np.array([lang for _, lang, _ in listed], dtype=np.int32).tobytes(),
            "pieces": np.array(self._pieces, dtype=np.int32).tobytes(),
            "codes": np.concatenate([np.zeros(0, dtype=np.int32), *self._codes]).tobytes(),
        }
        return pa.RecordBatch.from_pylist([row], schema=_RELATION)


def occurrence_relation(docs: DataFrame) -> DataFrame:
    """The words of ``docs(lang, text)`` in order, a few million a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, block = count(TaskContext.get().partitionId() * BLOCKS_PER_TASK), _BlockWriter()
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), text_column(batch, "text"), strict=True):
                block.add(lang, text)
                if block.size >= BLOCK_BYTES:
                    yield block.batch(next(name))
                    block = _BlockWriter()
        if block.size:
            yield block.batch(next(name))

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), "text")
    return texts.mapInArrow(run, from_arrow_schema(_RELATION))


class _Phrases:
    """The occurrences of phrases in one block, of a length that grows from one word."""

    def __init__(self, block: pa.Table) -> None:
        column = lambda name: np.frombuffer(block.column(name)[0].as_buffer(), dtype=np.int32)
        self._langs, self._word_langs, self._codes = block.column("langs")[0].as_py(), column("word_langs"), column("codes")
        self._words = block.column("words")[0].as_py().split(b"\n")[: len(self._word_langs)]
        self._piece = np.repeat(np.arange(len(column("pieces"))), column("pieces"))
        lang_keys = np.array([xxhash.xxh3_64_intdigest(lang.encode()) for lang in self._langs], dtype=np.uint64)
        data, starts = join_texts(self._words)
        ends = starts + np.fromiter(map(len, self._words), dtype=np.int64, count=len(self._words))
        keys = combine(lang_keys[self._word_langs], hash_spans(data, starts, ends))
        self.length, self.starts, self._keys = 1, np.arange(len(self._codes)), keys[self._codes]
        # Single words have their numbers already, in the order in which they come up.
        order = np.argsort(keys)
        place = np.empty(len(keys), dtype=np.int64)
        place[order] = np.arange(len(keys))
        first = np.zeros(len(keys), dtype=np.int64)
        first[self._codes[::-1]] = self.starts[::-1]
        self.keys, self._first, self._which = keys[order], first[order], place[self._codes]
        self.counts = np.bincount(self._codes, minlength=len(keys))[order]

    def grow(self, frequent: np.ndarray) -> None:
        """Keep the occurrences of ``frequent`` phrases, and join each with the one a position later in its piece."""
        kept = frequent[self._which]
        starts, keys = self.starts[kept], self._keys[kept]
        meets = np.flatnonzero((starts[1:] == starts[:-1] + 1) & (self._piece[starts[1:]] == self._piece[starts[:-1]]))
        self.length, self.starts, self._keys = self.length + 1, starts[meets], combine(keys[meets], keys[meets + 1])
        self.keys, self._first, self._which, self.counts = np.unique(self._keys, return_index=True, return_inverse=True, return_counts=True)

    def spell(self, chosen: np.ndarray) -> tuple[list[str], list[str]]:
        """Languages and texts of the distinct phrases numbered ``chosen``."""
        at = self.starts[self._first[chosen]]
        columns = [self._codes[at + i].tolist() for i in range(self.length)]
        langs = [self._langs[i] for i in self._word_langs[self._codes[at]].tolist()]
        return langs, [b" ".join([self._words[code] for code in codes]).decode() for codes in zip(*columns, strict=True)]


def phrase_ranges(relation: DataFrame) -> int:
    """Into how many ranges phrases are dealt: with every block come more, so that what a range holds stays the same."""
    return max(key_ranges(relation), -(-relation.count() // _BLOCKS_PER_RANGE))


def frequent_phrases(relation: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, phrase, words, occurrences`` of all phrases of up to ``max_words`` words found ``min_count`` times."""
    buckets = phrase_ranges(relation)

    def grown(block: pa.Table, answers: dict[int, list[bytes]], length: int) -> _Phrases:
        phrases = _Phrases(block)
        while phrases.length < length:
            phrases.grow(numbers(answers.get(phrases.length), np.int64) > 0)
        return phrases

    def total(_: np.ndarray, asked: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Twice a phrase's count, and one more for the block that is to spell it; zero if it is rare."""
        counts = np.bincount(group, asked >> 32).astype(np.int64)
        latest_first = np.argsort(-(asked & 0xFFFFFFFF), kind="stable")
        speller = np.zeros(len(counts), dtype=np.int64)
        speller[group[latest_first]] = latest_first
        out = 2 * counts[group]
        out[speller] += 1
        return np.where(counts[group] >= min_count, out, 0)

    answers = None
    for length in range(1, max_words + 1):

        def distinct(block: pa.Table, known: dict[int, list[bytes]], length: int = length) -> tuple[np.ndarray, np.ndarray]:
            phrases = grown(block, known, length)
            return phrases.keys, phrases.counts.astype(np.int64) << 32 | block.column("_block")[0].as_py()

        found = answer(ask(relation, buckets, distinct, answers), length, total, np.int64)
        answers = found if answers is None else answers.union(found)

    def spelled(block: pa.Table, known: pa.Table) -> pa.Table:
        parts = [_PHRASES.empty_table()]
        if block.num_rows:
            replies = read_answers(known)
            phrases = _Phrases(block)
            while True:
                totals = numbers(replies.get(phrases.length), np.int64)
                own = np.flatnonzero(totals & 1)
                langs, texts = phrases.spell(own)
                parts.append(pa.Table.from_arrays([pa.array(langs, pa.string()), pa.array(texts, pa.string()), pa.array(np.full(len(own), phrases.length, np.int32)), pa.array(totals[own] >> 1)], schema=_PHRASES))
                if phrases.length == max_words:
                    break
                phrases.grow(totals > 0)
        return pa.concat_tables(parts)

    return relation.groupBy("_block").cogroup(answers.groupBy("block")).applyInArrow(spelled, from_arrow_schema(_PHRASES))


def _weakest_cut(phrases: DataFrame) -> DataFrame:
    """Phrases of two words or more with their counts ``a, l, r`` and ``score`` at the cut where the score is lowest."""
    words = F.split("phrase", " ")
    cuts = (
        phrases.where("words > 1")
        .select("lang", "phrase", "words", F.col("occurrences").alias("a"), words.alias("each"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
        .withColumn("left", F.array_join(F.slice("each", F.lit(1), F.col("cut")), " "))
        .withColumn("right", F.array_join(F.slice("each", F.col("cut") + 1, F.col("words") - F.col("cut")), " "))
        .drop("each")
    )
    for side, counted in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("occurrences").alias(counted)), ["lang", side])
    # Counts have up to 15 digits, so that the products stay within a decimal's 38.
    a, l, r = (f"cast({name} AS decimal(15, 0))" for name in "alr")
    scored = cuts.withColumn("score", F.expr(f"({a} * {a} * 1000000) div ({l} * {r})"))
    lowest = scored.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    return lowest.select("lang", "phrase", "words", "a", "at.l", "at.r", "at.score")


def _longest_holders(phrases: DataFrame) -> DataFrame:
    """Of each phrase that stands within longer ones: ``held``, the count of the most frequent of those."""
    inner = """flatten(transform(sequence(2, words - 1), size ->
        transform(sequence(1, words - size + 1), at -> array_join(slice(split(phrase, ' '), at, size), ' '))))"""
    return (
        phrases.where("words > 2")
        .select("lang", F.explode(F.expr(inner)).alias("phrase"), "occurrences")
        .groupBy("lang", "phrase")
        .agg(F.max("occurrences").alias("held"))
    )


def best_collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    contained_percent: int = CONTAINED_PERCENT,
    best: int = BEST,
) -> DataFrame:
    """Each language's ``best`` phrases of ``docs(lang, text)``: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase found ``a`` times scores a million times ``a * a / (l * r)``, where
    ``l`` and ``r`` count its two parts at the cut with the lowest score (the
    first of equal ones).  Phrases are left out if a longer one that holds them
    occurs at least ``contained_percent`` percent as often.  ``n`` counts all
    words of the language.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, f"collocations-{uuid.uuid4().hex[:8]}")
    occurrence_relation(docs).write.options(**_LARGE_ROWS).parquet(f"{folder}/occurrences")
    relation = spark.read.parquet(f"{folder}/occurrences")
    write_table(frequent_phrases(relation, max_words, min_count), f"{folder}/phrases")
    phrases = spark.read.parquet(f"{folder}/phrases")
    words = relation.select(F.inline(F.arrays_zip("langs", "lang_words"))).groupBy(F.col("langs").alias("lang")).agg(F.sum("lang_words").alias("n"))
    apart = _weakest_cut(phrases).join(_longest_holders(phrases), ["lang", "phrase"], "left")
    own = apart.where(F.coalesce(100 * F.col("held") < contained_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best collocations of each language of ``documents``."""
    return best_collocations(read_table(spark, tables_dir, "documents"))
