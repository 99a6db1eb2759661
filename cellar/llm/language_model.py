"""Language-model scores by deleted interpolation.

A word's probability after another mixes three estimates: the pair's relative
frequency, the word's relative frequency and a uniform share over the
vocabulary and one unseen word.  How far to trust each depends on how often the
context was seen, so contexts are put into frequency buckets (powers of two)
with a set of weights each.  The weights come from expectation-maximisation on
held-out counts: every block of documents is scored with its own counts deleted
from the totals.

Counts cover all training documents and are looked up by key, block by block
(:mod:`cellar.llm.lookup`); neither the counts nor the texts pass through the
driver or one task.  What one task gathers for the weights is a histogram of
rounded probabilities, whose size has a fixed bound.

Texts are lower-cased (A-Z) and split into words; each ends with an end token,
which counts as a token.  Defined results: a null text is empty and scores its
end token; without training documents every token has the uniform share.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.arrays import combine, slices, split_words
from cellar.llm.lookup import ANSWERED, answer, ask, block_count, block_texts, in_blocks, key_ranges, numbers, read_answers
from cellar.llm.training import crc_remainder
from cellar.sources.tables import read_table

COUNTS, WEIGHTS = 0, 1
START, END = np.uint64(0x5157), np.uint64(0xE0D6)
SCORES = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
HELD_OUT_FOLD, FOLDS = 2, 7
_STEPS = 4  # rounded probabilities in one halving
_TOKENS, _WORDS = -1, -2  # histogram cells that hold totals


class Grams(NamedTuple):
    """The words and word pairs of a block: distinct keys, and each token's place among them."""

    keys: np.ndarray
    own: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    before: np.ndarray
    text: np.ndarray


def block_grams(texts: list[bytes], trained: np.ndarray) -> Grams:
    """Words have even keys and pairs odd ones; ``own`` counts a key in the block's training texts."""
    tokens, text = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, part in slices(texts):
        words = split_words(part, lower=True)
        tokens.append(np.insert(words.hashes(), np.cumsum(words.counts), END))
        text.append(first + np.repeat(np.arange(len(part)), words.counts + 1))
    token, owner = np.concatenate(tokens), np.concatenate(text)
    opens = np.ones(len(token), dtype=bool)
    opens[1:] = owner[1:] != owner[:-1]
    last = np.where(opens, START, np.roll(token, 1))
    every = np.concatenate([combine(token, END) & ~np.uint64(1), combine(last, token) | np.uint64(1)])
    order = np.argsort(every)
    new = np.ones(len(every), dtype=bool)
    new[1:] = every[order[1:]] != every[order[:-1]]
    place = np.empty(len(every), dtype=np.int64)
    place[order] = np.cumsum(new) - 1
    word, pair = place[: len(token)], place[len(token) :]
    keys = every[order[new]]
    own = np.bincount(place, np.tile(trained[owner], 2), len(keys)).astype(np.int64)
    # A context has been seen as often as its word, and a text's start as often as an end.
    end = word[-1:] if len(word) else word
    before = np.where(opens, end, np.roll(word, 1)) if len(word) else word
    return Grams(keys, own, word, pair, before, owner)


def _total(keys: np.ndarray, counts: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Twice a key's count over all blocks; plus one for one of the blocks, so that each key can be counted once."""
    totals = np.bincount(group, counts).astype(np.int64)
    _, first = np.unique(group, return_index=True)
    out = 2 * totals[group]
    out[first] += 1
    return out


def context_bucket(seen: np.ndarray) -> np.ndarray:
    """0 for an unseen context, else one more than the whole part of its count's logarithm to base 2."""
    return np.frexp(seen.astype(np.float64))[1]


def _rounded(share: np.ndarray) -> np.ndarray:
    """A probability as a small integer: 0 for none, else 1 plus its distance from 1 in quarter halvings."""
    with np.errstate(divide="ignore"):
        return np.where(share > 0, 1 + np.rint(-_STEPS * np.log2(share)), 0).astype(np.int64)


def _relative(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    return count / np.maximum(total, 1)


def _count_in_text(place: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each token, how often its text holds the same key."""
    _, same, counts = np.unique(place * (text.max(initial=0) + 1) + text, return_inverse=True, return_counts=True)
    return counts[same]


def histogram(grams: Grams, answers: np.ndarray, trained: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Training tokens by context bucket and rounded estimates, with the counts of the token's own text deleted."""
    mine, totals = np.flatnonzero(trained[grams.text]), answers >> 1
    own_words = _count_in_text(grams.word, grams.text)
    opens = np.diff(grams.text, prepend=-1) != 0
    own_contexts = np.where(opens, 1, np.roll(own_words, 1))  # a text has one end, which is also its start
    context = (totals[grams.before] - own_contexts)[mine]
    # The shares of words are rounded as counts here: the total is not known yet.
    pair = _relative((totals[grams.pair] - _count_in_text(grams.pair, grams.text))[mine], context)
    word = (totals[grams.word] - own_words)[mine]
    logs = np.where(word > 0, 1 + np.rint(_STEPS * np.log2(np.maximum(word, 1))), 0).astype(np.int64)
    cells, tokens = np.unique((context_bucket(context) << 20) | (_rounded(pair) << 10) | logs, return_counts=True)
    words = (answers & 1).astype(bool) & (answers > 1) & (grams.keys & np.uint64(1) == 0)
    return np.append(cells, [_TOKENS, _WORDS]), np.append(tokens, [len(mine), words.sum()])


def fit_weights(cells: np.ndarray, tokens: np.ndarray, steps: int = 100) -> np.ndarray:
    """Mixture weights by context bucket (rows: pair, word, uniform), after the totals of tokens and words.

    Expectation-maximisation: each step shares every cell's tokens out among
    the estimates by how much each contributed, and the shares are the next weights.
    """
    order = np.argsort(cells)  # rows come in any order, which sums of fractions depend on
    cells, tokens = cells[order], tokens[order]
    total, words = (int(tokens[cells == kind].sum()) for kind in (_TOKENS, _WORDS))
    cells, tokens = cells[cells >= 0], tokens[cells >= 0]
    bucket, pair, word = cells >> 20, (cells >> 10) & 1023, cells & 1023
    chances = np.stack([
        np.where(pair > 0, 2.0 ** (-(pair - 1) / _STEPS), 0),
        np.where(word > 0, 2.0 ** ((word - 1) / _STEPS), 0) / max(total, 1),
        np.full(len(cells), 1 / (words + 1)),
    ])
    weights = np.tile(np.array([[0.0], [0.9], [0.1]]), 66)
    for b in np.unique(bucket):
        own = bucket == b
        mixed, weight = chances[:, own], np.full((3, 1), 1 / 3)
        for _ in range(steps):
            parts = weight * mixed
            weight = (parts / parts.sum(0) * tokens[own]).sum(1, keepdims=True) / tokens[own].sum()
        weights[:, b] = (np.maximum(weight, [[0], [0], [1e-4]]) / np.maximum(weight, [[0], [0], [1e-4]]).sum()).ravel()
    weights[:, 0] = [0, *(weights[1:, 0] / weights[1:, 0].sum())]
    return np.concatenate([[total, words], weights.ravel()])


def score_documents(docs: DataFrame, trained: Column) -> DataFrame:
    """Add token counts, the add-one unigram score and the model's log10 probability to every row.

    The model learns from the rows for which ``trained`` is true.
    """
    rows, buckets = in_blocks(docs, trained), key_ranges(docs)
    blocks = block_count(docs)

    def grams_of(block: pa.Table) -> tuple[Grams, np.ndarray]:
        trained = block.column("_marked").to_numpy()
        return block_grams(block_texts(block)[1], trained), trained

    def ask_counts(block: pa.Table, _: dict) -> tuple[np.ndarray, np.ndarray]:
        grams, _ = grams_of(block)
        return grams.keys, grams.own

    def tally(block: pa.Table, known: pa.Table) -> pa.Table:
        grams, trained = grams_of(block)
        cells, tokens = histogram(grams, numbers(read_answers(known)[COUNTS], np.int64), trained)
        return pa.table({"cell": cells, "tokens": tokens.astype(np.int64)})

    def weigh(cells: pa.Table) -> pa.Table:
        weights = fit_weights(cells.column("cell").to_numpy(), cells.column("tokens").to_numpy()).tobytes()
        each = lambda value: pa.array([value] * blocks, pa.int32())
        return pa.table({"block": pa.array(range(blocks), pa.int32()), "step": each(WEIGHTS), "bucket": each(0), "answer": [weights] * blocks})

    names = [f"_c{i}" for i, c in enumerate(docs.columns) if c != "text"]
    carried = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name in [*names, "_text"])

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        if not block.num_rows:
            return pa.table({name: pa.array([], kind) for name, kind in zip([*names, "_text"], [block.schema.field(n).type for n in [*names, "_text"]], strict=True)} | {c.split()[0]: pa.array([], pa.float64() if c.endswith("double") else pa.int64()) for c in SCORES.split(", ")})
        answers = read_answers(known)
        total, words, *flat = np.frombuffer(answers[WEIGHTS][0])
        weights = np.array(flat).reshape(3, -1)
        grams, _ = grams_of(block)
        counts = numbers(answers[COUNTS], np.int64) >> 1
        word, context = counts[grams.word], counts[grams.before]
        mix = weights[:, context_bucket(context)]
        chance = mix[0] * _relative(counts[grams.pair], context) + mix[1] * _relative(word, total) + mix[2] / (words + 1)
        per_text = lambda values=None: np.bincount(grams.text, values, block.num_rows)
        made = {
            "n_tokens": per_text(),
            "n_known": per_text(word > 0).astype(np.int64),
            "train_tokens": np.full(block.num_rows, int(total)),
            "base_score": per_text(np.log10((word + 1) / (total + words + 1))),
            "score": per_text(np.log10(chance)),
        }
        return pa.table({n: block.column(n) for n in [*names, "_text"]} | made)

    counted = answer(ask(rows, buckets, ask_counts), COUNTS, _total, np.int64)
    cells = rows.groupBy("_block").cogroup(counted.groupBy("block")).applyInArrow(tally, "cell long, tokens long")
    summed = cells.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
    weights = summed.withColumn("model", F.lit(0)).groupBy("model").applyInArrow(weigh, ANSWERED)
    out = rows.groupBy("_block").cogroup(counted.union(weights).groupBy("block")).applyInArrow(score, f"{carried}, {SCORES}")
    made = [c.split()[0] for c in SCORES.split(", ")]
    kept = [
        F.col("_text").cast("string").alias(c) if c == "text" else F.col(f"_c{i}").alias(c)
        for i, c in enumerate(docs.columns)
        if c not in made
    ]
    return out.select(*kept, *made)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log10 probability; one in seven ids is held out of the training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(crc_remainder("doc_id", FOLDS) == HELD_OUT_FOLD, F.lit(False))
    scored = score_documents(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
