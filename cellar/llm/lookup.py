"""Looking up keys across all documents, with documents held in blocks.

Counting or comparing every word window of a corpus makes far more keys than
documents.  Instead of a row per key, documents are gathered into blocks of a
few megabytes.  Each block *asks* about its distinct keys, one row per range of
keys; each range of keys is then *answered* for all blocks together; and each
block reads its answers in the order in which it asked.  A key that a third of
the rows share is one entry per block, so no task gathers a hot key's rows.

The number of blocks and of key ranges follows ``spark.sql.shuffle.partitions``,
which a cluster sizes by its input.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.arrays import text_column

ASKED = "bucket int, block int, keys binary, values binary"
ANSWERED = "block int, step int, bucket int, answer binary"
NO_ID = (1 << 63) - 1


def block_count(df: DataFrame) -> int:
    """Into how many blocks documents are gathered: a few more than partitions, to even out their sizes."""
    return 3 * key_ranges(df) // 2 or 1


def in_blocks(docs: DataFrame, marked: Column | None = None) -> DataFrame:
    """``docs`` with its columns as ``_c0, _c1, ...`` and ``_id``, ``_text``, ``_block`` beside them.

    A null id counts as the largest, a null text as empty.  A condition on the
    rows is kept as ``_marked``.
    """
    key = F.xxhash64(F.col("doc_id"), F.length("text"))
    return docs.select(
        *(F.col(f"`{c}`").alias(f"_c{i}") for i, c in enumerate(docs.columns) if c != "text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("_id"),
        F.col("text").cast("binary").alias("_text"),
        F.pmod(key, F.lit(block_count(docs))).cast("int").alias("_block"),
        *([] if marked is None else [F.coalesce(marked, F.lit(False)).alias("_marked")]),
    )


def block_texts(block: pa.Table) -> tuple[np.ndarray, list[bytes]]:
    """The ids and texts of a block.  Their order may differ from one read to the next; distinct keys do not."""
    ids, texts = block.column("_id").to_numpy(), text_column(block, "_text")
    return ids, texts


def key_ranges(df: DataFrame) -> int:
    """Into how many buckets the keys of this session's lookups are dealt."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ask(rows: DataFrame, buckets: int, questions: Callable[[pa.Table, dict], tuple[np.ndarray, np.ndarray]], answers: DataFrame | None = None) -> DataFrame:
    """Ask about keys: ``questions(block, answers so far)`` gives ascending keys and their values.

    The values are integers, one a key, or a function that packs those of a range of keys.
    """

    def run(block: pa.Table, known: pa.Table | None) -> pa.Table:
        if not block.num_rows:
            return pa.Table.from_pylist([], schema=_ASKED)
        keys, values = questions(block, read_answers(known))
        bounds = bucket_bounds(keys, buckets)
        out = [
            {"bucket": b, "block": block.column("_block")[0].as_py(), "keys": keys[lo:hi].tobytes(), "values": values(lo, hi) if callable(values) else planes(values[lo:hi])}
            for b, (lo, hi) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True))
            if lo < hi
        ]
        return pa.Table.from_pylist(out, schema=_ASKED)

    if answers is None:
        return rows.groupBy("_block").applyInArrow(lambda block: run(block, None), ASKED)
    return rows.groupBy("_block").cogroup(answers.groupBy("block")).applyInArrow(run, ASKED)


_ASKED = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("values", pa.binary())])
_ANSWERED = pa.schema([("block", pa.int32()), ("step", pa.int32()), ("bucket", pa.int32()), ("answer", pa.binary())])


def bucket_bounds(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's keys begin in ascending 64-bit ``keys``; buckets are equal ranges."""
    owner = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    return np.searchsorted(owner, np.arange(buckets + 1, dtype=np.uint64))


def planes(values: np.ndarray) -> bytes:
    """Integers as bytes, all first bytes first: their many zero bytes then compress in the shuffle."""
    width = values.dtype.itemsize
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, width).T).tobytes()


def from_planes(data: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(dtype).ravel()


def answer(asked: DataFrame, step: int, reply: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], value_type: type) -> DataFrame:
    """Answer each key for every block that asked: ``reply(keys, values, group)``.

    ``group`` numbers the distinct keys, so a reply can reduce over all blocks'
    entries of a key; it returns one value for each entry.
    """

    def reply_all(keys: list[bytes], values: list[bytes]) -> list[bytes]:
        asked_keys = [np.frombuffer(k, np.uint64) for k in keys]
        every = np.concatenate(asked_keys)
        _, group = np.unique(every, return_inverse=True)
        replies = reply(every, np.concatenate([from_planes(v, value_type) for v in values]), group)
        parts = np.split(replies, np.cumsum([len(k) for k in asked_keys])[:-1])
        return [np.packbits(p).tobytes() if p.dtype == bool else planes(p) for p in parts]

    return answer_bucket(asked, step, reply_all)


def answer_bucket(asked: DataFrame, step: int, reply: Callable[[list[bytes], list[bytes]], list[bytes]]) -> DataFrame:
    """Answer a whole bucket at a time: ``reply(keys, values)`` has and returns one entry for each block."""

    def run(bucket: pa.Table) -> pa.Table:
        answers = reply(bucket.column("keys").to_pylist(), bucket.column("values").to_pylist())
        columns = [bucket.column("block"), pa.array([step] * len(answers), pa.int32()), bucket.column("bucket"), pa.array(answers, pa.binary())]
        return pa.Table.from_arrays(columns, schema=_ANSWERED)

    return asked.groupBy("bucket").applyInArrow(run, ANSWERED)


def read_answers(known: pa.Table | None) -> dict[int, list[bytes]]:
    """By step: a block's answers in the order of its keys."""
    out: dict[int, list[bytes]] = {}
    if known is not None:
        for row in known.sort_by([("step", "ascending"), ("bucket", "ascending")]).to_pylist():
            out.setdefault(row["step"], []).append(row["answer"])
    return out


def yes_or_no(answers: list[bytes] | None, keys: np.ndarray, buckets: int) -> np.ndarray:
    """The boolean answers to ascending ``keys``."""
    sizes = np.diff(bucket_bounds(keys, buckets))
    parts = [np.unpackbits(np.frombuffer(a, np.uint8), count=n) for a, n in zip(answers or [], sizes[sizes > 0].tolist(), strict=True)]
    return np.concatenate([np.zeros(0, np.uint8), *parts]).astype(bool)


def numbers(answers: list[bytes] | None, dtype: type) -> np.ndarray:
    """The numeric answers to a block's keys."""
    return np.concatenate([np.zeros(0, dtype), *(from_planes(a, dtype) for a in answers or [])])


def lowest_and_highest(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ``keys`` in ascending order with the smallest and largest id of each."""
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    if not len(starts):
        return keys, ids, ids
    return keys[starts], np.minimum.reduceat(ids, starts), np.maximum.reduceat(ids, starts)


def recurs(_: np.ndarray, several: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Whether a key was asked by two blocks, or is marked by one."""
    return (np.bincount(group, 1 + several.astype(np.int64)) > 1)[group]
