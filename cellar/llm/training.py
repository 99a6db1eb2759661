"""Choosing a bounded labelled sample and fitting a small model on it in one task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellar.llm.arrays import slices, text_column, text_features


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """``text, label`` of at most ``max_rows`` labelled documents, chosen by a hash of the id.

    Labels that are null, and ids whose rows disagree, are left out.  The
    chosen ids are at most ``max_rows`` rows of two integers, so broadcasting
    them is safe at any table size and the texts are filtered where they lie.
    """
    agreed = (
        labels.where(F.col(label_col).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"), F.max(label_col).alias("_other"))
        .where("label = _other")
        .select("doc_id", F.col("label").cast("int").alias("label"))
    )
    chosen = agreed.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")


def fit_in_task(sample: DataFrame, fit: Callable[[list[bytes], np.ndarray], object]) -> object:
    """Run ``fit(texts, labels)`` in one executor task and return what it made.

    For samples with a fixed bound only: all their texts meet in the task.
    The rows are found by as many tasks as their source has, and only then moved.
    Rows are put in id order first, so reruns give the same model.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += text_column(batch, "text")
            labels += batch.column("label").to_pylist()
        model = fit(texts, np.array(labels, dtype=np.int64))
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(model)], pa.binary())})

    ordered = sample.withColumn("text", F.col("text").cast("binary")).repartition(1).sortWithinPartitions("doc_id", "text")
    made = ordered.mapInArrow(task, "model binary").first()  # none where there was no task for want of rows
    return pickle.loads(made[0]) if made else fit([], np.zeros(0, dtype=np.int64))


def count_features(
    texts: list[bytes], buckets: int, sizes: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct features of each text with their share of it: ``(bounds, feature, share)``.

    Text ``i`` owns the entries ``bounds[i]:bounds[i + 1]``.
    """
    bounds, features, shares = [0], [], []
    for _, part in slices(texts, 1 << 18):
        pieces = list(text_features(part, buckets, sizes))
        keys = np.concatenate([o * buckets + f.astype(np.int64) for f, o in pieces])
        keys, counts = np.unique(keys, return_counts=True)
        owner = keys // buckets
        totals = np.bincount(owner, counts, len(part))
        features.append((keys % buckets).astype(np.int32))
        shares.append((counts / totals[owner]).astype(np.float32))
        bounds += (bounds[-1] + np.cumsum(np.bincount(owner, minlength=len(part)))).tolist()
    none = [np.zeros(0, np.float32)]
    return np.array(bounds), np.concatenate(features or none).astype(np.int32), np.concatenate(shares or none)


def crc_remainder(column: str, modulus: int) -> Column:
    """CRC-32 of a value's text form modulo ``modulus`` (null gives null)."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus
