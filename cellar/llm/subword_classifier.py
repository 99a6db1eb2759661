"""Quality classifier on supervised subword embeddings.

Every word and every character n-gram of a text is hashed to one of a fixed
number of learned vectors.  A document is the mean of its vectors, and a
softmax layer on it gives the probability of each label.  Vectors and layer are
trained together by stochastic gradient descent.

As the layer is linear, a trained model boils down to one number per hashed
feature: its vector's contribution to the score.  Scoring looks these up in
Arrow batches next to the scan.

Defined results: null and empty texts have no features and get the score of
the layer's bias.  Without labels of both classes every score is the share of
label 1 among those given (one half without any).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.arrays import feature_sums, text_column
from cellar.llm.frames import add_columns
from cellar.llm.training import count_features, crc_remainder, fit_in_task, labelled_sample
from cellar.sources.tables import read_table

BUCKETS = 1 << 18
GRAM_SIZES = (3, 4, 5)
DIMENSIONS = 16
ACCEPT_SCORE = 0.3
FOLDS = 5


class SubwordModel(NamedTuple):
    """``score = sigmoid(mean(contributions[feature]) + bias)``."""

    contributions: np.ndarray
    bias: float


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def fit_subwords(texts: list[bytes], labels: np.ndarray, epochs: int = 5, rate: float = 0.5) -> SubwordModel:
    """Train vectors and softmax layer on labelled texts; the step size falls linearly to zero."""
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return SubwordModel(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    bounds, features, shares = count_features(texts, BUCKETS, GRAM_SIZES)
    rng = np.random.default_rng(11)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2)
    total, step = epochs * len(texts), 0
    for _ in range(epochs):
        for i in rng.permutation(len(texts)):
            own = slice(bounds[i], bounds[i + 1])
            at, share = features[own], shares[own]
            mean = share @ vectors[at]
            error = softmax(mean @ layer + bias)
            error[labels[i]] -= 1
            pace = rate * (1 - step / total)
            # Shares of a document are tiny: scaled so, its mean vector moves at the layer's pace.
            vectors[at] -= np.outer(share * (pace / (share @ share)), layer @ error).astype(np.float32)
            layer -= pace * np.outer(mean, error).astype(np.float32)
            bias -= 0.1 * pace * error
            step += 1
    return SubwordModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def score_texts(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``score``, the probability of label 1, to every row of ``docs``."""

    def score(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        sums, counts = feature_sums(text_column(batch, "text"), model.contributions, GRAM_SIZES)
        raw = sums / np.maximum(counts, 1) + model.bias
        return {"score": 1 / (1 + np.exp(-np.clip(raw, -40, 40)))}

    return add_columns(docs, ["text"], score, "score double")


def fit_classifier(docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_rows: int = 4000) -> SubwordModel:
    """Train on at most ``max_rows`` labelled documents."""
    return fit_in_task(labelled_sample(docs, labels, label_col, max_rows), fit_subwords)


def subword_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score; one in five ids is held out of the training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(crc_remainder("doc_id", FOLDS) == 0, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = score_texts(docs.select("doc_id", "text"), fit_classifier(docs, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPT_SCORE).cast("int").alias("predicted")
    )
