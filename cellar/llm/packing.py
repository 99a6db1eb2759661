"""Best-fit packing of documents into training sequences.

Texts become token ids and are cut into pieces of at most one sequence; only
longer documents are cut.  Pieces are then packed in bulk-synchronous rounds
from long to short.  Each round looks up the successor of its pieces (the
smallest gap they fit in); pieces that want the same gap are ranked, so that
each takes one and the rest move on to the next size; the gaps shrink, and what
found no gap opens new sequences.

Pieces of equal length are interchangeable, and so are gaps of equal size.  The
rounds therefore match runs of them, of which there are no more than different
sizes, and the distributed work is done once instead of once a round: ranking
all pieces within their length, range-partitioned, and joining them with the
runs that hold their ranks.

Defined results: a null text is an empty one and gives a single end token;
repeated rows are packed once per row; an empty table gives no pieces.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.arrays import slices, text_column
from cellar.llm.running import with_total_before
from cellar.llm.tokens import word_tokenizer
from cellar.session import work_root
from cellar.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
RUNS = pa.schema([(name, pa.int64()) for name in ("length", "first", "n", "sequence", "offset")])


def cut_into_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``capacity`` ids of every row of ``docs(doc_id, text)``.

    ``vocabulary`` is a tokenizer file that every executor can open.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(vocabulary)
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for first, texts in slices(text_column(batch, "text"), 4 << 20):
                ids, counts = tokenizer.encode(texts)
                total = counts + 1
                ids = np.insert(ids, np.cumsum(counts), END_OF_TEXT).astype("<u4")
                pieces = -(-total // capacity)
                owner = np.repeat(np.arange(len(texts)), pieces)
                number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = number * capacity
                length = np.minimum(capacity, total[owner] - start)
                at = (np.cumsum(total) - total)[owner] + start
                sums = [zlib.crc32(ids[a : a + n]) for a, n in zip(at.tolist(), length.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(first + owner)), pa.array(number, pa.int32()), *map(pa.array, (start, length, sums))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(cut, PIECES)


def fit_runs(lengths: list[int], counts: list[int], capacity: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Place ``counts[i]`` pieces of each length: runs ``length, first, n, sequence, offset``.

    One round for each length, from the longest.  Its pieces, by rank, take the
    smallest gaps they fit in; what finds none opens new sequences.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs of sequences (first, how many)
    sizes: list[int] = []  # in ascending order
    opened = 0

    def add_gap(size: int, first: int, n: int) -> None:
        if size:
            if size not in gaps:
                insort(sizes, size)
            gaps.setdefault(size, []).append((first, n))

    for length, waiting in sorted(zip(lengths, counts, strict=True), reverse=True):
        rank = 0
        while rank < waiting:
            successor = bisect_left(sizes, length)
            if successor == len(sizes):
                new = -(-(waiting - rank) // (capacity // length))
                add_gap(capacity, opened, new)
                opened += new
                continue
            size = sizes[successor]
            first, free = gaps[size].pop()
            if not gaps[size]:
                del gaps[size], sizes[successor]
            n = min(free, waiting - rank)
            yield length, rank, n, first, capacity - size
            add_gap(size - length, first, n)
            if n < free:
                add_gap(size, first + n, free - n)
            rank += n


def plan_packing(lengths: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where the pieces of each length go, from ``lengths(length, n)``.

    Returns runs ``length, first, n, sequence, offset``: the pieces of that
    length ranked ``first`` to ``first + n - 1`` go to as many consecutive
    sequences, at ``offset``.  There are at most ``capacity`` rows to plan for,
    whatever the number of pieces, so one task does it.
    """

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        runs = list(fit_runs([r["length"] for r in rows], [r["n"] for r in rows], capacity))
        yield pa.RecordBatch.from_pylist([dict(zip(RUNS.names, run, strict=True)) for run in runs], schema=RUNS)

    return lengths.select("length", "n").coalesce(1).mapInArrow(plan, ", ".join(f"{name} long" for name in RUNS.names))


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``, which has a ``length``."""
    work_root(pieces.sparkSession)
    pieces = pieces.checkpoint()  # sorting reads them twice; texts are tokenised once
    ranked = with_total_before(pieces.withColumn("_one", F.lit(1).cast("long")), "length", ["doc_id", "piece", "ids_crc32"], "_one", "_rank")
    ranked = ranked.drop("_one").checkpoint()
    plan = plan_packing(ranked.groupBy("length").agg(F.count("*").alias("n")), capacity)
    runs = plan.select(F.col("length").alias("_length"), "first", "n", "sequence", "offset")
    mine = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("first")) & (F.col("_rank") < F.col("first") + F.col("n"))
    return ranked.join(runs, mine).select(
        *pieces.columns, (F.col("sequence") + F.col("_rank") - F.col("first")).alias("sequence_id"), "offset"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents cut and packed into sequences, one row per piece.

    The vocabulary is ``word_bpe_49k.json`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(cut_into_pieces(read_table(spark, tables_dir, "documents"), vocabulary))
