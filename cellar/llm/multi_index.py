"""Nearest neighbours by cosine through an inverted multi-index.

Each half of a vector is quantised by itself: with ``k`` centroids a half, the
vectors fall into ``k * k`` cells, far finer than ``k`` centroids for whole
vectors could make them.  A query visits the cells in order of their distance,
the sum of its halves' distances to the two centroids, which a heap yields one
by one, until it has passed a given share of all vectors.  The vectors of the
cells it visited are then ranked by their exact cosine.

The share is measured, not guessed: on a sample, it is what finds the wanted
part of the true neighbours.  Vectors without any structure need a large share.

Work is dealt in tiles.  A tile is the vectors of one first-half centroid, or a
part of them if they are many, with a part of the queries; only queries that
visit one of its cells come to it.  Equal vectors are one entry with their
smallest ids, which is all that an answer can hold of them.

Defined results: rows whose id or vector is null, or whose vector is empty,
zero, of another length than most, or holds a null or a non-finite number, take
no part.  An id is never its own neighbour; repeated rows count once, and of
several vectors with one id the smallest asks.  Fewer candidates than wanted
neighbours give fewer rows.  Other columns are not looked at.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellar.llm.arrays import ranges
from cellar.llm.frames import add_columns
from cellar.session import work_root
from cellar.sources.tables import read_table

NEIGHBOURS = 5
QUERY_EVERY = 50
CENTROIDS = 32
SAMPLE = 8192
SAMPLE_QUERIES = 256
RECALL = 0.97
TILE_ENTRIES = 1 << 15
TILE_QUERIES = 1 << 13
_QUERIES_AT_ONCE = 128
_ANSWERS = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


class MultiIndex(NamedTuple):
    """Centroids of both halves, ``(2, k, half)``, and the share of all vectors that a query visits."""

    centroids: np.ndarray
    share: float

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distances of both halves of unit vectors to the centroids, ``(2, vectors, k)``."""
        halves = split_halves(vectors, self.centroids.shape[2])
        return np.maximum(
            (halves**2).sum(axis=2)[:, :, None] - 2 * halves @ self.centroids.transpose(0, 2, 1) + (self.centroids**2).sum(axis=2)[:, None, :], 0
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each unit vector: ``k`` times its first centroid, plus its second."""
        first, second = self.distances(vectors).argmin(axis=2)
        return first * self.centroids.shape[1] + second

    def visited(self, vectors: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
        """The cells that each unit vector visits as a query, nearest first, given how many vectors each cell holds."""
        wanted = self.share * sizes.sum()
        return [cells_by_distance(first, second, sizes, wanted) for first, second in self.distances(vectors).transpose(1, 0, 2)]


def split_halves(vectors: np.ndarray, size: int) -> np.ndarray:
    """Both halves of each vector as ``(2, vectors, size)``; the second may be filled up with a zero."""
    return np.pad(vectors, ((0, 0), (0, 2 * size - vectors.shape[1]))).reshape(len(vectors), 2, size).transpose(1, 0, 2)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one."""
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def moderate(vectors: np.ndarray) -> np.ndarray:
    """Vectors times powers of two, which no cosine depends on, so that squares neither overflow nor vanish."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1])


def cells_by_distance(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> np.ndarray:
    """Cells in order of ``first[i] + second[j]`` until they hold ``wanted`` vectors.

    A cell enters the heap once the cells before it in its row and its column
    are out, so the heap never holds more than a cell for each row.
    """
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    a, b, cells = first[rows].tolist(), second[columns].tolist(), (rows[:, None] * len(second) + columns).tolist()
    held = sizes.tolist()
    out, passed, reached = [], 0, [0] * len(a)
    heap = [(a[0] + b[0], 0, 0)]
    while heap and (passed < wanted or not out):
        _, i, j = heapq.heappop(heap)
        if held[cells[i][j]]:
            out.append(cells[i][j])
            passed += held[cells[i][j]]
        reached[i] = j + 1
        if j + 1 < len(b) and (i == 0 or reached[i - 1] > j + 1):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if i + 1 < len(a) and reached[i + 1] == j:
            heapq.heappush(heap, (a[i + 1] + b[j], i + 1, j))
    return np.array(out, dtype=np.int64)


def _centroids(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """``k`` means of the points; means that lose all points stay where they are."""
    means = points[np.random.default_rng(0).choice(len(points), k, replace=False)]
    for _ in range(rounds):
        nearest = ((means**2).sum(axis=1) - 2 * points @ means.T).argmin(axis=1)
        counts = np.bincount(nearest, minlength=k)
        sums = np.stack([np.bincount(nearest, column, k) for column in points.T], axis=1)
        means = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], means)
    return means


def fit_index(sample: np.ndarray, neighbours: int = NEIGHBOURS, centroids: int = CENTROIDS, recall: float = RECALL) -> MultiIndex:
    """An index for vectors like those of ``sample``, one a row and none zero."""
    vectors = unit(moderate(sample))
    halves = split_halves(vectors, -(-vectors.shape[1] // 2))
    k = min(centroids, len(vectors))
    index = MultiIndex(np.stack([_centroids(half, k) for half in halves]), 1.0)
    cells = index.cells(vectors)
    sizes = np.bincount(cells, minlength=k * k)
    needed = []
    for at, order in enumerate(index.visited(vectors[:SAMPLE_QUERIES], sizes)):
        near = vectors @ vectors[at]
        near[at] = -2
        best = np.argsort(-near, kind="stable")[: min(neighbours, len(vectors) - 1)]
        passed = np.zeros(k * k)
        passed[order] = np.cumsum(sizes[order])
        needed.append(passed[cells[best]] / len(vectors))
    needed = np.concatenate(needed)
    return index._replace(share=float(np.quantile(needed, recall, method="higher")) if len(needed) else 1.0)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of vectors of one length, in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return moderate(column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the rows that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )
    common = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("embedding") == (common["size"] if common else 0))


def _entries(rows: DataFrame, ids: int) -> DataFrame:
    """Every distinct vector with its ``ids`` smallest ids, and a hash to deal it by."""
    hashed = rows.withColumn("hash", F.xxhash64("embedding"))
    order = Window.partitionBy("hash", "embedding").orderBy("vec_id")
    first = hashed.withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= ids)
    return first.groupBy("hash", "embedding").agg(F.collect_set("vec_id").alias("ids"))


def nearest_in_tile(entries: pa.Table, queries: pa.Table, neighbours: int) -> pa.Table:
    """The nearest of a tile's entries for each of its queries, among the cells that the query visits."""
    if not (entries.num_rows and queries.num_rows):
        return _ANSWERS.empty_table()
    theirs, own = _matrix(entries.column("embedding")), _matrix(queries.column("embedding"))
    their_units, own_units = unit(theirs), unit(own)
    lists = entries.column("ids").combine_chunks()
    ids, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    firsts, asking = np.cumsum(sizes) - sizes, queries.column("vec_id").to_numpy()
    visits = np.unpackbits(np.frombuffer(b"".join(queries.column("visits").to_pylist()), np.uint8).reshape(len(own), -1), axis=1)
    second, last = entries.column("second").to_numpy(), max(len(theirs) - neighbours - 1, 0)
    out = []
    for at in range(0, len(own), _QUERIES_AT_ONCE):
        near = own_units[at : at + _QUERIES_AT_ONCE] @ their_units.T
        near[visits[at : at + _QUERIES_AT_ONCE][:, second] == 0] = -np.inf
        # Products of matrices are rounded differently from place to place: what comes close is measured once more.
        least = np.maximum(np.partition(near, last, axis=1)[:, last], -2) - 1e-9
        query, entry = np.nonzero(near >= least[:, None])
        a, b = own[at + query], theirs[entry]
        score = (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))
        query, score, found = np.repeat(query, sizes[entry]), np.repeat(score, sizes[entry]), ids[ranges(firsts[entry], sizes[entry])]
        others = np.flatnonzero(found != asking[at + query])
        order = others[np.lexsort((found[others], -score[others], query[others]))]
        order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < neighbours]
        out.append(pa.Table.from_arrays([pa.array(x) for x in (asking[at + query[order]], found[order], score[order])], schema=_ANSWERS))
    return pa.concat_tables(out)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS, centroids: int = CENTROIDS, recall: float = RECALL
) -> DataFrame:
    """The ``neighbours`` nearest of ``vectors(vec_id, embedding)`` for each of ``queries``, of the same form.

    Returns ``query_id, rank, vec_id, score``, nearest first, then by id.  The
    index is fitted on about ``SAMPLE`` distinct vectors, chosen by their hash.
    """
    work_root(vectors.sparkSession)
    # One id more than wanted, as a query's own is not among its neighbours.
    entries = _entries(usable(vectors), neighbours + 1).checkpoint()
    every = entries.count() // SAMPLE + 1
    sample = entries.where(F.pmod("hash", F.lit(every)) == 0).select("embedding").toArrow()
    if not sample.num_rows:
        sample = entries.select("embedding").limit(1).toArrow()
    if not sample.num_rows:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = fit_index(_matrix(sample.column("embedding")), neighbours, centroids, recall)
    k = index.centroids.shape[1]
    placed = add_columns(entries, ["embedding"], lambda batch: {"cell": index.cells(unit(_matrix(batch.column("embedding"))))}, "cell long")
    sizes = np.zeros(k * k, dtype=np.int64)
    for row in placed.groupBy("cell").count().collect():  # a row for each pair of centroids at most
        sizes[row["cell"]] = row["count"]
    parts = sizes.reshape(k, k).sum(axis=1) // TILE_ENTRIES + 1

    asked = usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding")).checkpoint()
    shares = asked.count() // TILE_QUERIES + 1

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, firsts, tiles, visits = [], [], [], []
            for row, cells in enumerate(index.visited(unit(_matrix(batch.column("embedding"))), sizes)):
                seen = np.zeros((k, k), dtype=bool)
                seen.ravel()[cells] = True
                for first in np.flatnonzero(seen.any(axis=1)).tolist():
                    for part in range(parts[first]):
                        rows.append(row)
                        firsts.append(first)
                        tiles.append(part)
                        visits.append(np.packbits(seen[first]).tobytes())
            sent = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*sent.columns, pa.array(firsts, pa.int64()), pa.array(tiles, pa.int64()), pa.array(visits, pa.binary())],
                names=["vec_id", "embedding", "first", "part", "visits"],
            )

    kind = asked.schema["embedding"].dataType.simpleString()
    asking = asked.mapInArrow(visit, f"vec_id long, embedding {kind}, first long, part long, visits binary").withColumn(
        "share", F.pmod(F.xxhash64("vec_id"), F.lit(shares))
    )
    tile_parts = F.element_at(F.array(*(F.lit(int(n)) for n in parts)), (F.col("first") + 1).cast("int"))
    tiles = (
        placed.select("embedding", "ids", "hash", F.expr(f"cell div {k}").alias("first"), (F.col("cell") % k).alias("second"))
        .withColumn("part", F.pmod("hash", tile_parts))
        .withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))
        .drop("hash")
    )
    key = ["first", "part", "share"]
    answers = tiles.groupBy(*key).cogroup(asking.groupBy(*key)).applyInArrow(
        lambda entries, queries: nearest_in_tile(entries, queries, neighbours), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest neighbours of every vector of ``embeddings`` whose id is a multiple of ``QUERY_EVERY``."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
