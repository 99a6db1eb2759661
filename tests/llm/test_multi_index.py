"""Nearest neighbours against comparing every pair.  The vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from cellar.llm import multi_index
from cellar.llm.multi_index import cells_by_distance, nearest_neighbours, usable

SCHEMA = "vec_id long, embedding array<float>, ids string, cell string"


def brute(rows, neighbours):
    """By query id: ``vec_id, score`` of the nearest other ids."""
    good = {}
    for i, vector, *_ in rows:
        if i is not None and vector and len(vector) == 5 and all(x is not None and math.isfinite(x) for x in vector) and any(vector):
            good[i] = np.array(vector, dtype=np.float32).astype(float)
    ids = np.array(sorted(good))
    vectors = np.array([good[i] for i in ids.tolist()])
    norms = np.sqrt((vectors**2).sum(axis=1))
    out = {}
    for i in ids[ids % 50 == 0].tolist():
        score = (vectors * good[i]).sum(axis=1) / (norms * np.sqrt((good[i] ** 2).sum()))
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:neighbours]
        out[i] = [(int(ids[j]), score[j]) for j in order]
    return out


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 5))
    vectors = (centres[rng.integers(0, 12, 900)] + rng.normal(scale=0.3, size=(900, 5))).astype(np.float32).tolist()
    vectors[300:600] = [vectors[100]] * 300
    odd = [None, [], [0.0] * 5, [1.0, None, 1.0, 1.0, 1.0], [math.nan] * 5, [math.inf, 1.0, 1.0, 1.0, 1.0], [1.0, 2.0], [3e38] * 5, [1e-44] * 5]
    made = list(enumerate(vectors)) + [(1000 + 50 * i, vector) for i, vector in enumerate(odd)] + [(None, vectors[0]), (50, vectors[50])]
    return [(i, vector, "clash", "clash") for i, vector in made]


def answers(frame):
    out = {}
    for row in sorted(frame.collect()):
        assert row.rank == len(out.setdefault(row.query_id, [])) + 1
        out[row.query_id].append((row.vec_id, row.score))
    return out


def queries(vectors):
    return vectors.where("vec_id % 50 = 0")


@pytest.mark.parametrize("tile", [1 << 15, 40])
def test_visiting_all_cells_finds_all_neighbours(spark, rows, monkeypatch, tile):
    monkeypatch.setattr(multi_index, "TILE_ENTRIES", tile)
    monkeypatch.setattr(multi_index, "TILE_QUERIES", max(tile // 10, 1))
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got, want = answers(nearest_neighbours(vectors, queries(vectors), 5, 4, 1.0)), brute(rows, 5)
    assert got.keys() == want.keys()
    for i, near in want.items():
        assert [j for j, _ in got[i]] == [j for j, _ in near]
        assert np.allclose([s for _, s in got[i]], [s for _, s in near], rtol=0, atol=1e-12)


def test_recall(spark, tables):
    vectors = spark.read.parquet(f"{tables('sf0.1')}/embeddings.parquet")
    got = answers(nearest_neighbours(vectors, queries(vectors)))
    table = usable(vectors).toPandas()
    ids, matrix = table["vec_id"].to_numpy(), np.stack(table["embedding"]).astype(float)
    matrix /= np.sqrt((matrix**2).sum(axis=1, keepdims=True))
    found = []
    for i in ids[ids % 50 == 0].tolist():
        near = np.where(ids == i, -2, matrix @ matrix[np.flatnonzero(ids == i)[0]])
        found.append(len({j for j, _ in got[i]} & set(ids[np.argsort(-near)[:5]].tolist())) / 5)
    assert np.mean(found) >= 0.9


def test_cells_come_in_order_of_distance():
    rng = np.random.default_rng(1)
    for _ in range(50):
        first, second, sizes = rng.integers(0, 9, 7).astype(float), rng.random(7), rng.integers(0, 4, 49)
        cells = cells_by_distance(first, second, sizes, sizes.sum())
        assert sorted(cells) == np.flatnonzero(sizes).tolist()
        assert (np.diff((first[:, None] + second).ravel()[cells]) >= 0).all()
        part = cells_by_distance(first, second, sizes, sizes.sum() / 2)
        assert (part == cells[: len(part)]).all() and sizes[part].sum() >= sizes.sum() / 2 > sizes[part[:-1]].sum()


def test_few_and_no_vectors(spark):
    some = spark.createDataFrame([(0, [1.0, 0.0], "", ""), (1, [1.0, 1.0], "", "")], SCHEMA)
    assert [(r.query_id, r.vec_id) for r in nearest_neighbours(some, queries(some)).collect()] == [(0, 1)]
    assert nearest_neighbours(some.limit(1), queries(some)).collect() == []
    nothing = some.where("vec_id > 5")
    assert nearest_neighbours(nothing, nothing).collect() == []
