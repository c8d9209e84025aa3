"""Approximate nearest neighbours by inner product with an inverted multi-index.

Each half of a vector is quantised by its own codebook, and a pair of centroids names a cell. A query walks the
pairs in order of their summed nearness, with a heap, until the visited cells hold the wanted share of all
vectors; the vectors in them are then ranked by their exact inner product. Cells are laid end to end and cut into
blocks of equal size, so a crowded cell is spread over several tasks, and queries go only to blocks they visit.
A query takes along the score of its k-th best vector in a sample of the cells it visits. What scores less can't be
among its k nearest, so blocks return few vectors for it and not k each.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.llm.common import hashed_sample, written
from fieldbook.sources.tables import read_table

NEIGHBOURS = 20
CENTROIDS = 64
# Vectors that the codebooks are fitted on and that give queries their least score; every vector is indexed.
SAMPLE_VECTORS = 20_000
# A query visits cells with this share of all vectors, and at least so many. Vectors without clusters need half of
# them for 95 % of the true neighbours; clustered ones reach that with far fewer.
VISITED_SHARE = 0.5
VISITED_LEAST = 2_000
BLOCK_VECTORS = 2_048
BLOCK_QUERIES = 8_192
# Scores of the same vectors can differ by rounding between block sizes; those this close are computed anew.
ROUNDING = 1e-9


def as_matrix(vectors: pa.Array, dimensions: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The usable vectors in double precision, and which rows they are.

    Null and zero vectors, vectors with null or non-finite components and those of another length are left out.
    """
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    dimensions = dimensions or int(np.bincount(lengths).argmax() if len(lengths) else 0)
    right = np.flatnonzero((lengths == dimensions) & (lengths > 0))
    flat = vectors.take(pa.array(right)).flatten().cast(pa.float64()).fill_null(float("nan"))
    rows = flat.to_numpy(zero_copy_only=False).reshape(len(right), dimensions)
    usable = np.isfinite(rows).all(1) & rows.any(1)
    return rows[usable], right[usable]


def k_means(points: np.ndarray, k: int, rounds: int = 10, seed: int = 0) -> np.ndarray:
    centroids = points[np.random.default_rng(seed).choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        own = nearest(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, points)
        counts = np.bincount(own, minlength=len(centroids))[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids ** 2).sum(1) - 2 * points @ centroids.T).argmin(1)


@dataclass
class MultiIndex:
    """Two codebooks, and where each cell begins when all cells are laid end to end."""

    books: list[np.ndarray]
    starts: np.ndarray | None = None

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        half = self.books[0].shape[1]
        return nearest(vectors[:, :half], self.books[0]) * len(self.books[1]) + nearest(vectors[:, half:], self.books[1])

    def visited(self, query: np.ndarray, wanted: int) -> list[int]:
        """Non-empty cells in order of the centroids' summed inner product with the query, up to ``wanted`` vectors."""
        half, width, starts = self.books[0].shape[1], len(self.books[1]), self.starts
        near = [self.books[0] @ query[:half], self.books[1] @ query[half:]]
        first, second = (np.argsort(-x).tolist() for x in near)
        one, two = ((-np.sort(-x)).tolist() for x in near)
        heap, cells, seen = [(-one[0] - two[0], 0, 0)], [], 0
        while heap and seen < wanted:
            _, i, j = heapq.heappop(heap)
            cell = first[i] * width + second[j]
            if held := starts[cell + 1] - starts[cell]:
                cells.append(cell)
                seen += held
            if j + 1 < len(two):
                heapq.heappush(heap, (-one[i] - two[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (-one[i + 1] - two[0], i + 1, 0))
        return cells


def least_scores(ids: np.ndarray, vectors: np.ndarray, cells: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 visits: list[list[int]], k: int) -> list[float]:
    """For each query, the k-th best score of the given vectors in cells it visits; minus infinity for fewer than k."""
    least = []
    for first in range(0, len(queries), 128):
        some = slice(first, first + 128)
        for query_id, visited, scores in zip(query_ids[some], visits[some], queries[some] @ vectors.T):
            scores = scores[np.isin(cells, np.array(visited, np.int64), kind="table") & (ids != query_id)]
            least.append(float(np.partition(scores, -k)[-k]) - ROUNDING if len(scores) >= k else -np.inf)
    return least


def best_in_block(ids: np.ndarray, vectors: np.ndarray, cells: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  visits: list[np.ndarray], floors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best vectors of a block among the cells it visits, if they reach its least score.

    Returns query ids, vector ids and scores.
    """
    order = np.argsort(cells, kind="stable")
    ids, vectors, cells = ids[order], vectors[order], cells[order]
    found = []
    for first in range(0, len(queries), 512):
        some = slice(first, first + 512)
        scores = np.full((len(queries[some]), len(ids)), -np.inf)
        visitor = np.repeat(np.arange(len(scores)), [len(v) for v in visits[some]])
        visited = np.concatenate(visits[some])
        by_cell = np.argsort(visited, kind="stable")
        visitor, visited = visitor[by_cell], visited[by_cell]
        for cell in np.unique(visited):
            rows = slice(*np.searchsorted(cells, [cell, cell + 1]))
            who = visitor[slice(*np.searchsorted(visited, [cell, cell + 1]))]
            scores[who, rows] = queries[some][who] @ vectors[rows].T
        scores[query_ids[some, None] == ids] = -np.inf
        for q, row in enumerate(scores, first):
            least = np.partition(row, -k)[-k] - ROUNDING if len(row) > k else -np.inf
            close = np.flatnonzero((row >= max(least, floors[q])) & (row > -np.inf))
            exact = (vectors[close] * queries[q]).sum(1)
            top = np.lexsort((ids[close], -exact))[:k]
            found.append((np.full(len(top), query_ids[q]), ids[close[top]], exact[top]))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector: str = "embedding",
                       k: int = NEIGHBOURS, share: float = VISITED_SHARE) -> DataFrame:
    """The k nearest vectors found for each query: ``query_id``, ``rank`` from 1, the vector's id, ``score``.

    Both tables hold integer ids and vectors. A vector with a query's own id is no candidate for it, and ties go to
    smaller ids. Vectors that are null, zero, of another length or not finite take no part, nor do rows without an id.
    """
    spark = vectors.sparkSession
    empty = spark.createDataFrame([], f"query_id long, rank int, `{id_col}` long, score double")
    rows = vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(vector).alias("v"))
    sampled = hashed_sample(rows, "id", SAMPLE_VECTORS).toArrow()
    sample, where = as_matrix(sampled.column("v").combine_chunks())
    sample_ids = sampled.column("id").to_numpy()[where]
    if not len(sample):
        return empty
    size = sample.shape[1]
    index = MultiIndex([k_means(sample[:, :size // 2], CENTROIDS), k_means(sample[:, size // 2:], CENTROIDS, seed=1)])

    sample_cells = index.cells(sample)

    @F.arrow_udf("int")
    def cell_of(v: pa.Array) -> pa.Array:
        usable, where = as_matrix(v, size)
        cells = np.full(len(v), -1, np.int32)
        cells[where] = index.cells(usable)
        return pa.array(cells)

    entries = written(rows.withColumn("cell", cell_of("v")).where("cell >= 0"), "vector-cells")
    counts = np.zeros(len(index.books[0]) * len(index.books[1]) + 1, np.int64)
    for r in entries.groupBy("cell").count().collect():
        counts[r["cell"] + 1] = r["count"]
    index.starts = np.cumsum(counts)
    total = int(index.starts[-1])
    block_size = -(-total // -(-total // BLOCK_VECTORS))
    wanted = max(VISITED_LEAST, int(share * total))
    asked = queries.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("query_id"), F.col(vector).alias("q"))
    chunks = max(1, -(-asked.count() // BLOCK_QUERIES))

    @F.arrow_udf("array<struct<block: int, cells: array<int>, floor: double>>")
    def visits(query_id: pa.Array, q: pa.Array) -> pa.Array:
        usable, where = as_matrix(q, size)
        out = [[] for _ in range(len(q))]
        visited = [index.visited(query, wanted) for query in usable]
        floors = least_scores(sample_ids, sample, sample_cells, query_id.to_numpy()[where], usable, visited, k)
        for i, cells, floor in zip(where.tolist(), visited, floors):
            blocks: dict[int, list[int]] = {}
            for cell in cells:
                for block in range(index.starts[cell] // block_size, (index.starts[cell + 1] - 1) // block_size + 1):
                    blocks.setdefault(block, []).append(cell)
            out[i] = [{"block": b, "cells": c, "floor": floor} for b, c in blocks.items()]
        return pa.array(out, pa.list_(pa.struct([("block", pa.int32()), ("cells", pa.list_(pa.int32())), ("floor", pa.float64())])))

    @F.arrow_udf("int")
    def block_of(cell: pa.Array, spread: pa.Array) -> pa.Array:
        """A vector's block, from its cell's place and a number from 0 to 1 that spreads it within the cell."""
        cell, spread = cell.to_numpy(), spread.to_numpy()
        place = index.starts[cell] + (spread * (index.starts[cell + 1] - index.starts[cell])).astype(np.int64)
        return pa.array((place // block_size).astype(np.int32))

    def search(there: pa.Table, asking: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if there.num_rows and asking.num_rows:
            v, _ = as_matrix(there.column("v").combine_chunks(), size)
            q, _ = as_matrix(asking.column("q").combine_chunks(), size)
            cells = [np.array(c) for c in asking.column("cells").to_pylist()]
            found = best_in_block(there.column("id").to_numpy(), v, there.column("cell").to_numpy(),
                                  asking.column("query_id").to_numpy(), q, cells, asking.column("floor").to_numpy(), k)
        return pa.table(dict(zip(("query_id", "id", "score"), found)))

    spread = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    blocks = entries.withColumn("block", block_of("cell", spread)).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    probes = asked.withColumn("visit", F.explode(visits("query_id", "q"))).select(
        "query_id", "q", "visit.*", F.pmod(F.xxhash64("query_id"), F.lit(chunks)).cast("int").alias("chunk"))
    near = blocks.groupBy("block", "chunk").cogroup(probes.groupBy("block", "chunk")).applyInArrow(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all others."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
