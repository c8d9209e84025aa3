"""Hard negatives for contrastive training: vectors of another label that an anchor finds almost as near as a positive.

All scores are exact: components become whole numbers, and anchors are multiplied with the other vectors in int64 tiles by
Strassen's method, which needs seven products of half the size instead of eight. Anchors are sent out in blocks of a
bounded size. Each block passes over all vectors twice: first for the anchors' positives, then for the negatives whose
scores lie in the positives' windows. A task keeps the best few rows of each anchor or window in view, and
what tasks return is merged in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.llm.common import written

SCALE = 256
POSITIVES = NEGATIVES = 5
LEAST_SHARE = 80  # in hundredths of the positive's score
BLOCK_BYTES = 8 << 20
# Scores that a task holds at once.
TILE_SCORES = 1 << 22
# Matrices with a side up to this are multiplied directly.
LEAF = 64
# Components from this size on are left out: their products might not fit a long.
LARGEST = 1 << 24
EXACT_IN_DOUBLE = 1 << 53

LOW = np.iinfo(np.int64).min


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two small int64 matrices; doubles are used where they can hold each sum exactly."""
    if not a.size or not b.size:
        return np.zeros((len(a), b.shape[1]), np.int64)
    if int(np.abs(a).max()) * int(np.abs(b).max()) * a.shape[1] < EXACT_IN_DOUBLE:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The exact product of two int64 matrices. Odd sides are padded with zeros; sums that overflow cancel out again."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= leaf:
        return _product(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    m1 = strassen(a11 + a22, b11 + b22, leaf)
    m2 = strassen(a21 + a22, b11, leaf)
    m3 = strassen(a11, b12 - b22, leaf)
    m4 = strassen(a22, b21 - b11, leaf)
    m5 = strassen(a11 + a12, b22, leaf)
    m6 = strassen(a21 - a11, b11 + b12, leaf)
    m7 = strassen(a12 - a22, b21 + b22, leaf)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


class Best:
    """The best ``k`` rows of each group seen so far: highest score first, ties by smaller id. Two of them can be merged."""

    def __init__(self, groups: int, k: int) -> None:
        self.k = k
        self.rows = np.zeros((3, 0), np.int64)  # group, negated score, id
        self.waiting: list[np.ndarray] = []
        self.least = np.full(groups, LOW)  # what a row must reach to count

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        self.waiting.append(np.stack([group, -score, ids]))
        if sum(rows.shape[1] for rows in self.waiting) > len(self.least):
            self.merge()

    def merge(self) -> None:
        rows = np.concatenate([self.rows, *self.waiting], 1)
        self.waiting = []
        rows = rows[:, np.lexsort(rows[::-1])]
        first = np.searchsorted(rows[0], rows[0])
        place = np.arange(rows.shape[1]) - first
        self.rows = rows[:, place < self.k]
        full = rows[:, place == self.k - 1]
        self.least[full[0]] = -full[1]

    def offer(self, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray, first_group: int = 0) -> None:
        """Add the fitting entries of a matrix that has a line for each group from ``first_group`` on."""
        least = self.least[first_group:first_group + len(scores)].copy()
        scores = np.where(fits, scores, LOW)
        if scores.shape[1] > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, 1)[:, -self.k])
        line, column = np.nonzero(fits & (scores >= least[:, None]))
        if len(line):
            self.add(line + first_group, scores[line, column], ids[column])


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id``, ``label`` and ``v``, the components times ``scale`` rounded down, without rows that take no part."""
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale))
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double") * scale) < LARGEST, F.lit(False)) & ~F.isnan(c))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select("vec_id", "label", x.alias("v"))


def _matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as lines of a matrix, filled up with zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy()
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def _scan(rows: DataFrame, groups: int, k: int, offer: Callable[[Best, np.ndarray, np.ndarray, np.ndarray], None], width: int,
          tile: int) -> DataFrame:
    """The best rows of each group over all vectors: found by each task for its rows, ``tile`` at a time, then merged."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Best(groups, k)
        for batch in batches:
            for start in range(0, batch.num_rows, tile):
                part = batch.slice(start, tile)
                offer(found, _matrix(part["v"], width), part["vec_id"].to_numpy(), part["label"].to_numpy())
        found.merge()
        group, score, ids = found.rows
        yield pa.record_batch({"group": group, "score": -score, "vec_id": ids})

    parts = rows.mapInArrow(best, "group long, score long, vec_id long")
    order = Window.partitionBy("group").orderBy(F.desc("score"), "vec_id")
    return parts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _mine(rows: DataFrame, anchors: pa.Table, width: int, positives: int, negatives: int, least_share: int) -> DataFrame:
    """The hard negatives of one block of anchors."""
    ids, labels, matrix = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), _matrix(anchors["v"], width)
    tile = max(1, TILE_SCORES // len(ids))

    def positive(found: Best, tile: np.ndarray, vec_ids: np.ndarray, vec_labels: np.ndarray) -> None:
        found.offer(strassen(matrix, tile.T), (labels[:, None] == vec_labels) & (ids[:, None] != vec_ids), vec_ids)

    nearest = _scan(rows, len(ids), positives, positive, width, tile).toArrow()
    place = nearest["group"].to_numpy() * positives + nearest["rank"].to_numpy() - 1
    # A line for each anchor's first, second, ... positive; anchors with fewer have windows that nothing fits.
    top, bottom = np.full((positives, len(ids)), -1), np.zeros((positives, len(ids)), np.int64)
    top[place % positives, place // positives] = nearest["score"].to_numpy()
    bottom[:] = top * least_share

    def negative(found: Best, tile: np.ndarray, vec_ids: np.ndarray, vec_labels: np.ndarray) -> None:
        scores = strassen(matrix, tile.T)
        other = labels[:, None] != vec_labels
        for i in range(positives):
            fits = other & (scores <= top[i][:, None]) & (scores * 100 >= bottom[i][:, None])
            found.offer(scores, fits, vec_ids, i * len(ids))

    spark = rows.sparkSession
    mined = _scan(rows, positives * len(ids), negatives, negative, width, tile).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
    group = nearest["group"].to_numpy() + (nearest["rank"].to_numpy() - 1) * len(ids)
    windows = pa.table({"group": group, "anchor_id": ids[nearest["group"].to_numpy()], "positive_id": nearest["vec_id"], "positive_score": nearest["score"]})
    return mined.join(F.broadcast(spark.createDataFrame(windows)), "group").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hard_negatives(vectors: DataFrame, is_anchor: str, scale: int = SCALE, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_share: int = LEAST_SHARE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the best rows of other labels just below it.

    ``vectors`` has vec_id, label and embedding, ``is_anchor`` is an SQL condition. A negative scores at most what the
    positive does and at least ``least_share`` hundredths of that; higher scores come first, ties by smaller vec_id.
    Rows with a null or non-finite value, or a component of 65,536 and more, take no part. Shorter vectors count as filled
    up with zeros. Rows that repeat a vec_id each count as a neighbour. An anchor without a positive or without a negative
    has no row, and neither has an empty table. Other columns are ignored.
    """
    rows = written(whole_vectors(vectors, scale), "whole-vectors")
    width, count = rows.agg(F.max(F.size("v")), F.count_if(F.expr(is_anchor))).first()
    blocks = max(1, -(-count * 8 * (width or 1) * 5 // 4 // block_bytes))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    found = [rows.sparkSession.createDataFrame([], schema)]
    for block in range(blocks):
        anchors = rows.where(is_anchor).where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if anchors.num_rows:
            mined = _mine(rows, anchors, width, positives, negatives, least_share)
            found.append(written(mined, "hard-negatives"))
    return reduce(DataFrame.union, found)
