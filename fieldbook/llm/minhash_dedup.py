"""Near duplicates by the Jaccard similarity of word shingles, found through bottom-k sketches.

One hash function numbers all shingles, and a text's sketch keeps its k smallest numbers. Texts as similar as asked share
most of their sketches, so of each sketch only the rarest values are looked up in inverted lists: enough of them that two
such texts meet, while values of passages that many texts quote come last and are seldom needed. Where texts meet, their
overlap and then the sketch of their union estimate the similarity. Texts that may be near form clusters, and inside a
cluster the full sets decide.

Long lists and large clusters are cut into blocks, and each two blocks meet in a task of their own. A task returns one
link for each text that belongs to another, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.llm.common import join_groups, whole_groups, written
from fieldbook.llm.components import connected_components
from fieldbook.sources.tables import read_table

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
HASH_SEED = 42
SKETCH_SIZE = 32
# Sketches may agree this much less than the sets should. Those of linked texts fall shorter about once in 30,000 pairs that
# have just the least similarity, and far more rarely above it.
MARGIN = 0.32
# Numbers that a block of texts holds at most, and how many a short text counts for.
BLOCK_VALUES, LEAST_WEIGHT = 1_000_000, 1_000
# Values that more texts of a block share than this are counted by a matrix product.
FREQUENT = 32


def shingle_set(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct hashes of a UTF-8 text's shingles in ascending order, A-Z lower-cased, words split at ASCII white space.

    A text with fewer words than a shingle is one shingle, and one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.int64)
    shingles = [b" ".join(words)]
    if len(words) > shingle_words:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(shingles)).view(np.int64))


def common_values(values: np.ndarray, owner: np.ndarray, owners: int) -> np.ndarray:
    """How many values each two owners share, as a matrix. An owner has each of its values once."""
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    _, number, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = np.zeros((owners, owners), np.int32)
    rare = (times[number] > 1) & (times[number] <= FREQUENT)
    few, who = number[rare], owner[rare]
    for step in range(1, FREQUENT):
        same = few[step:] == few[:-step]
        if not same.any():
            break
        np.add.at(shared, (who[step:][same], who[:-step][same]), 1)
    shared += shared.T
    often = times > FREQUENT
    column, who = (np.cumsum(often) - 1)[number[often[number]]], owner[often[number]]
    for start in range(0, int(often.sum()), 2048):
        some = (column >= start) & (column < start + 2048)
        has = np.zeros((owners, 2048), np.float32)
        has[who[some], column[some] - start] = 1
        shared += (has @ has.T).astype(np.int32)
    return shared


def smallest_linked(left: np.ndarray, right: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Labels after the links (left, right): the smallest of all that are linked over any number of steps."""
    while True:
        least = np.minimum(labels[left], labels[right])
        lower = labels.copy()
        np.minimum.at(lower, labels[left], least)
        np.minimum.at(lower, labels[right], least)
        lower = lower[lower]
        if (lower == labels).all():
            return lower[lower]
        labels = lower[lower]


def union_overlap(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For lines of two matrices of sketches, the share of their union's sketch that both have. Gaps hold the largest number."""
    both = np.sort(np.concatenate([a, b], 1), 1)
    new = np.ones(both.shape, bool)
    new[:, 1:] = both[:, 1:] != both[:, :-1]
    real = both != np.iinfo(np.int64).max
    place = np.cumsum(new & real, 1)
    return (~new & real & (place <= size)).sum(1) / np.maximum(1, np.minimum(place[:, -1], size))


def similar_sketches(values: np.ndarray, lengths: np.ndarray, size: int, least: float) -> np.ndarray:
    """A label for each sketch: sketches whose union estimates at least ``least`` have the same one, over any steps.

    The overlap alone settles most pairs. The union's sketch is only made for the others that aren't linked yet.
    """
    n = len(lengths)
    owner = np.repeat(np.arange(n), lengths)
    shared = common_values(values, owner, n)
    union = lengths[:, None] + lengths - shared
    kept = np.minimum(union, size)
    labels = smallest_linked(*np.nonzero(np.tril(shared - (union - kept) >= least * kept, -1)), np.arange(n))
    left, right = np.nonzero(np.tril((shared >= least * kept) & (labels[:, None] != labels), -1))
    lines = np.full((n, size), np.iinfo(np.int64).max)
    lines[np.arange(size) < lengths[:, None]] = values
    for start in range(0, len(left), 20_000):
        a, b = left[start:start + 20_000], right[start:start + 20_000]
        near = union_overlap(lines[a], lines[b], size) >= least
        labels = smallest_linked(a[near], b[near], labels)
    return labels


def similar_sets(values: np.ndarray, lengths: np.ndarray, least_percent: int) -> np.ndarray:
    """A label for each set: sets that share at least so many hundredths of their union have the same one, over any steps."""
    shared = common_values(values, np.repeat(np.arange(len(lengths)), lengths), len(lengths)).astype(np.int64)
    union = lengths[:, None] + lengths - shared
    return smallest_linked(*np.nonzero(np.tril(100 * shared >= least_percent * union, -1)), np.arange(len(lengths)))


def _link_groups(rows: DataFrame, label: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Links (a, b) between members of the same ``key``, as ``label`` finds them in each two blocks of a key.

    ``rows`` has key, node and the array ``numbers``. A key with few numbers is one block.
    """
    weight = F.greatest(F.size("numbers"), F.lit(LEAST_WEIGHT)).cast("long")
    sizes = rows.groupBy("key").agg(F.ceil(F.sum(weight) / BLOCK_VALUES).alias("blocks"), F.count("*").alias("members")).where("members > 1")
    dealt = join_groups(rows, sizes, "key").where("blocks is not null")
    own = F.pmod(F.xxhash64("node"), "blocks")
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: b != own)
    meets = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.transform(others, lambda b: F.least(b, own) * F.col("blocks") + F.greatest(b, own)))
    dealt = dealt.select("key", F.explode(meets).alias("pair"), "node", "numbers")

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["key", "pair"]):
            nodes, lists = table["node"].to_numpy(), table["numbers"].combine_chunks()
            lengths, values = lists.value_lengths().to_numpy().astype(np.int64), lists.flatten().to_numpy()
            ends = np.concatenate([[0], np.cumsum(lengths)])
            found = []
            for a, b in zip(starts, starts[1:]):
                if b - a > 1:
                    labels = label(values[ends[a]:ends[b]], lengths[a:b])
                    moved = np.nonzero(labels != np.arange(b - a))[0]
                    found.append(np.stack([nodes[a:b][moved], nodes[a:b][labels[moved]]]))
            if found:
                a, b = np.concatenate(found, 1)
                yield pa.record_batch({"a": a, "b": b})

    return dealt.repartition("key", "pair").sortWithinPartitions("key", "pair").mapInArrow(links, "a long, b long")


def _row_key(text: str) -> F.Column:
    return F.xxhash64("_id", text)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    least_percent: int = LEAST_PERCENT, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Each row's id, ``n_shingles`` and ``component_id``, the smallest id it is linked to over any number of links.

    Two texts are linked if they share at least ``least_percent`` hundredths of all their distinct shingles. Texts without
    words, or null, are linked with nothing, not even each other. Repeated rows are returned each; rows that only share an
    id are not linked by it. Null ids are ignored when the smallest is chosen. Other columns are ignored.
    """
    least_share = least_percent / 100 - MARGIN
    docs = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))

    @F.arrow_udf("struct<n: long, digest: string, sketch: array<long>>")
    def sketches(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts.cast(pa.binary()):
            found = shingle_set(t.as_py(), shingle_words)
            rows.append({"n": len(found), "digest": hashlib.md5(found).hexdigest(), "sketch": found[:sketch_size]})
        return pa.array(rows, pa.struct([("n", pa.int64()), ("digest", pa.string()), ("sketch", pa.list_(pa.int64()))]))

    prints = written(docs.select("_id", _row_key("_text").alias("row_key"), sketches("_text").alias("s")).select("_id", "row_key", "s.*"), "sketches")
    # Equal sets are one node; the nodes' numbers must be the same each time they are read.
    nodes = prints.where("n > 0").groupBy("digest").agg(F.min(F.struct("row_key", "sketch")).alias("first"), F.min("_id").alias("least_id"))
    nodes = written(nodes.select("digest", "first.*", "least_id", F.monotonically_increasing_id().alias("node")), "distinct-sets")

    values = nodes.select("node", F.size("sketch").alias("size"), F.explode("sketch").alias("key"))
    times = values.groupBy("key").agg(F.count("*").alias("times")).where("times > 1")
    common = join_groups(values, times, "key").where("times is not null")
    own = Window.partitionBy("node")
    surplus = F.count("*").over(own) - F.greatest(F.floor(F.col("size") * least_share), F.lit(1))
    common = common.withColumn("surplus", surplus).withColumn("place", F.row_number().over(own.orderBy("times", "key")))
    posted = common.where("place <= surplus + 1").select("node", "key").join(nodes.select("node", F.col("sketch").alias("numbers")), "node")
    near = connected_components(_link_groups(posted, lambda v, n: similar_sketches(v, n, sketch_size, least_share)))

    clustered = near.withColumnRenamed("root", "key").join(nodes.select("node", "row_key"), "node")

    @F.arrow_udf("array<long>")
    def whole_sets(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py(), shingle_words) for t in texts.cast(pa.binary())], pa.list_(pa.int64()))

    members = docs.withColumn("row_key", _row_key("_text")).join(clustered, "row_key").select("key", "node", whole_sets("_text").alias("numbers"))
    members = written(members, "sets-in-clusters")
    roots = connected_components(_link_groups(members, lambda v, n: similar_sets(v, n, least_percent)))

    rooted = nodes.select("digest", "node", "least_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    components = join_groups(rooted.select("digest", "root"), smallest, "root").select("digest", "component_id")
    found = join_groups(prints.select("_id", "n", F.when(F.col("n") > 0, F.col("digest")).alias("digest")), components, "digest")
    return found.select(F.col("_id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "_id").alias("component_id"))


def document_similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of distinct 3-word shingles and the group of texts at 85 % similarity it belongs to."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, least_percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
