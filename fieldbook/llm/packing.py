"""Training sequences of documents that belong together, packed by lexical retrieval.

Every window of a sequence's length is opened by a seed document and filled with the seed's best unused
neighbours by BM25 over token ids. The neighbour that crosses the window's end is cut there, and its rest is
the next seed, so windows are full and no token is lost. The inverted index is sharded: all documents of the corpus
are first sorted by topic, so that a shard holds what belongs together, wherever it was stored. Each task then reads
its documents in runs of a bounded number of tokens, indexes one run at a time, and carries an unfinished window over
to the next. Document frequencies and the mean length come from the whole corpus.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.bpe import codec, default_vocabulary
from fieldbook.llm.common import hashed_sample, in_small_batches, written
from fieldbook.llm.topics import DIMENSIONS, grow_tree, term_vector
from fieldbook.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Tokens that one shard of the index holds.
SHARD_TOKENS = 4_000_000
# Shards that one task packs at most, where the session's number of shuffle partitions would make it more.
TASK_SHARDS = 32
# Documents from which topics are learnt.
TOPIC_SAMPLE = 8192
# Documents for each task, and in all, whose topics tell where tasks begin.
BOUND_SAMPLE, MOST_SAMPLED = 100, 1_000_000
# A seed is searched by its most telling terms, unless the caller asks for another number.
QUERY_TERMS = 24
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


@dataclass
class CorpusTerms:
    """What BM25 needs to know of the whole corpus; ``rarity`` has one entry for each token id."""

    rarity: np.ndarray
    documents: int
    tokens: int

    @property
    def mean_tokens(self) -> float:
        return self.tokens / max(1, self.documents)


def corpus_terms(encoded: DataFrame, vocabulary_size: int) -> CorpusTerms:
    """Count documents by token id: one row for each id and task is shuffled, one for each id collected."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, documents, tokens = np.zeros(vocabulary_size, np.int64), 0, 0
        for batch in batches:
            for ids in batch.column("ids"):
                ids = np.frombuffer(ids.as_py(), np.uint16)
                seen[np.unique(ids)] += 1
                documents, tokens = documents + 1, tokens + len(ids)
        terms = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-2, -1, *terms.tolist()], pa.int64()), pa.array([documents, tokens, *seen[terms].tolist()], pa.int64())], ["term", "n"])

    counted = encoded.select("ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    totals = {r.term: r.n for r in counted}
    documents, tokens = totals.pop(-2, 0), totals.pop(-1, 0)
    found = np.zeros(vocabulary_size)
    found[list(totals)] = list(totals.values())
    return CorpusTerms(np.log1p((documents - found + 0.5) / (found + 0.5)), documents, tokens)


def partition_bounds(sample: list[tuple[int, int, int]], partitions: int) -> list[tuple[int, int]]:
    """The places (topic, hash) that part a sample of (topic, hash, tokens) into equal shares of its tokens."""
    sample = sorted(sample)
    ends = np.cumsum([tokens for _, _, tokens in sample]) if sample else np.zeros(1)
    cuts = np.searchsorted(ends, ends[-1] * np.arange(1, partitions) / partitions)
    return [sample[i][:2] for i in sorted(set(cuts.tolist()))] if sample else []


def sorted_by_topic(encoded: DataFrame, id_col: str, corpus: CorpusTerms) -> DataFrame:
    """Deal all documents out anew, so that those with similar terms follow each other in one task.

    The order is by topic, then by the most telling term, then by a hash of the id: topics of any size spread
    over as many tasks as they need. A sample tells where tasks begin, so each document's topic is found once.
    """
    spark = encoded.sparkSession
    rarity = spark.sparkContext.broadcast(corpus.rarity)

    @F.arrow_udf("binary")
    def vector(documents: pa.Array) -> pa.Array:
        return pa.array([term_vector(np.frombuffer(d.as_py(), np.uint16), rarity.value)[0].tobytes() for d in documents], pa.binary())

    sample = hashed_sample(encoded, id_col, TOPIC_SAMPLE).select(vector("ids").alias("vector")).collect()
    tree = spark.sparkContext.broadcast(grow_tree(np.array([np.frombuffer(r.vector, np.int64) for r in sample]).reshape(-1, DIMENSIONS)))

    def topics_of(documents: pa.Array) -> list[int]:
        found = [term_vector(np.frombuffer(d.as_py(), np.uint16), rarity.value) for d in documents]
        topics = tree.value.topics(np.array([v for v, _ in found]).reshape(-1, DIMENSIONS))
        return [t << 16 | term for t, (_, term) in zip(topics.tolist(), found)]

    @F.arrow_udf("long")
    def topic(documents: pa.Array) -> pa.Array:
        return pa.array(topics_of(documents), pa.int64())

    shards = corpus.tokens / SHARD_TOKENS
    partitions = max(1, ceil(min(shards, max(int(spark.conf.get("spark.sql.shuffle.partitions")), shards / TASK_SHARDS))))
    placed = encoded.withColumn("_place", F.xxhash64(id_col, "ids"))
    share = min(1.0, min(BOUND_SAMPLE * partitions, MOST_SAMPLED) / max(1, corpus.documents))
    chosen = placed.where(F.pmod("_place", F.lit(1 << 40)) < int(share * (1 << 40))) if partitions > 1 else placed.limit(0)
    rows = chosen.select(topic("ids").alias("topic"), "_place", F.octet_length("ids").alias("size")).collect()
    bounds = spark.sparkContext.broadcast(partition_bounds([tuple(r) for r in rows], partitions))

    @F.arrow_udf("struct<topic: long, partition: int>")
    def home(documents: pa.Array, places: pa.Array) -> pa.Array:
        topics = topics_of(documents)
        homes = [bisect_right(bounds.value, key) for key in zip(topics, places.to_pylist())]
        return pa.StructArray.from_arrays([pa.array(topics, pa.int64()), pa.array(homes, pa.int32())], ["topic", "partition"])

    keyed = placed.withColumn("_home", home("ids", "_place"))
    return keyed.repartitionById(partitions, F.col("_home.partition")).sortWithinPartitions("_home.topic", "_place").drop("_home", "_place")


class Shard:
    """An inverted index of some documents, each an array of token ids."""

    def __init__(self, documents: list[np.ndarray], corpus: CorpusTerms):
        counted = [np.unique(ids, return_counts=True) for ids in documents]
        sizes = np.array([len(terms) for terms, _ in counted])
        lengths = np.array([len(ids) for ids in documents])
        terms = np.concatenate([t for t, _ in counted])
        times = np.concatenate([n for _, n in counted])
        spread = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths / corpus.mean_tokens)
        weights = corpus.rarity[terms] * times * (SATURATION + 1) / (times + np.repeat(spread, sizes))
        order = np.argsort(terms, kind="stable")
        self.holders, self.weights = np.repeat(np.arange(len(documents)), sizes)[order], weights[order]
        self.ends = np.cumsum(np.bincount(terms, minlength=len(corpus.rarity)))
        self.documents = [(terms[e - n:e], weights[e - n:e]) for e, n in zip(np.cumsum(sizes).tolist(), sizes.tolist())]

    def scores(self, seed: int, query_terms: int | None = QUERY_TERMS) -> np.ndarray:
        """Every document's BM25 score for the seed's most telling terms, or for all with None."""
        terms, weights = self.documents[seed]
        if query_terms and len(terms) > query_terms:
            terms = terms[np.argpartition(-weights, query_terms)[:query_terms]]
        lists = [slice(self.ends[t - 1] if t else 0, self.ends[t]) for t in terms.tolist()]
        return np.bincount(np.concatenate([self.holders[x] for x in lists]),
                           np.concatenate([self.weights[x] for x in lists]), len(self.documents))


def retrieval_order(documents: list[np.ndarray], corpus: CorpusTerms, filled: int, window: int,
                    query_terms: int | None = QUERY_TERMS) -> list[int]:
    """The order in which documents fill windows one after another, the first of which holds ``filled`` tokens."""
    shard, order, next_unused = Shard(documents, corpus), [], 0
    unused = np.ones(len(documents), bool)
    scores = None
    while len(order) < len(documents):
        best = -1 if scores is None else int(np.argmax(scores))
        if best < 0 or scores[best] <= 0:
            while not unused[next_unused]:
                next_unused += 1
            best = next_unused
        order.append(best)
        unused[best] = False
        opened = scores is None
        filled += len(documents[best])
        if filled >= window:
            filled %= window
            opened, scores = filled > 0, None
        if opened:
            scores = shard.scores(best, query_terms) * unused
        elif scores is not None:
            scores[best] = 0
    return order


def power_of_two_parts(tokens: int) -> list[int]:
    return [1 << i for i in reversed(range(tokens.bit_length())) if tokens >> i & 1]


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text: str = "text", vocabulary: str | None = None,
                   window: int = SEQUENCE_TOKENS, query_terms: int | None = QUERY_TERMS) -> DataFrame:
    """Cut and order all documents into sequences of ``window`` tokens; one row for each piece of a document.

    Columns: the document's id, ``start`` (tokens of the document before the piece), ``length``, ``ids`` (as
    little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Every document
    ends with an end mark, which is all that a null or empty text has. What is left over in a task becomes
    sequences whose lengths are powers of two, so nothing is padded. Repeated rows are packed each.
    """
    path = vocabulary or default_vocabulary()
    size = len(codec(path).names)
    if size > 1 << 16:
        raise ValueError("token ids must fit in 16 bits")

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        ids, ends = codec(path).encode(texts)
        ids = ids.astype(np.uint16)
        mark = np.array([END_OF_DOCUMENT], np.uint16).tobytes()
        return pa.array([ids[a:b].tobytes() + mark for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())], pa.binary())

    encoded = written(in_small_batches(docs).select(F.col(id_col), encode(text).alias("ids")), "token-ids")
    corpus = corpus_terms(encoded, size)
    id_type = encoded.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec.cache_clear()  # all texts are encoded: the worker's remembered words have done their work
        first = TaskContext.get().partitionId() << 40
        state = {"sequence": first, "filled": 0}
        open_pieces: list[tuple] = []

        def placed(names: list, documents: list[np.ndarray]) -> Iterator[tuple]:
            """The pieces of all finished windows; those of the unfinished one wait."""
            for i in retrieval_order(documents, corpus, state["filled"], window, query_terms):
                ids, start = documents[i].astype("<u4"), 0
                while start < len(ids):
                    part = ids[start:start + window - state["filled"]]
                    open_pieces.append((names[i], start, len(part), part.tobytes(), len(ids), state["sequence"], state["filled"]))
                    start += len(part)
                    state["filled"] += len(part)
                    if state["filled"] == window:
                        yield from open_pieces
                        open_pieces.clear()
                        state.update(sequence=state["sequence"] + 1, filled=0)

        def rest() -> Iterator[tuple]:
            """The last window's pieces, cut where sequences of a power of two end."""
            parts, offset, sequence = power_of_two_parts(state["filled"]), 0, state["sequence"]
            for name, start, length, ids, tokens, _, _ in open_pieces:
                while length:
                    n = min(length, parts[0] - offset)
                    yield name, start, n, ids[:4 * n], tokens, sequence, offset
                    start, length, ids, offset = start + n, length - n, ids[4 * n:], offset + n
                    if offset == parts[0]:
                        parts, offset, sequence = parts[1:], 0, sequence + 1

        names, documents, tokens, kind = [], [], 0, None
        for batch in batches:
            kind = batch.schema.field(0).type
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                names.append(name)
                documents.append(np.frombuffer(ids.as_py(), np.uint16))
                tokens += len(documents[-1])
                if tokens >= SHARD_TOKENS:
                    yield table(placed(names, documents), kind)
                    names, documents, tokens = [], [], 0
        if documents:
            yield table(placed(names, documents), kind)
        if open_pieces:
            yield table(rest(), kind)

    def table(pieces: Iterator[tuple], kind: pa.DataType) -> pa.RecordBatch:
        types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        columns = list(zip(*pieces)) or [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return sorted_by_topic(encoded, id_col, corpus).mapInArrow(pack, f"`{id_col}` {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return with_checksums(pack_documents(read_table(spark, folder, "documents")))
