"""Near duplicates by SimHash, found through an inverted index of the fingerprints' bytes.

Fingerprints that differ in at most d of 64 bits share at least 8 - d of their 8 bytes in place. The index
therefore posts each distinct fingerprint under every choice of 8 - d byte positions with their values: two
that meet under a key share that guaranteed number of bytes, all others are never compared. Lists for single
bytes would hold a fixed part of the corpus each; these lists hold at most 256^d fingerprints at any size.
Those that meet are verified bit by bit. A list yields links to one member of each linked group, not all pairs,
so large groups stay cheap and no link between groups is lost.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.common import in_small_batches, join_groups, written
from fieldbook.llm.components import connected_components
from fieldbook.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number; 0 if it has no word.

    A-Z are lower-cased and words are split at ASCII white space. A bit is set if it is set in more than half
    of the shingles' hashes, repeats included. A text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words)]
    if len(words) > shingle_words:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(shingles)).astype(">u8")
    ones = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0)
    return int(np.packbits(2 * ones > len(shingles)).view(">i8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` (long) of each whole text; a null text counts as empty."""

    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or b"", shingle_words) for t in texts.cast(pa.binary())], pa.int64())

    return in_small_batches(docs).withColumn("fingerprint", prints(text))


def _masks(places: tuple[int, ...], max_bits: int) -> np.ndarray:
    """All patterns of 1 to max_bits set bits within the given bytes."""
    bits = [8 * p + i for p in places for i in range(8)]
    masks = [sum(1 << b for b in chosen) for n in range(1, max_bits + 1) for chosen in combinations(bits, n)]
    return np.array(masks, np.uint64).view(np.int64)


def link_members(members: np.ndarray, masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each of the distinct fingerprints that is linked to a smaller one, and the smallest of its linked group."""
    members = np.sort(members)
    others = members[:, None] ^ masks
    at = np.minimum(np.searchsorted(members, others), len(members) - 1)
    left, right = np.nonzero(members[at] == others)[0], at[members[at] == others]
    labels = np.arange(len(members))
    while True:
        lower = labels.copy()
        np.minimum.at(lower, left, labels[right])
        lower = lower[lower]
        if (lower == labels).all():
            break
        labels = lower
    moved = labels != np.arange(len(members))
    return members[moved], members[labels[moved]]


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` apart, of a table with distinct ones."""
    if not 1 <= max_bits <= 3:
        raise ValueError("the byte index serves distances of 1 to 3 bits")
    free = list(combinations(range(8), max_bits))
    kept = np.array([sum(255 << 8 * p for p in range(8) if p not in places) for places in free], np.uint64).view(np.int64).tolist()
    keys = F.array(*(F.struct(F.lit(i).alias("places"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(kept)))
    posted = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    met = posted.groupBy("places", "bytes").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"), F.count("*").alias("n"))
    met = written(met.where("n > 1"), "fingerprint-lists")
    pairs = met.where("n = 2").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b")

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def links(places: pa.Array, lists: pa.Array) -> pa.Array:
        masks = {p: _masks(free[p], max_bits) for p in set(places.to_pylist())}
        found = (link_members(np.array(x.as_py()), masks[p.as_py()]) for p, x in zip(places, lists))
        return pa.array([[{"a": a, "b": b} for a, b in zip(x.tolist(), y.tolist())] for x, y in found],
                        pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    crowded = posted.join(met.where("n > 2").select("places", "bytes"), ["places", "bytes"], "left_semi")
    lists = crowded.groupBy("places", "bytes").agg(F.collect_list("fingerprint").alias("members"))
    return pairs.union(lists.select(F.explode(links("places", "members")).alias("link")).select("link.*"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Each row's id, ``fingerprint`` and ``component_id``, the smallest id it is linked to over any number of links.

    Texts without words share fingerprint 0 and are linked like all others. Repeated rows are returned each.
    Null ids are ignored when the smallest is chosen.
    """
    prints = written(add_fingerprints(docs.select(id_col, text), text, shingle_words).select(id_col, "fingerprint"), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    roots = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = join_groups(rooted.select("fingerprint", "root"), smallest, "root").select("fingerprint", "component_id")
    return join_groups(prints, components, "fingerprint")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal digits and the component of near copies it belongs to."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))).select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each component, with all its columns: the first that has the smallest id. Rows without an id stay."""
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    keyed = rows.select(F.when(F.col(id_col).isNotNull(), F.struct(F.col(id_col).alias("id"), "_row")).alias("_key"), F.col(text).alias("text"))
    dropped = near_duplicates(keyed, "_key", "text").where("_key != component_id").select("_key._row")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)
