"""Exact duplicates by progressive refinement: length, then a hash of the first bytes, then of the whole text.

A text whose length no other text has is unique, so only repeated lengths are hashed at all, and only
repeated pairs of length and first bytes are hashed whole. Each step counts its groups with partial sums,
so a group of copies of any size costs one row for each task. The keys that repeat are sent to all
executors only while they are few; with more of them the next step hashes every row, which gives the same
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.common import join_groups, written
from fieldbook.sources.tables import read_table

FIRST_BYTES = 256
# Repeated keys (8 bytes each) that are sent to executors to spare them hashing.
SENT_KEYS = 1_000_000


def _mark_repeated(rows: DataFrame, key: Column) -> DataFrame:
    """Set ``_open`` to false where no other open row has the same key."""
    keys = rows.where("_open").groupBy(key.alias("_key")).count().where("count > 1").select("_key", F.lit(True).alias("_repeats"))
    if keys.limit(SENT_KEYS + 1).count() > SENT_KEYS:
        return rows
    found = rows.withColumn("_key", key).join(F.broadcast(keys), "_key", "left")
    return found.withColumn("_open", F.col("_open") & F.coalesce("_repeats", F.lit(False))).drop("_key", "_repeats")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to each row, and drop its text.

    Texts are equal when their bytes are; a null text equals an empty one. The largest id of a group stays.
    Exactly one row of a group is kept, also when several have its largest id. Null ids are smaller than all
    others. Columns named like the three results are replaced; all other columns pass through.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    length, first = F.octet_length(content), F.xxhash64(F.octet_length(content), F.substring(content.cast("binary"), 1, FIRST_BYTES))
    rows = _mark_repeated(_mark_repeated(docs.withColumn("_open", F.lit(True)), length.cast("long")), first)
    rows = rows.withColumn("_full", F.when(F.col("_open"), F.sha2(content.cast("binary"), 256))).drop(text, "_open", "keep_id", "group_size", "kept")
    rows = written(rows.withColumn("_place", F.monotonically_increasing_id()), "text-hashes")  # places must not change between reads
    last = F.max(F.struct(F.col(id_col).alias("id"), "_place"))
    groups = rows.where("_full is not null").groupBy("_full").agg(last.alias("_last"), F.count("*").alias("_size"))
    found = join_groups(rows, groups.where("_size > 1"), "_full")
    return (
        found.withColumn("keep_id", F.when(F.col("_size").isNull(), F.col(id_col)).otherwise(F.col("_last.id")))
        .withColumn("group_size", F.coalesce("_size", F.lit(1).cast("long")))
        .withColumn("kept", F.col("_size").isNull() | (F.col("_place") == F.col("_last._place")))
        .drop("_full", "_size", "_last", "_place")
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the copy that stays, the size of its group, and the SHA-256 of its text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return find_copies(docs.withColumn("text_sha256", digest)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows that stay, one for each text, with all their columns."""
    rows = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    dropped = find_copies(rows.select("_row", id_col, text), id_col, text).where("not kept").select("_row")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)
