"""A text corpus made ready for training: from documents to packed token sequences.

Documents without an identifiable language go, then exact copies, then near copies; personal data in the rest is
masked, and what remains is packed. Every stage is written before the next one reads it, so a lost executor costs
the current stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm import exact_dedup, language_id, packing, personal_data, simhash_dedup
from fieldbook.llm.common import written
from fieldbook.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a letter; a missing language label is filled with the predicted one."""
    found = language_id.predict(docs, language_id.fit(docs)).where("score > 0")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts the document with the largest id stays."""
    return exact_dedup.drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id stays."""
    return simhash_dedup.drop_near_copies(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into training sequences: every piece with its token ids, and their CRC-32."""
    return packing.pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_identified),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
