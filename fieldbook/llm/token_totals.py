"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of inserted, deleted and revised documents is reduced to what it adds to each total, and only that is
stored, under the batch's name. Totals are sums over all batches, so nothing is read or rewritten to take in a new
one, and a batch that is committed again after a failure still counts once.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.llm.bpe import codec, default_vocabulary
from fieldbook.session import new_output_dir
from fieldbook.sources.tables import read_table
from fieldbook.streaming.keyed_table import filesystem

GROUPS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, vocabulary: str | None = None, text: str = "text") -> DataFrame:
    """Add ``tokenizer``, the vocabulary file's name, and ``tokens`` of each whole text; null texts have none."""
    path = vocabulary or default_vocabulary()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        _, ends = codec(path).encode(texts)
        return pa.array(np.diff(ends, prepend=0), pa.int64())

    return docs.withColumn("tokenizer", F.lit(os.path.basename(path))).withColumn("tokens", count(text))


def signed_changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """What a batch adds to the totals, from its documents' counts before and after it.

    A deleted document stands only in ``before``, an inserted one only in ``after``, and a revised one in both with its
    old and new count. Both hold the GROUPS columns and ``tokens``; null groups are groups of their own.
    """
    sides = [d.select(*GROUPS, F.lit(sign).cast("long").alias("documents"), (F.col("tokens") * sign).alias("tokens"))
             for d, sign in ((before, -1), (after, 1)) if d is not None]
    both = sides[0] if len(sides) == 1 else sides[0].unionByName(sides[1])
    return both.groupBy(*GROUPS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def _committed(spark: SparkSession, store: str) -> dict[str, str]:
    """The folder that counts for each committed batch. Attempts that broke off lack Spark's success mark."""
    fs, root = filesystem(spark, store)
    found: dict[str, str] = {}
    for batch in fs.listStatus(root) if fs.exists(root) else []:
        attempts = sorted(str(a.getPath()) for a in fs.listStatus(batch.getPath()))
        whole = [a for a in attempts if fs.exists(filesystem(spark, f"{a}/_SUCCESS")[1])]
        if whole:
            found[batch.getPath().getName().removeprefix("batch-")] = whole[0]
    return found


def commit_batch(changes: DataFrame, store: str, batch: str) -> bool:
    """Store a batch's signed changes unless a batch of this name is there already; tells whether it was new."""
    if batch in _committed(changes.sparkSession, store):
        return False
    changes.write.parquet(f"{store}/batch-{batch}/{uuid.uuid4().hex}")
    return True


def read_totals(spark: SparkSession, store: str) -> DataFrame:
    """The current totals; groups that have lost all their documents are gone."""
    folders = list(_committed(spark, store).values())
    rows = spark.read.schema(TOTALS).parquet(*folders) if folders else spark.createDataFrame([], TOTALS)
    totals = rows.groupBy(*GROUPS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return totals.where("documents != 0 or tokens != 0")


def document_token_totals(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Take in all documents as one batch and return the totals."""
    store = store or new_output_dir(spark, "token-totals")
    docs = count_tokens(read_table(spark, folder, "documents").select("source", "lang", "text"))
    commit_batch(signed_changes(None, docs), store, "documents")
    return read_totals(spark, store)
