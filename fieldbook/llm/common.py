"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.session import new_output_dir

# Arrow rows that a Python worker holds at once. Spark's own limit is 64 MB, of which the executor and each worker keep several copies.
BATCH_BYTES = 4 << 20


def in_small_batches(rows: DataFrame) -> DataFrame:
    """The same rows; Python workers get them in batches of a few megabytes, however long their texts are.

    The limit is a setting of the session, as Spark reads it when the rows are made.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return rows


def join_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Left join of rows with one row of facts for each key, safe for a key that many rows share.

    Facts that were grouped by the key are already dealt out by it, and Spark would send the rows there as
    they are, a hot key in one piece. With the key's hash as a second join column it shuffles both sides
    anew, which lets adaptive execution split hot partitions.
    """
    hashed = [d.withColumn("_hash", F.hash(key)) for d in (rows, groups)]
    return hashed[0].join(hashed[1], [key, "_hash"], "left").drop("_hash")


def hashed_sample(rows: DataFrame, key: str, wanted: int) -> DataFrame:
    """About ``wanted`` rows and never more, the same ones each time: those whose key has a small hash.

    The share is taken before the rows are ordered, so what tasks send on doesn't grow with their number.
    """
    share = 1.2 * wanted / max(1, rows.count())
    place = F.pmod(F.xxhash64(key), F.lit(1 << 40))
    return rows.where(place < int(min(1.0, share) * (1 << 40))).orderBy(place).limit(wanted)


def written(df: DataFrame, label: str) -> DataFrame:
    """The same rows, written once to the shared work folder and read back: no later step repeats their making."""
    spark: SparkSession = df.sparkSession
    path = new_output_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _starts(rows: pa.Table | pa.RecordBatch, keys: list[str]) -> list[int]:
    values = list(zip(*(rows[key].to_pylist() for key in keys)))
    return [i for i, value in enumerate(values) if not i or value != values[i - 1]] + [len(values)]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, list[int]]]:
    """Tables of whole groups, from rows sorted by ``keys``, with the places where each group starts, and the end."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        start = _starts(batch, keys)[-2]
        first, final = (tuple(batch[key][i].as_py() for key in keys) for i in (0, batch.num_rows - 1))
        if held and (start or first != last):
            whole = pa.Table.from_batches([*held, batch.slice(0, start)])
            yield whole, _starts(whole, keys)
            held = []
        elif start:
            yield pa.Table.from_batches([batch.slice(0, start)]), _starts(batch.slice(0, start), keys)
        held.append(batch.slice(start))
        last = final
    if held:
        whole = pa.Table.from_batches(held)
        yield whole, _starts(whole, keys)
