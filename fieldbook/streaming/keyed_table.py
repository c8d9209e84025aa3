"""A keyed table kept up to date by a stream: one immutable version per micro-batch.

``foreachBatch`` hands each micro-batch with its epoch id. Version ``N`` is written from the
newest committed version before ``N`` plus the batch, into its own folder, and committed by
a marker file written after the data. A batch that Spark re-runs after a failure rewrites the
same version from the same inputs, so the upsert is idempotent; readers only use committed
versions. Old versions are left for the caller's retention policy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

COMMIT_MARK = "_COMMITTED"


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system and path object for a path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _committed(spark: SparkSession, base: str) -> list[tuple[int, str]]:
    """(version, folder) of committed versions under ``base``, ascending by version.

    A version folder is ``v=<version>.<attempt>``; every attempt writes its own folder, so a
    re-run batch never touches an earlier attempt, and attempts of one version hold the same
    rows.
    """
    fs, p = filesystem(spark, base)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(st.getPath().suffix("/" + COMMIT_MARK)):
            out.append((int(name[2:].split(".")[0]), st.getPath().toString()))
    return sorted(out)


def committed_versions(spark: SparkSession, base: str) -> list[int]:
    return sorted({v for v, _ in _committed(spark, base)})


def latest(spark: SparkSession, base: str, before: int | None = None) -> int | None:
    vs = [v for v in committed_versions(spark, base) if before is None or v < before]
    return vs[-1] if vs else None


def version_folder(spark: SparkSession, base: str, version: int) -> str:
    return [f for v, f in _committed(spark, base) if v == version][-1]


def read_latest(spark: SparkSession, base: str) -> DataFrame:
    v = latest(spark, base)
    if v is None:
        raise FileNotFoundError(f"no committed version under {base}")
    return spark.read.parquet(version_folder(spark, base, v))


def commit(spark: SparkSession, df: DataFrame, base: str, version: int) -> None:
    """Write one attempt of a version, then mark it committed."""
    path = f"{base.rstrip('/')}/v={version:012d}.{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    fs, p = filesystem(spark, path + "/" + COMMIT_MARK)
    fs.create(p, False).close()


def keep_latest(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def upsert_version(spark: SparkSession, batch: DataFrame, epoch: int, base: str, keys: list[str],
                   order: list[str], initial: DataFrame | None = None) -> None:
    """Write version ``epoch``: per key, the row with the greatest ``order`` values among the
    previous version and the batch (``order`` columns sort descending, nulls last; a row
    from the initial table has null order and loses to any batch row)."""
    prev_v = latest(spark, base, before=epoch)
    if prev_v is not None:
        prev = spark.read.parquet(version_folder(spark, base, prev_v))
    elif initial is not None:
        prev = initial
    else:
        prev = None
    rows = batch if prev is None else prev.unionByName(batch)
    best = keep_latest(rows, keys, [F.col(c).desc_nulls_last() for c in order])
    commit(spark, best, base, epoch)
