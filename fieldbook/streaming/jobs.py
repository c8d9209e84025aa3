"""Streaming jobs: header upsert over landed documents, the daily intake summary over
arriving deliveries, and run-status rows over landing log files.

Each reads its source table folder as a file stream, checkpoints under ``checkpoint_dir``
and runs with ``trigger(availableNow=True)``: every file present is processed, in as many
micro-batches as ``max_files`` allows, then the query stops. Started again with the same
checkpoint it picks up only new files, without losing or doubling rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions import json as J
from fieldbook.operators import runlogs as L
from fieldbook.operators.headers import created_at_text
from fieldbook.functions.times import iso_to_utc
from fieldbook.operators.intake import SUMMARY_COLUMNS, daily_measures
from fieldbook.session import new_output_dir
from fieldbook.sources.tables import read_table, table_path
from fieldbook.streaming import keyed_table as KT

HEADER_COLUMNS = ("submission_id", "form_id", "submission_number", "created_at_utc", "revision", "status")
ORDER = ("_fetched_at_utc", "_run_id", "_payload")


def _stream(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    """A parquet file stream over a landing folder; a single file is streamed as its folder
    filtered to that file name."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    fs, p = KT.filesystem(spark, path)
    if fs.isFile(p):
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def _run(query_df: DataFrame, fn, checkpoint: str, output_mode: str = "append") -> None:
    q = (query_df.writeStream.foreachBatch(fn).outputMode(output_mode)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def _dirs(spark, label, out_dir, checkpoint_dir):
    base = out_dir or new_output_dir(spark, label)
    return base, checkpoint_dir or os.path.join(base, "_checkpoint"), os.path.join(base, "table")


def header_candidates(docs: DataFrame) -> DataFrame:
    """Usable documents (status 200, a JSON object with a non-zero id) as header rows with
    their order key (fetch time, run, payload)."""
    ok = docs.where((F.col("status_code") == 200) & J.is_object_text("payload"))
    d = ok.withColumn("doc", J.parse("payload"))
    d = J.with_members(d, "doc", ("id", "form_id", "submission_number", "revision", "status"), "h_")
    sid = J.int_or_digits(*J.member("h_", "id"))
    rev, rk = J.member("h_", "revision")
    out = d.select(
        sid.alias("submission_id"),
        J.int_or_digits(*J.member("h_", "form_id")).alias("form_id"),
        J.text_or_json(*J.member("h_", "submission_number")).alias("submission_number"),
        iso_to_utc(created_at_text(F.col("doc"))).alias("created_at_utc"),
        J.truthy(rev, rk).alias("revision"),
        J.text_or_json(*J.member("h_", "status")).alias("status"),
        F.col("fetched_at_utc").alias("_fetched_at_utc"), F.col("run_id").alias("_run_id"),
        F.col("payload").alias("_payload"))
    return out.where(F.col("submission_id").isNotNull() & (F.col("submission_id") != 0))


def stream_incremental_load(spark: SparkSession, folder: str, out_dir: str | None = None,
                            checkpoint_dir: str | None = None, max_files: int | None = None,
                            docs_path: str | None = None) -> DataFrame:
    """Run the header upsert as a stream over landed documents.

    The table starts as the staged headers; each micro-batch upserts, per submission, the
    document with the latest fetch (ties: larger run, then larger payload text). Overlap
    re-fetches and revisions are absorbed; the final table equals the batch load of all
    documents. Returns the final table.
    """
    base, ckpt, table = _dirs(spark, "stream_headers", out_dir, checkpoint_dir)
    initial = read_table(spark, folder, "stg_submission").select(
        *HEADER_COLUMNS, *[F.lit(None).cast(t).alias(c) for c, t in
                           zip(ORDER, ("timestamp_ntz", "bigint", "string"))])

    def batch(df: DataFrame, epoch: int) -> None:
        KT.upsert_version(spark, header_candidates(df), epoch, table, ["submission_id"], list(ORDER), initial)

    _run(_stream(spark, docs_path or table_path(folder, "submission_docs"), max_files), batch, ckpt)
    if KT.latest(spark, table) is None:
        KT.commit(spark, initial, table, 0)
    return KT.read_latest(spark, table).select(*HEADER_COLUMNS)


def stream_intake_daily_summary(spark: SparkSession, folder: str, out_dir: str | None = None,
                                checkpoint_dir: str | None = None, max_files: int | None = None,
                                fact_path: str | None = None) -> DataFrame:
    """The daily intake summary kept up to date as deliveries arrive.

    A streaming aggregation by intake date in complete mode: the state holds one row of
    partial sums per date (bounded by the number of days), late deliveries update their
    date, and no date is ever closed. Each epoch writes the whole result as a new version.
    """
    base, ckpt, table = _dirs(spark, "stream_intake_summary", out_dir, checkpoint_dir)
    stream = _stream(spark, fact_path or table_path(folder, "intake_fact"), max_files)
    summary = daily_measures(stream).select(*SUMMARY_COLUMNS)

    def batch(df: DataFrame, epoch: int) -> None:
        KT.commit(spark, df, table, epoch)

    _run(summary, batch, ckpt, output_mode="complete")
    return KT.read_latest(spark, table)


def stream_run_log_status(spark: SparkSession, folder: str, out_dir: str | None = None,
                          checkpoint_dir: str | None = None, max_files: int | None = None,
                          logs_path: str | None = None) -> DataFrame:
    """Run-status rows for run logs as they land; a log landing again under the same path
    replaces its row (the later modification time wins)."""
    base, ckpt, table = _dirs(spark, "stream_run_status", out_dir, checkpoint_dir)
    stream = _stream(spark, logs_path or table_path(folder, "run_logs"), max_files)

    def batch(df: DataFrame, epoch: int) -> None:
        rows = L.daily_run_status(df, keep=("modified_at",)).withColumnRenamed("modified_at", "_modified_at")
        KT.upsert_version(spark, rows, epoch, table, ["log_path"], ["_modified_at"])

    _run(stream, batch, ckpt)
    if KT.latest(spark, table) is None:
        return L.daily_run_status(read_table(spark, folder, "run_logs").limit(0))
    return KT.read_latest(spark, table).drop("_modified_at")
