"""Fetched submission documents: which are usable, and their parsed form.

A detail fetch lands one row per attempt. A document is usable when the fetch returned 200
and the payload parses as a JSON object; identical repeated rows count once. Everything
downstream works on the parsed VARIANT ``doc`` column, parsed once per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions import json as J


def usable_documents(submission_docs: DataFrame) -> DataFrame:
    """Usable fetches with the payload parsed into ``doc`` (VARIANT), one per (run, listed id).

    Identical repeated rows count once, and when a run fetched a submission more than once
    with different results the latest usable fetch counts (ties by payload text), so the
    choice does not depend on read order.

    The one shuffle hashes by ``submission_id``; the per-(run, id) choice and every later
    per-submission step (latest fetch, header upsert, answer replacement) reuse that
    partitioning instead of shuffling the payloads again.

    Columns: run_id, submission_id, fetched_at_utc, status_code, payload, doc.
    """
    ok = (submission_docs
          .where(F.col("status_code") == 200)
          .repartition("submission_id")
          .where(J.is_object_text("payload")))
    w = Window.partitionBy("run_id", "submission_id").orderBy(F.col("fetched_at_utc").desc(), F.col("payload").desc())
    return (ok.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
            .withColumn("doc", J.parse("payload")))


def scan_submission_details(submission_docs: DataFrame) -> DataFrame:
    """Every listed (run, submission) with whether a usable document was fetched and its id.

    A pair whose fetches all failed is skipped by the loaders, not retried.
    """
    ok = (F.col("status_code") == 200) & J.is_object_text("payload")
    pid = J.int_or_digits(J.field(J.parse("payload"), "id"))
    pairs = submission_docs.groupBy("run_id", "submission_id").agg(
        F.max(F.coalesce(ok, F.lit(False))).alias("fetched_ok"),
        F.max(F.when(ok, pid)).alias("payload_id"))
    return pairs.select("run_id", "submission_id", "fetched_ok",
                        F.when(F.col("fetched_ok"), F.col("payload_id")).alias("payload_id"))


def lost_submissions(items: DataFrame, submission_docs: DataFrame, staged: DataFrame) -> DataFrame:
    """Listed submissions that are not staged and that no run ever fetched a usable document for.

    ``items`` are listed items with ``created_at_utc``. Payloads are judged and hashed where they are read,
    so only narrow rows are shuffled; identical fetch rows count once.
    """
    listed = items.where(F.col("submission_id").isNotNull()).groupBy("submission_id").agg(
        F.max("requested_form_id").alias("form_id"), F.max("created_at_utc").alias("created_at_utc"),
        F.min("run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id"))
    usable = F.coalesce((F.col("status_code") == 200) & J.is_object_text("payload"), F.lit(False))
    fetches = (submission_docs.withColumn("_usable", usable)
               .withColumn("payload", F.sha2(F.col("payload").cast("binary"), 256)).distinct()
               .groupBy("submission_id").agg(F.count("*").alias("failed_fetches"), F.max("_usable").alias("_usable")))
    return (listed.join(staged.select("submission_id"), "submission_id", "left_anti")
            .join(fetches, "submission_id", "left")
            .where(~F.coalesce("_usable", F.lit(False)))
            .select("submission_id", "form_id", "created_at_utc", "first_run_id", "last_run_id",
                    F.coalesce("failed_fetches", F.lit(0).cast("bigint")).alias("failed_fetches")))
