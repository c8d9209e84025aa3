"""Streaming jobs equal their batch results, also across a restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from fieldbook.operators import intake as I
from fieldbook.operators import runlogs as L
from fieldbook.streaming import jobs as ST


def _land(spark, src, by, parts, folder, which):
    """Land some parts of a table as separate files, so a stream sees several micro-batches."""
    df = spark.read.parquet(src)
    for i in which:
        df.where(F.abs(F.hash(by)) % parts == i).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_intake_summary_stream_equals_batch_with_restart(spark, sf001):
    src = f"{sf001}/intake_fact.parquet"
    stage = tempfile.mkdtemp(prefix="fieldbook-stage-")
    out = os.path.join(tempfile.mkdtemp(prefix="fieldbook-st-"), "o")
    # the first run sees one landed part; the restart from the checkpoint sees the rest too
    _land(spark, src, "submission_id", 3, stage, [0])
    ST.stream_intake_daily_summary(spark, sf001, out_dir=out, fact_path=stage + "/*")
    _land(spark, src, "submission_id", 3, stage, [1, 2])
    got = ST.stream_intake_daily_summary(spark, sf001, out_dir=out, fact_path=stage + "/*")
    want = I.daily_measures(spark.read.parquet(src)).select(*I.SUMMARY_COLUMNS)
    _same(got, want)


def test_header_stream_is_idempotent_over_batches(spark, sf001):
    land = _land(spark, f"{sf001}/submission_docs.parquet", "run_id", 4, tempfile.mkdtemp(), range(4))
    one = ST.stream_incremental_load(spark, sf001, out_dir=os.path.join(tempfile.mkdtemp(), "a"),
                                     docs_path=land + "/*", max_files=1)
    all_at_once = ST.stream_incremental_load(spark, sf001, out_dir=os.path.join(tempfile.mkdtemp(), "b"),
                                             docs_path=land + "/*")
    _same(one, all_at_once)


def test_run_log_stream_equals_batch(spark, sf001):
    got = ST.stream_run_log_status(spark, sf001, out_dir=os.path.join(tempfile.mkdtemp(), "c"))
    want = L.daily_run_status(spark.read.parquet(f"{sf001}/run_logs.parquet"))
    _same(got.select(*want.columns), want)
