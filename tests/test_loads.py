"""Incremental loads: reruns, chained runs and the control table written last."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from fieldbook.plans import loads as LD


def _tmp():
    return tempfile.mkdtemp(prefix="fieldbook-test-")


def test_intake_rerun_changes_only_stamps(spark, sf001):
    a, b = _tmp(), _tmp()
    r1 = LD.intake_incremental_load(spark, sf001, out_dir=os.path.join(a, "out")).first()
    r2 = LD.intake_incremental_load(spark, sf001, out_dir=os.path.join(b, "out")).first()
    assert r1.asDict() == r2.asDict()
    s1 = spark.read.parquet(os.path.join(a, "out", "stg_response.parquet")).drop("loaded_at_utc")
    s2 = spark.read.parquet(os.path.join(b, "out", "stg_response.parquet")).drop("loaded_at_utc")
    assert s1.exceptAll(s2).count() == 0
    ctl = spark.read.parquet(os.path.join(a, "out", "etl_control.parquet"))
    row = ctl.where(F.col("process_name") == "intake_etl.py").first()
    assert row.last_status == "SUCCESS" and row.last_created_after_utc == r1.new_watermark


def test_chained_runs_never_move_watermark_back(spark, sf001):
    runs = [r.run_id for r in LD.replay_load_runs(spark, sf001).orderBy("run_id").limit(3).collect()]
    staged = sf001
    marks = []
    for run in runs:
        out = os.path.join(_tmp(), "out")
        marks.append(LD.intake_incremental_load(spark, sf001, run_id=run, staged_dir=staged, out_dir=out)
                     .first().new_watermark)
        staged = out
    assert marks == sorted(marks)


def test_drum_load_replaces_answers(spark, sf001):
    out = os.path.join(_tmp(), "out")
    r = LD.drum_fill_incremental_load(spark, sf001, run_id=None, out_dir=out).first()
    assert r.submissions_listed == r.submissions_loaded + r.submissions_failed
    resp = spark.read.parquet(os.path.join(out, "stg_response.parquet"))
    before = spark.read.parquet(f"{sf001}/stg_response.parquet")
    assert resp.count() == before.count() - r.responses_deleted + r.responses_inserted


def test_replay_watermarks_are_monotone(spark, sf001):
    rows = LD.replay_load_runs(spark, sf001).orderBy("run_id").collect()
    marks = [r.watermark for r in rows if r.watermark is not None]
    assert marks == sorted(marks)
