"""Lost submissions, shift figures, failed watermark runs and replacement counts on small or given rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fieldbook.plans import ingest, loads
from fieldbook.sources.documents import lost_submissions
from fieldbook.sources.tables import read_table

T = dt.datetime(2026, 2, 1, 8)


def test_lost_submissions(spark):
    items = spark.createDataFrame(
        [(1, 10, 7, T), (2, 10, 8, None), (1, 11, 7, T), (1, 12, 7, T), (1, 13, 7, None), (1, None, 7, T)],
        "run_id long, submission_id long, requested_form_id long, created_at_utc timestamp_ntz")
    docs = spark.createDataFrame(
        [(1, 10, T, 500, None), (1, 10, T, 500, None), (2, 10, T, 200, "[1]"), (1, 11, T, 500, None), (2, 11, T, 200, "{}")],
        "run_id long, submission_id long, fetched_at_utc timestamp_ntz, status_code int, payload string")
    staged = spark.createDataFrame([(12,)], "submission_id long")
    found = {tuple(r) for r in lost_submissions(items, docs, staged).collect()}
    assert found == {(10, 8, T, 1, 2, 2), (13, 7, None, 1, 1, 0)}


def test_a_failed_run_keeps_its_watermark(spark, sf0001, tmp_path):
    before = {r.process_name: r for r in read_table(spark, sf0001, "etl_control").collect()}
    process = sorted(before)[0]
    loads.advance_watermarks(spark, sf0001, str(tmp_path / "control"), failures={process: "x" * 5000})
    after = {r.process_name: r for r in spark.read.parquet(str(tmp_path / "control")).collect()}
    assert (after[process].last_status, after[process].last_message) == ("FAILED", "x" * 1000)
    for column in ("last_created_after_utc", "last_successful_run_utc"):
        assert after[process][column] == before[process][column]
    assert {r.last_status for name, r in after.items() if name != process} <= {"SUCCESS"}


def test_replacement_counts(spark, sf0001):
    staged = read_table(spark, sf0001, "stg_response").count()
    replaced = ingest.replace_child_rows(spark, sf0001).count()
    counts = ingest.child_replacement_counts(spark, sf0001).first()
    assert counts.inserted > 0 and counts.deleted >= 0
    assert staged - counts.deleted + counts.inserted == replaced
