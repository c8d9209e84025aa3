"""Run-log parsing on logs written here (made-up batch logs) and on the given tables."""

from __future__ import annotations

import datetime as dt

from fieldbook.operators import runlogs as L
from fieldbook.plans import staging as S

OK_LOG = ("Starting\r\nSTART_TIME=02/05/2026 11:43:19.75\r\nRunning Intake ETL...\r\nETL completed successfully\r\n"
          "Running Shift Report ETL...\r\nTraceback (most recent call last):\r\nCompleted successfully\r\n"
          "END_TIME=02/05/2026 11:45:49.10\r\nLogging run status to SQL...\r\n\r\n")
BAD_LOG = "START_TIME=Sun 01/02/2026 4:36:47.93\nRunning Drum Fill ETL...\nFAILED\n"


def _logs(spark):
    rows = [("/logs/a/run1.log", dt.datetime(2026, 5, 2, 12), OK_LOG),
            ("/logs/a/run2.LOG", dt.datetime(2026, 5, 3, 12), BAD_LOG),
            ("/logs/a/notes.txt", dt.datetime(2026, 5, 4, 12), "x")]
    return spark.createDataFrame(rows, "log_path string, modified_at timestamp_ntz, content string")


def test_status_rows(spark):
    got = {r.log_file_name: r for r in L.daily_run_status(_logs(spark)).collect()}
    assert sorted(got) == ["run1.log", "run2.LOG"]
    a = got["run1.log"]
    assert a.run_started_at == dt.datetime(2026, 5, 2, 11, 43, 19)
    assert a.total_runtime_minutes == 2.5
    assert (a.intake_status, a.shift_report_status, a.drum_fill_status, a.email_status) == \
        ("SUCCESS", "SUCCESS", "NOT RUN", "NOT RUN")
    assert a.overall_status == "SUCCESS" and a.last_message == "Logging run status to SQL..."
    b = got["run2.LOG"]
    assert b.run_started_at is None and b.total_runtime_minutes is None and b.overall_status == "FAILED"
    assert b.drum_fill_status == "FAILED"


def test_line_counts_and_latest(spark):
    scans = {r.file_name: r.line_count for r in L.scan_run_logs(_logs(spark)).collect()}
    assert scans == {"run1.log": 10, "run2.LOG": 3}
    assert L.latest_run_log(_logs(spark)).first().log_path == "/logs/a/run2.LOG"


def test_given_logs_parse(spark, sf001):
    rows = S.daily_run_status(spark, sf001).collect()
    assert rows and all(r.overall_status in ("SUCCESS", "FAILED") for r in rows)
    assert S.run_log_status_load(spark, sf001).count() == 1
