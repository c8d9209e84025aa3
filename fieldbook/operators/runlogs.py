"""Daily batch logs to run-status rows: start and end times, step statuses, overall status.

Each log is one whole text; everything is a column expression over that text, so a folder
of logs parses in one narrow stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.text import ends_with_ci, file_name, utrim

# Batch steps: (status column, start marker, success marker). Intake and shift share a
# success marker, as the batch prints it.
STEPS = (
    ("intake_status", "Running Intake ETL", "ETL completed successfully"),
    ("drum_fill_status", "Running Drum Fill ETL", "LOAD SUMMARY"),
    ("shift_report_status", "Running Shift Report ETL", "ETL completed successfully"),
    ("email_status", "Sending Daily Report", "Email sent successfully"),
)
FAILED_MARK = "FAILED"
DONE_MARK = "Completed successfully"

_STAMP = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) +([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"

STATUS_COLUMNS = ("log_file_name", "run_started_at", "run_completed_at", "overall_status", "intake_status",
                  "drum_fill_status", "shift_report_status", "email_status", "total_runtime_minutes",
                  "last_message")


def log_files(logs: DataFrame) -> DataFrame:
    """Only ``.log`` files, in any case."""
    return logs.where(ends_with_ci("log_path", ".log"))


def line_count(content: Column) -> Column:
    """Lines split at LF; a final LF does not start a new line."""
    lf = F.length(content) - F.length(F.replace(content, F.lit("\n"), F.lit("")))
    tail = F.when((F.length(content) > 0) & ~content.endswith("\n"), 1).otherwise(0)
    return (lf + tail).cast("bigint")


def scan_run_logs(logs: DataFrame) -> DataFrame:
    return log_files(logs).select("log_path", file_name("log_path").alias("file_name"), "modified_at",
                                  line_count(F.col("content")).alias("line_count"))


def _marker_text(content: Column, marker: str) -> Column:
    """Text after the first ``marker`` to the end of its line, trimmed, cut at the first dot."""
    raw = F.regexp_extract(content, marker + r"([^\n]*)", 1)
    return F.substring_index(utrim(raw), ".", 1)


def parse_stamp(text: Column) -> Column:
    """``d/m/yyyy H:M:S`` (1-2 digit fields, one or more spaces) to a timestamp; else null."""
    def part(i):
        return F.regexp_extract(text, _STAMP, i).try_cast("int")
    ok = text.rlike(_STAMP)
    day = F.try_to_date(F.concat_ws("-", part(3), part(2), part(1)), "y-M-d")
    h, m, s = part(4), part(5), part(6)
    valid = ok & day.isNotNull() & h.between(0, 23) & m.between(0, 59) & s.between(0, 59)
    return F.when(valid, F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), h, m, s))


def run_times(content: Column) -> dict:
    has_start = content.contains("START_TIME=")
    has_end = content.contains("END_TIME=")
    start = parse_stamp(_marker_text(content, "START_TIME="))
    end = parse_stamp(_marker_text(content, "END_TIME="))
    bad = (has_start & start.isNull()) | (has_end & end.isNull())
    start_ok = F.when(~bad & has_start, start)
    end_ok = F.when(~bad & has_end, end)
    seconds = F.unix_micros(end_ok.cast("timestamp")) - F.unix_micros(start_ok.cast("timestamp"))
    runtime = F.round(seconds / 1e6 / 60.0, 2)
    return {"run_started_at": start_ok, "run_completed_at": end_ok, "total_runtime_minutes": runtime}


def step_status(content: Column, start_mark: str, success_mark: str) -> Column:
    return (F.when(~content.contains(start_mark), "NOT RUN")
            .when(~content.contains(success_mark), "FAILED")
            .otherwise("SUCCESS"))


def last_message(content: Column) -> Column:
    lines = F.filter(F.split(content, "\n"), lambda x: utrim(x) != "")
    return utrim(F.try_element_at(lines, F.lit(-1)))


def log_run_times(logs: DataFrame) -> DataFrame:
    t = run_times(F.col("content"))
    return log_files(logs).select(file_name("log_path").alias("log_file_name"),
                                  *[c.alias(n) for n, c in t.items()])


def log_step_status(logs: DataFrame) -> DataFrame:
    c = F.col("content")
    return log_files(logs).select("log_path", *[step_status(c, s, ok).alias(n) for n, s, ok in STEPS])


def daily_run_status(logs: DataFrame, keep: tuple = ()) -> DataFrame:
    """The ten-column run-status row for every ``.log`` file, keyed by its path (plus the
    input columns named in ``keep``)."""
    c = F.col("content")
    t = run_times(c)
    overall = (F.when(c.contains(FAILED_MARK), "FAILED")
               .when(c.contains(DONE_MARK) & t["run_completed_at"].isNotNull(), "SUCCESS")
               .otherwise("FAILED"))
    return log_files(logs).select(
        "log_path", file_name("log_path").alias("log_file_name"),
        t["run_started_at"].alias("run_started_at"), t["run_completed_at"].alias("run_completed_at"),
        overall.alias("overall_status"),
        *[step_status(c, s, ok).alias(n) for n, s, ok in STEPS],
        t["total_runtime_minutes"].alias("total_runtime_minutes"),
        last_message(c).alias("last_message"), *keep)


class NoRunLogs(RuntimeError):
    """The log folder holds no run log."""


def latest_run_log(logs: DataFrame) -> DataFrame:
    """The newest log by modification time (ties: larger path); no log is an error.

    A global top-1: each partition keeps its best row before one row is merged.
    """
    top = log_files(logs).orderBy(F.col("modified_at").desc(), F.col("log_path").desc()).limit(1)
    if top.isEmpty():
        raise NoRunLogs("no run log found")
    return top
