"""Jobs over the staged tables, the form catalog, the registry and control, and run logs.

Each is a function of ``(spark, folder)`` reading the named tables of ``folder``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.operators import answers as A
from fieldbook.operators import catalog as C
from fieldbook.operators import control as K
from fieldbook.operators import merge as M
from fieldbook.operators import periods
from fieldbook.operators import pivot as P
from fieldbook.operators import runlogs as L
from fieldbook.operators.periods import FACTORY_METRICS, Metric
from fieldbook.plans.loads import now
from fieldbook.session import new_output_dir
from fieldbook.sources import exports as X
from fieldbook.sources.tables import read_table

DRUM_FORM = 4902155
DRUM_AREA = "DrumFill"
DRUM_PROCESS = "drum_fill_etl.py"
DRUM_TARGET_BEFORE = dt.datetime(2026, 2, 20)


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def _one_form(spark, form_id):
    return spark.createDataFrame([(form_id,)], "form_id bigint")


# --- staged answers -------------------------------------------------------------------

def normalize_answers(spark: SparkSession, folder: str) -> DataFrame:
    return A.normalize_answers(_t(spark, folder, "stg_response"))


def type_numeric_values(spark: SparkSession, folder: str) -> DataFrame:
    return A.type_numeric_values(_t(spark, folder, "stg_response"))


def type_date_values(spark: SparkSession, folder: str) -> DataFrame:
    return A.type_date_values(_t(spark, folder, "stg_response"))


def type_time_values(spark: SparkSession, folder: str) -> DataFrame:
    return A.type_time_values(_t(spark, folder, "stg_response"))


def column_overflow_audit(spark: SparkSession, folder: str) -> DataFrame:
    return A.column_overflow_audit(_t(spark, folder, "stg_response"))


def group_structure_summary(spark: SparkSession, folder: str) -> DataFrame:
    return A.group_structure_summary(_t(spark, folder, "stg_response"))


def label_profile(spark: SparkSession, folder: str) -> DataFrame:
    return A.label_profile(_t(spark, folder, "stg_response"))


def sorted_group_keys(spark: SparkSession, folder: str) -> DataFrame:
    return A.sorted_group_keys(_t(spark, folder, "stg_response"))


def attach_headers(spark: SparkSession, folder: str) -> DataFrame:
    return A.attach_headers(_t(spark, folder, "stg_response"), _t(spark, folder, "stg_submission"))


def headers_without_answers(spark: SparkSession, folder: str) -> DataFrame:
    return A.headers_without_answers(_t(spark, folder, "stg_submission"), _t(spark, folder, "stg_response"))


def scan_staged_form(spark: SparkSession, folder: str, form_id: int = DRUM_FORM) -> DataFrame:
    return A.scan_staged_form(_t(spark, folder, "stg_submission"), _t(spark, folder, "stg_response"), form_id)


# --- pivots ---------------------------------------------------------------------------

def pivot_header_fields(spark: SparkSession, folder: str, form_id: int = DRUM_FORM) -> DataFrame:
    out = P.pivot_header_fields(_t(spark, folder, "stg_submission"), _t(spark, folder, "stg_response"),
                                _one_form(spark, form_id))
    return out.drop("form_id")


def pivot_repeating_groups(spark: SparkSession, folder: str, form_id: int = DRUM_FORM) -> DataFrame:
    out = P.pivot_repeating_groups(_t(spark, folder, "stg_submission"), _t(spark, folder, "stg_response"),
                                   _one_form(spark, form_id))
    return out.select("submission_id", "multi_key", *P.GROUP_COLUMNS)


def build_drum_rows(spark: SparkSession, folder: str, form_id: int = DRUM_FORM) -> DataFrame:
    return P.build_drum_rows(_t(spark, folder, "stg_submission"), _t(spark, folder, "stg_response"),
                             _one_form(spark, form_id))


def upsert_drum_rows(spark: SparkSession, folder: str, form_id: int = DRUM_FORM,
                     target_before: dt.datetime = DRUM_TARGET_BEFORE) -> DataFrame:
    """Upsert rebuilt drum rows into drum rows built earlier (submissions created before a
    cut-off stand for the existing table); groups removed upstream stay."""
    subs = _t(spark, folder, "stg_submission")
    resp = _t(spark, folder, "stg_response")
    forms = _one_form(spark, form_id)
    early = subs.where(F.col("created_at_utc") < F.lit(target_before))
    target = P.build_drum_rows(early, resp, forms)
    source = P.build_drum_rows(subs, resp, forms)
    keys = ["submission_id", "multi_key"]
    merged = M.upsert(target, source, keys, [c for c in P.DRUM_COLUMNS if c not in keys])
    return merged.select("submission_id", "multi_key", "form_id", "series_number", "start_date", "drum_number",
                         "barcode", "filling_time", "content_weight", "action")


def drum_rows_refresh(spark: SparkSession, folder: str, load_time: dt.datetime | None = None,
                      out_dir: str | None = None, drum_table: str | None = None) -> DataFrame:
    """Rebuild drum rows of every active drum-fill form and upsert them into the drum table.

    ``drum_table`` is the folder of the table as it stands; groups that it has and staging has lost
    stay. The merged table (with ``loaded_at_utc`` stamped on written rows) is written in one job to
    a new folder: all rows or none. Without a table the rebuilt rows are its first. Returns the table's rows.
    """
    registry = _t(spark, folder, "form_registry")
    forms = K.require_forms(K.active_forms(registry, DRUM_AREA), DRUM_AREA)
    rows = P.build_drum_rows(_t(spark, folder, "stg_submission"), _t(spark, folder, "stg_response"), forms)
    stamp = F.lit(load_time or now()).cast("timestamp_ntz")
    out_dir = out_dir or new_output_dir(spark, "drum_rows")
    table = rows.withColumn("loaded_at_utc", stamp)
    if drum_table:
        keys = ["submission_id", "multi_key"]
        own = [c for c in P.DRUM_COLUMNS if c not in keys]
        table = M.upsert(spark.read.parquet(drum_table), rows, keys, own, {"loaded_at_utc": stamp}).drop("action")
    table.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir).select(*P.DRUM_COLUMNS)


def build_intake_fact(spark: SparkSession, folder: str, process_area: str = "Intake") -> DataFrame:
    """Staged intake submissions to one delivery fact row each (weights, quality, value).

    Every registered form of the area counts, active or retired: retired form versions still
    hold deliveries of the season.
    """
    registry = _t(spark, folder, "form_registry")
    forms = K.require_forms(registry.where(F.col("process_area") == process_area).select("form_id").distinct(),
                            process_area)
    return P.build_intake_fact(_t(spark, folder, "stg_submission"), _t(spark, folder, "stg_response"), forms)


def shift_report_kpis(spark: SparkSession, folder: str, process_area: str = "ShiftReport") -> DataFrame:
    """Bins, paste, drums and downtime of every staged shift report, on active and retired forms."""
    forms = _t(spark, folder, "form_registry").where(F.col("process_area") == process_area)
    return P.shift_report_kpis(_t(spark, folder, "stg_submission"), _t(spark, folder, "stg_response"), forms)


def period_kpi_matrix(spark: SparkSession, folder: str, metrics: Sequence[Metric] = FACTORY_METRICS) -> DataFrame:
    """The factory's key figures for the day, week, month and year to every date, from staged answers."""
    return periods.period_kpi_matrix(build_intake_fact(spark, folder), shift_report_kpis(spark, folder), metrics)


# --- control and registry -------------------------------------------------------------

def active_forms(spark: SparkSession, folder: str, process_area: str = DRUM_AREA,
                 etl_process_name: str | None = DRUM_PROCESS) -> DataFrame:
    forms = K.active_forms(_t(spark, folder, "form_registry"), process_area, etl_process_name)
    return K.require_forms(forms, f"{process_area}/{etl_process_name}")


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    return K.insert_if_absent_control(_t(spark, folder, "etl_control"), _t(spark, folder, "form_registry"))


def resolve_load_windows(spark: SparkSession, folder: str) -> DataFrame:
    return K.resolve_load_windows(_t(spark, folder, "etl_control"))


def global_watermark(spark: SparkSession, folder: str) -> DataFrame:
    return K.global_watermark(_t(spark, folder, "stg_submission"))


def per_form_watermark(spark: SparkSession, folder: str) -> DataFrame:
    forms = K.active_forms(_t(spark, folder, "form_registry"))
    return K.per_form_watermark(_t(spark, folder, "stg_submission"), forms)


# --- form catalog ---------------------------------------------------------------------

def scan_form_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return C.scan_form_catalog(_t(spark, folder, "form_catalog"))


def form_keyword_search(spark: SparkSession, folder: str, keywords=C.SEARCH_KEYWORDS) -> DataFrame:
    return C.keyword_match(_t(spark, folder, "form_catalog"), keywords).select("id", "name")


def most_recent_forms(spark: SparkSession, folder: str) -> DataFrame:
    return C.most_recent_forms(_t(spark, folder, "form_catalog"))


CSV_COLUMNS = ("form_id", "name", "status", "updated_at")


def export_form_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalog as one CSV file (header ``form_id,name,status,updated_at``) and
    return the records read back as text."""
    out_dir = out_dir or new_output_dir(spark, "form_catalog_csv")
    forms = _t(spark, folder, "form_catalog")
    X.export_csv_single(forms.select(F.col("id").cast("string").alias("form_id"), "name", "status", "updated_at"),
                        out_dir)
    return X.read_csv_text(spark, out_dir, CSV_COLUMNS)


def form_catalog_export(spark: SparkSession, folder: str, keywords=C.CATALOG_KEYWORDS,
                        out_dir: str | None = None) -> DataFrame:
    """Export the whole catalog as JSON and CSV, keep the 20 most recent forms beside them,
    and return the forms whose names hold a keyword."""
    out_dir = out_dir or new_output_dir(spark, "form_catalog_export")
    forms = _t(spark, folder, "form_catalog")
    X.export_json(forms, f"{out_dir}/json")
    X.export_csv_single(forms.select(F.col("id").alias("form_id"), "name", "status", "updated_at"), f"{out_dir}/csv")
    C.most_recent_forms(forms).write.mode("errorifexists").parquet(f"{out_dir}/most_recent")
    return C.keyword_match(forms, keywords).select(F.col("id").alias("form_id"), "name", "status", "updated_at")


# --- run logs -------------------------------------------------------------------------

def scan_run_logs(spark: SparkSession, folder: str) -> DataFrame:
    return L.scan_run_logs(_t(spark, folder, "run_logs"))


def log_run_times(spark: SparkSession, folder: str) -> DataFrame:
    return L.log_run_times(_t(spark, folder, "run_logs"))


def log_step_status(spark: SparkSession, folder: str) -> DataFrame:
    return L.log_step_status(_t(spark, folder, "run_logs"))


def daily_run_status(spark: SparkSession, folder: str) -> DataFrame:
    return L.daily_run_status(_t(spark, folder, "run_logs"))


def latest_run_log(spark: SparkSession, folder: str) -> DataFrame:
    return L.latest_run_log(_t(spark, folder, "run_logs")).select("log_path", "modified_at")


def run_log_status_load(spark: SparkSession, folder: str, status_table: str | None = None) -> DataFrame:
    """Parse the newest log into its status row and append it to the run-status table
    (no key check: a rerun appends a duplicate). Returns the appended row."""
    latest = L.latest_run_log(_t(spark, folder, "run_logs"))
    row = L.daily_run_status(latest).select(*L.STATUS_COLUMNS)
    status_table = status_table or new_output_dir(spark, "run_status")
    X.append_rows(row, status_table)
    return row


def append_rows(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Append the status rows of every run log to a run-status table, with no key check,
    and return the table as it stands after the append."""
    table = table or new_output_dir(spark, "run_status_append")
    X.append_rows(L.daily_run_status(_t(spark, folder, "run_logs")).select(*L.STATUS_COLUMNS), table)
    return spark.read.parquet(table)


# Expected-result SQL (DuckDB) over views named like the tables.

COLUMN_OVERFLOW_AUDIT_SQL = """
SELECT response_id, 'field_type' AS "column", length(field_type) AS length FROM stg_response
 WHERE length(field_type) > 100
UNION ALL SELECT response_id, 'label', length(label) FROM stg_response WHERE length(label) > 500
UNION ALL SELECT response_id, 'export_label', length(export_label) FROM stg_response WHERE length(export_label) > 500
UNION ALL SELECT response_id, 'multi_key', length(multi_key) FROM stg_response WHERE length(multi_key) > 200
"""

GROUP_STRUCTURE_SUMMARY_SQL = """
SELECT submission_id, count(*) AS responses, count(*) FILTER (WHERE multi_key IS NULL) AS header_rows,
       count(*) FILTER (WHERE multi_key IS NOT NULL) AS detail_rows, count(DISTINCT multi_key) AS groups
FROM stg_response GROUP BY submission_id
"""

ATTACH_HEADERS_SQL = """
SELECT r.response_id, r.submission_id, r.label, r.value_text, r.multi_key, s.form_id, s.submission_number,
       s.created_at_utc, s.status
FROM stg_response r JOIN stg_submission s USING (submission_id)
"""

HEADERS_WITHOUT_ANSWERS_SQL = """
SELECT submission_id, form_id, created_at_utc, loaded_at_utc FROM stg_submission s
WHERE NOT EXISTS (SELECT 1 FROM stg_response r WHERE r.submission_id = s.submission_id)
"""

SCAN_STAGED_FORM_SQL = """
SELECT s.submission_id, s.submission_number, s.created_at_utc, s.status,
       (SELECT count(*) FROM stg_response r WHERE r.submission_id = s.submission_id AND r.form_id = 4902155)
         AS responses
FROM stg_submission s WHERE s.form_id = 4902155
"""

ACTIVE_FORMS_SQL = """
SELECT DISTINCT form_id FROM form_registry
WHERE process_area = 'DrumFill' AND etl_process_name = 'drum_fill_etl.py' AND is_active
"""

INSERT_IF_ABSENT_SQL = """
SELECT * FROM etl_control
UNION ALL
SELECT DISTINCT etl_process_name, NULL, NULL, NULL, NULL, NULL FROM form_registry
WHERE etl_process_name IS NOT NULL AND etl_process_name NOT IN (SELECT process_name FROM etl_control)
"""

RESOLVE_LOAD_WINDOWS_SQL = """
SELECT process_name,
       coalesce(last_created_after_utc - INTERVAL 6 HOUR, TIMESTAMP '2025-01-01 00:00:00') AS created_after_utc,
       strftime(coalesce(last_created_after_utc - INTERVAL 6 HOUR, TIMESTAMP '2025-01-01 00:00:00'),
                '%Y-%m-%dT%H:%M:%SZ') AS created_after
FROM etl_control
"""

GLOBAL_WATERMARK_SQL = """
SELECT max(created_at_utc) - INTERVAL 1 DAY AS created_after FROM stg_submission
"""

PER_FORM_WATERMARK_SQL = """
SELECT f.form_id, max(s.created_at_utc) - INTERVAL 1 DAY AS created_after
FROM (SELECT DISTINCT form_id FROM form_registry WHERE is_active) f
LEFT JOIN stg_submission s ON s.form_id = f.form_id
GROUP BY f.form_id
"""

FORM_KEYWORD_SEARCH_SQL = """
SELECT id, name FROM form_catalog
WHERE contains(lower(coalesce(name, '')), 'drum') OR contains(lower(coalesce(name, '')), 'intake')
"""

MOST_RECENT_FORMS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY updated_at DESC NULLS LAST, id) AS INTEGER) AS rank, id, name, updated_at
FROM form_catalog ORDER BY updated_at DESC NULLS LAST, id LIMIT 20
"""

LOG_STEP_STATUS_SQL = """
SELECT log_path,
  CASE WHEN NOT contains(content, 'Running Intake ETL') THEN 'NOT RUN'
       WHEN NOT contains(content, 'ETL completed successfully') THEN 'FAILED' ELSE 'SUCCESS' END AS intake_status,
  CASE WHEN NOT contains(content, 'Running Drum Fill ETL') THEN 'NOT RUN'
       WHEN NOT contains(content, 'LOAD SUMMARY') THEN 'FAILED' ELSE 'SUCCESS' END AS drum_fill_status,
  CASE WHEN NOT contains(content, 'Running Shift Report ETL') THEN 'NOT RUN'
       WHEN NOT contains(content, 'ETL completed successfully') THEN 'FAILED' ELSE 'SUCCESS' END
       AS shift_report_status,
  CASE WHEN NOT contains(content, 'Sending Daily Report') THEN 'NOT RUN'
       WHEN NOT contains(content, 'Email sent successfully') THEN 'FAILED' ELSE 'SUCCESS' END AS email_status
FROM run_logs WHERE lower(log_path) LIKE '%.log'
"""

SCAN_RUN_LOGS_SQL = """
SELECT log_path, regexp_extract(log_path, '([^/]*)$', 1) AS file_name, modified_at,
       CAST(length(content) - length(replace(content, chr(10), ''))
            + CASE WHEN length(content) > 0 AND NOT ends_with(content, chr(10)) THEN 1 ELSE 0 END AS BIGINT)
         AS line_count
FROM run_logs WHERE lower(log_path) LIKE '%.log'
"""

LATEST_RUN_LOG_SQL = """
SELECT log_path, modified_at FROM run_logs WHERE lower(log_path) LIKE '%.log'
ORDER BY modified_at DESC, log_path DESC LIMIT 1
"""
