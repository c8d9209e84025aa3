"""Incremental loads: one polling run of landed pages and documents into staging.

A load reads the landed ``list_pages`` and ``submission_docs`` of one run, the registry, and
the current staged tables and control table. It writes the merged staged tables, a run
ledger row and, last, the control table with the new watermark, each to a new folder under
``out_dir`` (never over a table being read). Reading staged tables from a previous load's
``out_dir`` (``staged_dir``) chains runs.

Counters are gathered with ``DataFrame.observe`` while the merged tables are written, so no
table is computed twice. A failed run stores ``FAILED`` and its message (cut to 1,000
characters) in the control table and keeps the watermark. Written rows are stamped with
``load_time``, by default the time at which the load starts.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.functions import json as J
from fieldbook.functions.times import utc_literal
from fieldbook.operators import control as K
from fieldbook.operators import dedupe as D
from fieldbook.operators import flatten as FL
from fieldbook.operators import headers as H
from fieldbook.operators import merge as M
from fieldbook.operators.answers import column_overflow_audit
from fieldbook.plans.ingest import HEADER_SET, RESPONSE_SET
from fieldbook.session import new_output_dir
from fieldbook.sources import documents as DOC
from fieldbook.sources import pages as PG
from fieldbook.sources.tables import read_table

MESSAGE_LIMIT = 1000
LEDGER_ERROR_LIMIT = 4000
NARROW_SET = ("form_id", "submission_number", "created_at_utc", "status")
LEGACY_SET = ("form_id", "submission_number", "submission_name", "created_at_utc", "revision", "status")
PASSTHROUGH_SET = ("submission_id", "form_id", "entry_id", "label", "value_text", "value_numeric", "value_date",
                   "value_time", "displayed")

LOAD_COLUMNS = ("process_name", "status", "submissions_fetched", "submissions_after_filter", "submissions_inserted",
                "submissions_updated", "responses_fetched", "responses_inserted", "responses_updated",
                "new_watermark")


class Load:
    """Inputs and outputs of one load: landed tables from ``folder``, staged tables and the
    control table from ``staged_dir`` (default ``folder``), outputs under ``out_dir``."""

    def __init__(self, spark: SparkSession, folder: str, staged_dir: str | None = None,
                 out_dir: str | None = None, label: str = "load"):
        self.spark = spark
        self.folder = folder
        self.staged_dir = staged_dir or folder
        self.out_dir = out_dir or new_output_dir(spark, label)

    def landed(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def staged(self, name: str) -> DataFrame:
        return read_table(self.spark, self.staged_dir, name)

    def path(self, name: str) -> str:
        return os.path.join(self.out_dir, f"{name}.parquet")

    def write(self, df: DataFrame, name: str, mode: str = "errorifexists") -> None:
        df.write.mode(mode).parquet(self.path(name))

    def output(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def now() -> dt.datetime:
    """The current time in UTC, without a zone as staging stores it."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _stamp(t: dt.datetime):
    return F.lit(t).cast("timestamp_ntz")


def _control_row(control: DataFrame, process: str):
    rows = control.where(F.col("process_name") == process).limit(1).collect()
    return rows[0] if rows else None


def _first_run(pages: DataFrame, forms: DataFrame | None) -> int:
    if forms is not None:
        pages = pages.join(F.broadcast(forms.withColumnRenamed("form_id", "requested_form_id")),
                           "requested_form_id", "left_semi")
    run = pages.agg(F.min("run_id")).first()[0]
    if run is None:
        raise RuntimeError("no polling run found")
    return int(run)


def _run_pages(load: Load, run_id: int, forms: DataFrame, early_stop: bool = False) -> DataFrame:
    pages = load.landed("list_pages").where(F.col("run_id") == run_id)
    if early_stop:
        pages = PG.pages_until_early_stop(pages)
    return pages.join(F.broadcast(forms.withColumnRenamed("form_id", "requested_form_id")),
                      "requested_form_id", "left_semi")


def _run_docs(load: Load, run_id: int) -> DataFrame:
    return DOC.usable_documents(load.landed("submission_docs").where(F.col("run_id") == run_id))


def _observed_upsert(load: Load, target: DataFrame, source: DataFrame, keys, set_cols, name: str,
                     stamp: dict, keep_target=()) -> dict:
    """Merge, write the merged table without its action column, return action counts."""
    merged = M.upsert(target, source, keys, list(set_cols), stamp, keep_target)
    obs = Observation(f"{name}_actions")
    observed = merged.observe(obs, F.count_if(F.col("action") == M.ACTION_INSERT).alias("inserted"),
                              F.count_if(F.col("action") == M.ACTION_UPDATE).alias("updated"))
    load.write(observed.drop("action"), name)
    return obs.get


def _write_control(load: Load, control: DataFrame, process: str, status: str, message: str,
                   watermark, run_time: dt.datetime, success: bool, name: str = "etl_control") -> None:
    """Write the control table with one process row changed (written last in a load)."""
    if _control_row(control, process) is None:
        control = K.insert_if_absent(control, control.sparkSession.createDataFrame(
            [(process,)], "process_name string"), "process_name")
    p = F.col("process_name") == process
    wm = F.lit(watermark).cast("timestamp_ntz") if watermark is not None else F.col("last_created_after_utc")
    out = control.select(
        "process_name",
        F.when(p & F.lit(success), _stamp(run_time)).otherwise(F.col("last_successful_run_utc"))
        .alias("last_successful_run_utc"),
        F.when(p, wm).otherwise(F.col("last_created_after_utc")).alias("last_created_after_utc"),
        F.when(p, F.lit(status)).otherwise(F.col("last_status")).alias("last_status"),
        F.when(p, F.lit((message or "")[:MESSAGE_LIMIT])).otherwise(F.col("last_message")).alias("last_message"),
        F.when(p, _stamp(run_time)).otherwise(F.col("updated_at_utc")).alias("updated_at_utc"))
    load.write(out, name)


def _mark_running(load: Load, control: DataFrame, process: str, bound, run_time: dt.datetime) -> None:
    """Write the control table as it stands during the run, as ``etl_control_running``. A run that was stopped leaves only this."""
    _write_control(load, control, process, "RUNNING", f"Started incremental load from {bound:%Y-%m-%dT%H:%M:%SZ}", None, run_time, False,
                   "etl_control_running")


def _append_ledger(path: str, run: DataFrame, run_id: int | None, started: dt.datetime, error: str | None = None) -> None:
    """Append a run's row to the ledger; counters that a failed run lacks are null."""
    counters = [F.col(c) if c in run.columns else F.lit(None).cast("bigint").alias(c) for c in LOAD_COLUMNS[2:9]]
    run.select(F.lit(run_id).cast("bigint").alias("run_id"), "process_name", _stamp(started).alias("started_at_utc"),
               _stamp(now()).alias("ended_at_utc"), "status",
               F.lit(error and error[:LEDGER_ERROR_LIMIT]).cast("string").alias("error_message"),
               *counters).coalesce(1).write.mode("append").parquet(path)


def _greatest(old, new):
    vals = [v for v in (old, new) if v is not None]
    return max(vals) if vals else None


def sniffed_load(spark: SparkSession, folder: str, process: str, area: str | None, run_id: int | None = None,
                 date_order: str = "intake", limits: dict | None = None, staged_dir: str | None = None,
                 out_dir: str | None = None, load_time: dt.datetime | None = None, ledger_dir: str | None = None,
                 overlap: dt.timedelta = K.OVERLAP, early_stop: bool = False) -> DataFrame:
    """The intake-style load of one run (also the shift-report load with its own profile).

    Items: the run's status-200 pages of the process's active forms (intake envelope rule),
    of exactly the requested form, created at or after the watermark minus ``overlap``. Headers
    (last listing per id) are upserted into ``stg_submission``; the run's documents of those
    ids are flattened by sniffing, deduplicated per response id and upserted into
    ``stg_response``; answers removed upstream stay. Then a ledger row and the control row.

    ``ledger_dir`` is a ledger that runs share: each appends its row, failed runs with their error
    (cut to 4,000 characters). By default a run has its own ledger under ``out_dir``. While it runs, the process is marked
    RUNNING. With ``early_stop`` only the pages before two without a match count.
    """
    load = Load(spark, folder, staged_dir, out_dir, "intake_load")
    load_time = load_time or now()
    control = load.staged("etl_control")
    row = _control_row(control, process)
    old_wm = row["last_created_after_utc"] if row else None
    bound = (old_wm - overlap) if old_wm is not None else K.DEFAULT_START
    _mark_running(load, control, process, bound, load_time)
    try:
        registry = load.landed("form_registry")
        forms = K.require_forms(K.active_forms(registry, etl_process_name=process), process)
        if run_id is None:
            area_forms = registry.where(F.col("process_area") == area).select("form_id").distinct()
            run_id = _first_run(load.landed("list_pages"), area_forms if area else None)
        items = K.with_created_utc(K.exact_form_filter(PG.unwrap_envelopes(_run_pages(load, run_id, forms, early_stop), "intake")))
        items = items.where(F.col("created_at_utc") >= F.lit(bound).cast("timestamp_ntz"))
        stats = items.agg(F.count(F.lit(1)).alias("fetched"), F.count_distinct("submission_id").alias("distinct"),
                          F.max("created_at_utc").alias("latest")).first()
        last = D.dedupe_last_seen(items).select(
            "submission_id", F.col("last.form_id").alias("form_id"),
            F.col("last.submission_number").alias("submission_number"),
            F.col("last.created_at_utc").alias("created_at_utc"), F.col("last.status").alias("status"))
        stamp = {"loaded_at_utc": _stamp(load_time)}
        subs_counts = _observed_upsert(load, load.staged("stg_submission"), last, ["submission_id"], NARROW_SET,
                                       "stg_submission", stamp)
        ids = last.select("submission_id")
        docs = _run_docs(load, run_id).join(ids, "submission_id", "left_semi")
        flat = FL.flatten_responses_sniffed(docs, date_order)
        obs_f = Observation("responses_fetched")
        flat = flat.observe(obs_f, F.count(F.lit(1)).alias("fetched"))
        rows = flat.where(F.col("response_id").isNotNull())
        best = D.latest_per_key(rows, ["response_id"], [
            F.date_trunc("second", "fetched_at_utc").desc(), F.col("fetched_at_utc").desc(), F.col("run_id").desc(),
            F.col("ordinal").desc()])
        resp_counts = _observed_upsert(load, load.staged("stg_response"), best, ["response_id"], RESPONSE_SET,
                                       "stg_response", stamp)
        fetched_responses = obs_f.get.get("fetched", 0)
        # Overflow warnings for the answers this run writes; nothing is cut.
        load.write(column_overflow_audit(load.output("stg_response").join(
            ids, "submission_id", "left_semi").where(F.col("loaded_at_utc") == _stamp(load_time)), limits),
            "overflow_warnings")
        new_wm = _greatest(old_wm, stats["latest"])
        result = spark.createDataFrame(
            [(process, "SUCCESS", stats["fetched"], stats["distinct"], subs_counts.get("inserted", 0),
              subs_counts.get("updated", 0), fetched_responses, resp_counts.get("inserted", 0),
              resp_counts.get("updated", 0), new_wm)],
            "process_name string, status string, submissions_fetched bigint, submissions_after_filter bigint, "
            "submissions_inserted bigint, submissions_updated bigint, responses_fetched bigint, "
            "responses_inserted bigint, responses_updated bigint, new_watermark timestamp_ntz")
    except Exception as exc:
        failed = spark.createDataFrame([(process, "FAILED")], "process_name string, status string")
        _append_ledger(ledger_dir or load.path("run_ledger"), failed, run_id, load_time, str(exc))
        _write_control(load, control, process, "FAILED", str(exc), None, load_time, False)
        raise
    # Outside the handler above: a run whose last writes fail is not recorded as failed beside its success.
    _append_ledger(ledger_dir or load.path("run_ledger"), result, run_id, load_time)
    if stats["latest"] is not None:
        _write_control(load, control, process, "SUCCESS",
                       f"Loaded submissions={stats['distinct']}, responses={fetched_responses}", new_wm, load_time, True)
    else:
        _write_control(load, control, process, "SUCCESS", "Completed successfully; watermark unchanged", None, load_time, False)
    return result


def intake_incremental_load(spark: SparkSession, folder: str, run_id: int | None = None, **kw) -> DataFrame:
    """Load one polling run of the intake forms (run: the smallest by default)."""
    return sniffed_load(spark, folder, "intake_etl.py", None, run_id, "intake", H.INTAKE_LIMITS, **kw)


def shift_report_incremental_load(spark: SparkSession, folder: str, run_id: int | None = None, **kw) -> DataFrame:
    """The intake load for the shift-report forms: month-first slash dates before day-first,
    wider column limits in the overflow audit (warnings only)."""
    return sniffed_load(spark, folder, "shift_report_etl.py", "ShiftReport", run_id, "shift", H.SHIFT_LIMITS, **kw)


def drum_fill_incremental_load(spark: SparkSession, folder: str, run_id: int | None = None,
                               staged_dir: str | None = None, out_dir: str | None = None,
                               load_time: dt.datetime | None = None, early_stop: bool = False) -> DataFrame:
    """Load one polling run of the drum-fill forms with declared typing.

    Each listed id loads whole or not at all: its latest usable document of the run must pass
    the quarantine checks. A loaded submission's header is upserted and all its staged answers
    are replaced by the document's (a document without answers clears them).
    """
    process, area = "drum_fill_etl.py", "DrumFill"
    load = Load(spark, folder, staged_dir, out_dir, "drum_load")
    load_time = load_time or now()
    control = load.staged("etl_control")
    row = _control_row(control, process)
    old_wm = row["last_created_after_utc"] if row else None
    _mark_running(load, control, process, old_wm - K.OVERLAP if old_wm is not None else K.DEFAULT_START, load_time)
    try:
        registry = load.landed("form_registry")
        forms = K.require_forms(K.active_forms(registry, area, process), process)
        if run_id is None:
            area_forms = registry.where(F.col("process_area") == area).select("form_id").distinct()
            run_id = _first_run(load.landed("list_pages"), area_forms)
        items = K.exact_form_filter(PG.unwrap_envelopes(_run_pages(load, run_id, forms, early_stop), "drum"))
        listed = items.where(F.col("submission_id").isNotNull()).select("submission_id").distinct()
        docs = H.quarantine_checks(_run_docs(load, run_id).join(listed, "submission_id", "left_semi"))
        # The run's checked documents are written once (rejects included, with their reason);
        # every later step reads that table instead of re-deriving it.
        load.write(docs.select("run_id", "submission_id", "fetched_at_utc", "status_code", "payload",
                               "quarantined", "reason"), "checked_documents")
        checked = load.output("checked_documents")
        good = (checked.where(~F.col("quarantined")).drop("quarantined", "reason")
                .withColumn("doc", F.try_parse_json("payload")))
        heads = H.project_submission_headers(good)
        source = heads.select(F.col("doc_id").alias("submission_id"), *HEADER_SET)
        stamp = {"loaded_at_utc": _stamp(load_time)}
        _observed_upsert(load, load.staged("stg_submission"), source, ["submission_id"], HEADER_SET,
                         "stg_submission", stamp)
        new_rows = FL.flatten_responses_declared(good).withColumn("loaded_at_utc", _stamp(load_time))
        staged = load.staged("stg_response")
        touched = good.select("submission_id")
        obs = Observation("drum_replace")
        replaced = (M.replace_children(staged, touched, new_rows, "submission_id")
                    .observe(obs, F.count_if(F.col("origin") == "inserted").alias("inserted"),
                             F.count_if(F.col("origin") == "kept").alias("kept")))
        load.write(replaced.select(*staged.columns), "stg_response")
        inserted = obs.get.get("inserted", 0)
        deleted = staged.count() - obs.get.get("kept", 0)
        n_listed = listed.count()
        n_loaded = checked.where(~F.col("quarantined")).count()
        doc_latest = heads.agg(F.max("created_at_utc")).first()[0]
        new_wm = _greatest(old_wm, doc_latest)
        msg = f"LOAD SUMMARY loaded={n_loaded} failed={n_listed - n_loaded}"
        _write_control(load, control, process, "SUCCESS", msg, new_wm, load_time, True)
        return spark.createDataFrame(
            [(process, n_listed, n_loaded, n_listed - n_loaded, deleted, inserted, new_wm)],
            "process_name string, submissions_listed bigint, submissions_loaded bigint, submissions_failed bigint, "
            "responses_deleted bigint, responses_inserted bigint, new_watermark timestamp_ntz")
    except Exception as exc:
        _write_control(load, control, process, "FAILED", str(exc), None, load_time, False)
        raise


def _legacy_headers(docs: DataFrame) -> DataFrame:
    """Legacy header rows: an absent status becomes ``completed`` (a null one stays null), revision false."""
    heads = H.project_submission_headers(docs, J.field("doc", "status").isNull().alias("no_status"))
    return heads.select(F.col("doc_id").alias("submission_id"), "form_id", "submission_number", "submission_name",
                        "created_at_utc", F.coalesce("revision", F.lit(False)).alias("revision"),
                        F.when(F.col("no_status"), "completed").otherwise(F.col("status")).alias("status"), "run_id", "fetched_at_utc")


def _legacy_upsert(load: Load, kept_ids: DataFrame, run_id: int, responses: str, load_time) -> DataFrame:
    """Upsert headers of kept ids with a usable document of the run, and their answers.

    Returns the upserted headers with their action (INSERT when not staged before).
    """
    docs = _run_docs(load, run_id).join(kept_ids, "submission_id", "left_semi")
    latest = D.latest_per_key(docs, ["submission_id"], [F.col("fetched_at_utc").desc()])
    heads = _legacy_headers(latest).where(F.col("submission_id").isNotNull())
    staged = load.staged("stg_submission")
    stamp = {"loaded_at_utc": _stamp(load_time)}
    merged = M.upsert(staged, heads, ["submission_id"], list(LEGACY_SET), stamp)
    load.write(merged.drop("action"), "stg_submission")
    if responses == "passthrough":
        items = PG.unwrap_envelopes(load.landed("list_pages").where(F.col("run_id") == run_id), "legacy")
        rows = FL.flatten_responses_passthrough(FL.pair_with_listing(latest, items))
        keep = PASSTHROUGH_SET
    else:
        rows = FL.flatten_responses_sniffed(latest, "intake", twelve_hour=False)
        keep = RESPONSE_SET
    rows = rows.where(F.col("response_id").isNotNull())
    best = D.latest_per_key(rows, ["response_id"], [F.col("fetched_at_utc").desc()])
    # No answer may lack a form id: the write fails instead of staging one.
    check = F.assert_true(F.col("form_id").isNotNull(), "response without form id").cast("bigint")
    best = best.withColumn("form_id", F.coalesce(check, F.col("form_id")))
    merged_r = M.upsert(load.staged("stg_response"), best, ["response_id"], list(keep), stamp)
    load.write(merged_r.drop("action"), "stg_response")
    return (load.output("stg_submission").join(heads.select("submission_id"), "submission_id", "left_semi")
            .join(staged.select("submission_id", F.lit(True).alias("_was")), "submission_id", "left")
            .select("submission_id", "form_id", "created_at_utc", "revision",
                    F.when(F.col("_was"), M.ACTION_UPDATE).otherwise(M.ACTION_INSERT).alias("action")))


def _legacy_items(load: Load, run_id: int) -> DataFrame:
    pages = load.landed("list_pages").where(F.col("run_id") == run_id)
    return K.with_created_utc(K.exact_form_filter(PG.unwrap_envelopes(pages, "legacy")))


def legacy_global_watermark_load(spark: SparkSession, folder: str, run_id: int | None = None,
                                 staged_dir: str | None = None, out_dir: str | None = None,
                                 load_time: dt.datetime | None = None) -> DataFrame:
    """Legacy load: one bound for all forms (latest staged creation minus a day), items of
    the run deduplicated (last listing wins), then kept when created strictly after it."""
    load = Load(spark, folder, staged_dir, out_dir, "legacy_load")
    load_time = load_time or now()
    if run_id is None:
        run_id = _first_run(load.landed("list_pages"), None)
    bound = K.global_watermark(load.staged("stg_submission")).first()[0]
    items = _legacy_items(load, run_id)
    last = D.dedupe_last_seen(items).select(
        "submission_id", F.col("last.created_at_utc").alias("created_at_utc"))
    kept = last if bound is None else last.where(F.col("created_at_utc") > F.lit(bound))
    out = _legacy_upsert(load, kept.select("submission_id"), run_id, "passthrough", load_time)
    return out.select("submission_id", "form_id", "created_at_utc", "action")


def per_form_watermark_load(spark: SparkSession, folder: str, run_id: int | None = None,
                            staged_dir: str | None = None, out_dir: str | None = None,
                            load_time: dt.datetime | None = None) -> DataFrame:
    """Legacy load with one bound per form (its latest staged creation minus a day, none when
    the form has no staged rows); the time filter runs before the dedupe; sniffed typing with
    day-first dates and no 12-hour times."""
    load = Load(spark, folder, staged_dir, out_dir, "per_form_load")
    load_time = load_time or now()
    if run_id is None:
        run_id = _first_run(load.landed("list_pages"), None)
    pages = load.landed("list_pages").where(F.col("run_id") == run_id)
    requested = pages.select(F.col("requested_form_id").alias("form_id")).distinct()
    bounds = K.per_form_watermark(load.staged("stg_submission"), requested)
    items = _legacy_items(load, run_id).join(
        bounds.withColumnRenamed("form_id", "requested_form_id"), "requested_form_id", "left")
    kept = items.where(F.col("created_after").isNull() | (F.col("created_at_utc") > F.col("created_after")))
    kept_ids = kept.where(F.col("submission_id").isNotNull()).select("requested_form_id", "submission_id").distinct()
    actions = _legacy_upsert(load, kept_ids.select("submission_id").distinct(), run_id, "sniffed", load_time)
    per_form = kept_ids.join(actions.select("submission_id", "action"), "submission_id", "left").groupBy(
        "requested_form_id").agg(F.count(F.lit(1)).alias("items_kept"),
                                 F.count_if(F.col("action") == M.ACTION_INSERT).alias("submissions_inserted"),
                                 F.count_if(F.col("action") == M.ACTION_UPDATE).alias("submissions_updated"))
    return (bounds.join(per_form.withColumnRenamed("requested_form_id", "form_id"), "form_id", "left")
            .select("form_id", F.col("created_after").alias("lower_bound"),
                    *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
                      for c in ("items_kept", "submissions_inserted", "submissions_updated")]))


def backfill_window_load(spark: SparkSession, folder: str, run_id: int | None = None,
                         after: str = "2026-02-14T00:00:00Z", before: str = "2026-02-24T01:00:00Z",
                         staged_dir: str | None = None, out_dir: str | None = None,
                         load_time: dt.datetime | None = None) -> DataFrame:
    """Backfill over a fixed creation window (both ends included), picking up edits that
    creation-time polling misses; the process watermark is not touched."""
    load = Load(spark, folder, staged_dir, out_dir, "backfill_load")
    load_time = load_time or now()
    if run_id is None:
        run_id = int(load.landed("list_pages").agg(F.max("run_id")).first()[0])
    items = K.backfill_window(K.exact_form_filter(PG.unwrap_envelopes(
        load.landed("list_pages").where(F.col("run_id") == run_id), "legacy")), utc_literal(after), utc_literal(before))
    kept = items.where(F.col("submission_id").isNotNull()).select("submission_id").distinct()
    return _legacy_upsert(load, kept, run_id, "passthrough", load_time)


def replay_load_runs(spark: SparkSession, folder: str, process: str = "intake_etl.py") -> DataFrame:
    """Replay the process's polling runs in order; each run's window starts at the previous
    run's watermark minus 6 hours.

    The watermark after run k is the greatest of the stored one and every run's latest kept
    creation time up to k (an item older than the window never raises it), so it is a running
    maximum over per-run maxima: one window over runs, then one join back to count items.
    """
    registry = read_table(spark, folder, "form_registry")
    forms = K.active_forms(registry, etl_process_name=process).withColumnRenamed("form_id", "requested_form_id")
    pages = read_table(spark, folder, "list_pages").join(F.broadcast(forms), "requested_form_id", "left_semi")
    items = (K.with_created_utc(K.exact_form_filter(PG.unwrap_envelopes(pages, "intake")))
             .where(F.col("created_at_utc").isNotNull()))
    runs = pages.select("run_id").distinct()
    row = _control_row(read_table(spark, folder, "etl_control"), process)
    w0 = row["last_created_after_utc"] if row else None
    per_run = runs.join(items.groupBy("run_id").agg(F.max("created_at_utc").alias("m")), "run_id", "left")
    w = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w0c = F.lit(w0).cast("timestamp_ntz")
    marks = per_run.withColumn("watermark", F.greatest(w0c, F.max("m").over(w)))
    marks = marks.withColumn("prev", F.lag("watermark").over(Window.orderBy("run_id")))
    lower = K.window_start(F.coalesce(F.col("prev"), w0c))
    marks = marks.withColumn("lower_bound", lower)
    kept = (items.join(marks.select("run_id", "lower_bound"), "run_id")
            .where(F.col("created_at_utc") >= F.col("lower_bound"))
            .groupBy("run_id").agg(F.count_distinct("submission_id").alias("items_kept")))
    return (marks.join(kept, "run_id", "left")
            .select("run_id", "lower_bound", F.coalesce("items_kept", F.lit(0).cast("bigint")).alias("items_kept"),
                    "watermark"))


def advance_watermarks(spark: SparkSession, folder: str, out_dir: str | None = None,
                       run_time: dt.datetime | None = None, failures: dict[str, str] | None = None) -> DataFrame:
    """Move each process's watermark to the latest creation time its forms listed at or after
    its window start, never backwards, with status and message; written as the new control
    table (the last write of a polling cycle).

    ``failures`` names the processes whose run failed, with the error: they keep their watermark
    and their last success, and store FAILED with the message cut to its limit."""
    run_time = run_time or now()
    control = read_table(spark, folder, "etl_control")
    registry = read_table(spark, folder, "form_registry")
    windows = K.resolve_load_windows(control)
    active = registry.where(F.coalesce("is_active", F.lit(False)) & F.col("etl_process_name").isNotNull()).select(
        F.col("etl_process_name").alias("process_name"), F.col("form_id").alias("requested_form_id")).distinct()
    items = K.with_created_utc(K.exact_form_filter(PG.unwrap_envelopes(read_table(spark, folder, "list_pages"),
                                                                       "intake")))
    seen = (items.join(active, "requested_form_id")
            .join(windows.select("process_name", "created_after_utc"), "process_name")
            .where(F.col("created_at_utc") >= F.col("created_after_utc"))
            .groupBy("process_name").agg(F.max("created_at_utc").alias("latest"),
                                         F.count_distinct("submission_id").alias("n")))
    j = control.join(seen, "process_name", "left")
    error = F.lit(None).cast("string")
    for process, message in (failures or {}).items():
        error = F.when(F.col("process_name") == process, message[:MESSAGE_LIMIT]).otherwise(error)
    j = j.withColumn("error", error)
    failed = F.col("error").isNotNull()
    has = F.col("latest").isNotNull() & ~failed
    out = j.select(
        "process_name",
        F.when(has, F.greatest("last_created_after_utc", "latest")).otherwise(F.col("last_created_after_utc"))
        .alias("last_created_after_utc"),
        F.when(failed, "FAILED").otherwise("SUCCESS").alias("last_status"),
        F.when(failed, F.col("error")).when(has, F.concat(F.lit("Loaded submissions="), F.col("n").cast("string")))
        .otherwise(F.lit("No new submissions found; watermark unchanged")).alias("last_message"),
        F.when(has, _stamp(run_time)).otherwise(F.col("last_successful_run_utc")).alias("last_successful_run_utc"),
        _stamp(run_time).alias("updated_at_utc"))
    out_dir = out_dir or new_output_dir(spark, "etl_control")
    out.write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir).select("process_name", "last_created_after_utc", "last_status", "last_message")
