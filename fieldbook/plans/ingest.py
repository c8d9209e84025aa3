"""Jobs over landed list pages and fetched documents: unwrapping, filtering, dedupe,
flattening, header projection, validation, merges into staging and their audits.

Each is a function of ``(spark, folder)``. Documents are parsed once per job
(``usable_documents``) and every rule is a column expression over the parsed VARIANT.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.functions import json as J
from fieldbook.functions.times import utc_literal
from fieldbook.operators import control as K
from fieldbook.operators import dedupe as D
from fieldbook.operators import flatten as FL
from fieldbook.operators import headers as H
from fieldbook.operators import merge as M
from fieldbook.operators import profiling as PR
from fieldbook.operators import revisions as R
from fieldbook.session import new_output_dir
from fieldbook.sources import documents as DOC
from fieldbook.sources import exports as X
from fieldbook.sources import pages as PG
from fieldbook.sources.tables import read_table

INCREMENTAL_BOUND = "2026-03-01T00:00:00Z"
BACKFILL_AFTER = "2026-02-14T00:00:00Z"
BACKFILL_BEFORE = "2026-02-24T01:00:00Z"
TRIAL_LIMIT = 25
MERGE_TIME = dt.datetime(2026, 4, 6)

ITEM_COLUMNS = ("run_id", "requested_form_id", "page", "position", "submission_id", "form_id", "created_at")
HEADER_SET = ("form_id", "submission_number", "submission_name", "created_at_utc", "revision", "status",
              "client_guid", "revised_at_utc", "department_id", "user_id", "raw_json")
RESPONSE_SET = ("submission_id", "form_id", "entry_id", "field_type", "label", "export_label", "displayed",
                "value_text", "value_numeric", "value_date", "value_time", "value_json", "multi_key")


def _t(spark, folder, name):
    return read_table(spark, folder, name)


def _docs(spark, folder):
    return DOC.usable_documents(_t(spark, folder, "submission_docs"))


# --- list pages -----------------------------------------------------------------------

def unwrap_envelopes(spark: SparkSession, folder: str, profile: str = "intake") -> DataFrame:
    return PG.unwrap_envelopes(_t(spark, folder, "list_pages"), profile).select(*ITEM_COLUMNS)


def exact_form_filter(spark: SparkSession, folder: str) -> DataFrame:
    items = PG.unwrap_envelopes(_t(spark, folder, "list_pages"), "intake")
    return K.exact_form_filter(items).select("run_id", "requested_form_id", "page", "position", "submission_id")


def incremental_filter(spark: SparkSession, folder: str, bound: str | None = INCREMENTAL_BOUND) -> DataFrame:
    items = PG.unwrap_envelopes(_t(spark, folder, "list_pages"), "legacy")
    out = K.incremental_filter(items, utc_literal(bound) if bound else None)
    return out.select("run_id", "requested_form_id", "page", "position", "submission_id", "created_at_utc")


def backfill_window(spark: SparkSession, folder: str, after: str = BACKFILL_AFTER,
                    before: str = BACKFILL_BEFORE) -> DataFrame:
    items = PG.unwrap_envelopes(_t(spark, folder, "list_pages"), "legacy")
    out = K.backfill_window(items, utc_literal(after), utc_literal(before))
    return out.select("run_id", "requested_form_id", "page", "position", "submission_id", "created_at_utc")


def _exact_items(spark, folder):
    return K.exact_form_filter(PG.unwrap_envelopes(_t(spark, folder, "list_pages"), "intake"))


def dedupe_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return D.dedupe_last_seen(_exact_items(spark, folder)).drop("last")


def limit_submissions(spark: SparkSession, folder: str, n: int = TRIAL_LIMIT) -> DataFrame:
    """The first ``n`` distinct submissions per run and form in listing order (a trial run)."""
    first = D.dedupe_last_seen(_exact_items(spark, folder))
    w = Window.partitionBy("run_id", "first_form_id").orderBy("first_page", "first_position")
    ranked = first.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select(
        "run_id", F.col("first_form_id").alias("requested_form_id"), "submission_id", F.col("rank").cast("int"))


def union_form_batches(spark: SparkSession, folder: str) -> DataFrame:
    items = PG.unwrap_envelopes(_t(spark, folder, "list_pages"), "intake")
    return items.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("submission_id").alias("distinct_ids"),
        F.count_distinct("requested_form_id").alias("forms"))


def page_yield_audit(spark: SparkSession, folder: str) -> DataFrame:
    return PG.page_item_stats(_t(spark, folder, "list_pages"), "intake")


def scan_submission_pages(spark: SparkSession, folder: str) -> DataFrame:
    return PG.scan_submission_pages(_t(spark, folder, "list_pages"))


def paging_early_stop(spark: SparkSession, folder: str) -> DataFrame:
    """What ending after two pages without a match would save, and miss, per polling run and form."""
    return PG.paging_early_stop(_t(spark, folder, "list_pages"))


def unregistered_form_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Forms, such as new versions, that the service lists but no loader reads."""
    return K.unregistered_forms(PG.unwrap_envelopes(_t(spark, folder, "list_pages"), "drum"), _t(spark, folder, "form_registry"),
                                _t(spark, folder, "form_catalog"), _t(spark, folder, "stg_submission"))


# --- documents ------------------------------------------------------------------------

def scan_submission_details(spark: SparkSession, folder: str) -> DataFrame:
    return DOC.scan_submission_details(_t(spark, folder, "submission_docs"))


def normalize_event_times(spark: SparkSession, folder: str) -> DataFrame:
    return H.normalize_event_times(_docs(spark, folder))


def project_submission_headers(spark: SparkSession, folder: str) -> DataFrame:
    return H.project_submission_headers(_docs(spark, folder)).drop("fetched_at_utc")


def require_keys(spark: SparkSession, folder: str, rejects_dir: str | None = None) -> DataFrame:
    """Key checks per usable document; rejected documents are also written, payload included, to their own output."""
    docs = _docs(spark, folder)
    checked = H.require_keys(docs)
    rejected = checked.where(~F.col("doc_kept")).select("run_id", "submission_id", "reason")
    rejected = docs.select("run_id", "submission_id", "fetched_at_utc", "payload").join(rejected, ["run_id", "submission_id"])
    rejected.write.mode("errorifexists").parquet(rejects_dir or new_output_dir(spark, "rejected_documents"))
    return checked


def quarantine_submissions(spark: SparkSession, folder: str, rejects_dir: str | None = None, counts_dir: str | None = None) -> DataFrame:
    """Validate every usable document; quarantined ones are written to a reject output and
    counted by reason in another, the rest continue."""
    # Written once, so that documents are not checked again for each output; only rejects keep their payload.
    verdicts = new_output_dir(spark, "checked_documents")
    (H.quarantine_checks(_docs(spark, folder))
     .select("run_id", "submission_id", "fetched_at_utc", "quarantined", "reason", F.when(F.col("quarantined"), F.col("payload")).alias("payload"))
     .write.mode("errorifexists").parquet(verdicts))
    checked = spark.read.parquet(verdicts)
    (checked.where(F.col("quarantined"))
     .select("run_id", "submission_id", "fetched_at_utc", "reason", "payload")
     .write.mode("errorifexists").parquet(rejects_dir or new_output_dir(spark, "quarantine")))
    (checked.where(F.col("quarantined")).groupBy("reason").agg(F.count("*").alias("documents"))
     .write.mode("errorifexists").parquet(counts_dir or new_output_dir(spark, "quarantine_counts")))
    return checked.select("run_id", "submission_id", "quarantined", "reason")


def flatten_responses_sniffed(spark: SparkSession, folder: str) -> DataFrame:
    return FL.flatten_responses_sniffed(_docs(spark, folder)).drop("fetched_at_utc", "ordinal")


def flatten_responses_declared(spark: SparkSession, folder: str) -> DataFrame:
    return FL.flatten_responses_declared(_docs(spark, folder)).drop("fetched_at_utc")


def flatten_responses_passthrough(spark: SparkSession, folder: str) -> DataFrame:
    items = PG.unwrap_envelopes(_t(spark, folder, "list_pages"), "legacy")
    paired = FL.pair_with_listing(_docs(spark, folder), items)
    return FL.flatten_responses_passthrough(paired).drop("fetched_at_utc")


def serialize_values(spark: SparkSession, folder: str) -> DataFrame:
    return FL.serialize_values(_docs(spark, folder))


def payload_shape_profile(spark: SparkSession, folder: str) -> DataFrame:
    return PR.payload_shape_profile(_docs(spark, folder))


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields that each form's documents gained, lost or changed in type, per polling run."""
    return PR.payload_schema_drift(H.project_submission_headers(_docs(spark, folder)))


def export_json(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write every status-200 document that parses as JSON (repeats kept) as UTF-8 JSON Lines
    to a new folder, and return them read back."""
    docs = _t(spark, folder, "submission_docs")
    ok = docs.where((F.col("status_code") == 200) & J.parse("payload").isNotNull())
    out_dir = out_dir or new_output_dir(spark, "documents_json")
    X.export_documents_json(ok, out_dir)
    return X.read_documents_json(spark, out_dir)


# --- dedupe and merges ----------------------------------------------------------------

def latest_headers(docs: DataFrame) -> DataFrame:
    """Per document id, the header of the latest fetch (ties: larger run)."""
    heads = H.project_submission_headers(docs).where(F.col("doc_id").isNotNull() & (F.col("doc_id") != 0))
    return D.latest_per_key(heads, ["doc_id"], [F.col("fetched_at_utc").desc(), F.col("run_id").desc()])


def dedupe_latest_submission(spark: SparkSession, folder: str) -> DataFrame:
    heads = H.project_submission_headers(_docs(spark, folder)).where(F.col("doc_id").isNotNull())
    best = D.latest_per_key(heads, ["doc_id"], [
        F.col("created_at_utc").desc_nulls_last(), F.col("form_id").desc_nulls_last(),
        F.col("fetched_at_utc").desc(), F.col("run_id").desc()])
    return best.select(F.col("doc_id").alias("submission_id"), "run_id", "form_id", "created_at_utc", "status")


def dedupe_latest_response(spark: SparkSession, folder: str) -> DataFrame:
    rows = FL.flatten_responses_sniffed(_docs(spark, folder), texts_only=True).where(F.col("response_id").isNotNull())
    load_time = F.date_trunc("second", F.col("fetched_at_utc"))
    best = D.latest_per_key(rows, ["response_id"], [
        load_time.desc(), F.col("fetched_at_utc").desc(), F.col("run_id").desc(), F.col("ordinal").desc()])
    return best.select("response_id", "run_id", "submission_id", "value_text")


def merged_submissions(spark: SparkSession, folder: str, load_time: dt.datetime = MERGE_TIME) -> DataFrame:
    src = latest_headers(_docs(spark, folder)).withColumn("submission_id", F.col("doc_id"))
    stamp = {"loaded_at_utc": F.lit(load_time).cast("timestamp_ntz")}
    return M.upsert(_t(spark, folder, "stg_submission"), src, ["submission_id"], list(HEADER_SET), stamp)


def upsert_submissions(spark: SparkSession, folder: str, load_time: dt.datetime = MERGE_TIME,
                       out_dir: str | None = None) -> DataFrame:
    """Merge the latest fetched headers into the staged headers and write the merged table
    (without the action column) to a new folder; return the merged rows with their action."""
    path = new_output_dir(spark, "merged_submissions")
    merged_submissions(spark, folder, load_time).write.mode("errorifexists").parquet(path)
    merged = spark.read.parquet(path)
    merged.drop("action").write.mode("errorifexists").parquet(out_dir or new_output_dir(spark, "stg_submission"))
    return merged


def merge_action_counts(spark: SparkSession, folder: str) -> DataFrame:
    return M.action_counts(merged_submissions(spark, folder))


def latest_sniffed_rows(docs: DataFrame, date_order: str = "intake", twelve_hour: bool = True) -> DataFrame:
    rows = FL.flatten_responses_sniffed(docs, date_order, twelve_hour).where(F.col("response_id").isNotNull())
    return D.latest_per_key(rows, ["response_id"], [F.col("fetched_at_utc").desc(), F.col("run_id").desc(),
                                                    F.col("ordinal").desc()])


def upsert_responses(spark: SparkSession, folder: str, load_time: dt.datetime = MERGE_TIME) -> DataFrame:
    src = latest_sniffed_rows(_docs(spark, folder))
    stamp = {"loaded_at_utc": F.lit(load_time).cast("timestamp_ntz")}
    return M.upsert(_t(spark, folder, "stg_response"), src, ["response_id"], list(RESPONSE_SET), stamp)


def replace_child_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the staged answers of each reloaded submission with the declared answers of its
    latest valid document; answers of other submissions are kept."""
    docs = H.quarantine_checks(_docs(spark, folder)).where(~F.col("quarantined"))
    chosen = D.latest_per_key(docs, ["submission_id"], [F.col("fetched_at_utc").desc(), F.col("run_id").desc()])
    new = FL.flatten_responses_declared(chosen.drop("reason", "quarantined"))
    staged = _t(spark, folder, "stg_response")
    out = M.replace_children(staged, chosen.select("submission_id"), new, "submission_id")
    return out.select("response_id", "submission_id", "label", "value_text", "multi_key", "response_ordinal",
                      "origin")


def child_replacement_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many staged answers a replacement deletes and how many it inserts."""
    staged = _t(spark, folder, "stg_response").count()
    kept = F.count_if(F.col("origin") == "kept")
    return replace_child_rows(spark, folder).agg((F.lit(staged) - kept).alias("deleted"),
                                                 F.count_if(F.col("origin") == "inserted").alias("inserted"))


def missed_revision_audit(spark: SparkSession, folder: str) -> DataFrame:
    found = R.missed_revisions(_t(spark, folder, "submission_docs"), _t(spark, folder, "stg_submission"))
    return found.select("submission_id", "staged_revised_at", F.col("revised_at_utc").alias("doc_revised_at"), "run_id",
                        F.col("staged_created_at").alias("created_at_utc"))


def lost_submission_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions to fetch again: listed by some run, but never fetched well and not staged."""
    items = K.with_created_utc(K.exact_form_filter(PG.unwrap_envelopes(_t(spark, folder, "list_pages"), "intake")))
    return DOC.lost_submissions(items, _t(spark, folder, "submission_docs"), _t(spark, folder, "stg_submission"))


def run_metrics(spark: SparkSession, folder: str, ledger_dir: str | None = None) -> DataFrame:
    """One ledger row per polling run: items fetched and kept, answers fetched, status.

    A run fails when some requested form's paging ends in an HTTP error. Answers are counted inside their documents. The rows
    are appended to ``ledger_dir``, a ledger that may hold others, if it is given; only this call's rows are returned.
    """
    pages = _t(spark, folder, "list_pages")
    items = K.exact_form_filter(PG.unwrap_envelopes(pages, "intake"))
    counts = items.groupBy("run_id").agg(F.count(F.lit(1)).alias("submissions_fetched"),
                                         F.count_distinct("submission_id").alias("submissions_after_filter"))
    ids = items.select("run_id", "submission_id").where(F.col("submission_id").isNotNull()).distinct()
    docs = _docs(spark, folder).withColumn("submission_id", J.int_or_digits(J.field("doc", "id")))
    answers = (H.require_keys(docs).where("doc_kept").join(ids, ["run_id", "submission_id"], "left_semi")
               .groupBy("run_id").agg(F.sum("responses_kept").alias("responses_fetched")))
    scans = PG.scan_submission_pages(pages)
    failed = (scans.where(F.col("ended_by") == "http_error")
              .groupBy("run_id").agg(F.min(F.struct("requested_form_id", "pages_read")).alias("f")))
    runs = pages.select("run_id").distinct()
    msg = F.substring(F.concat(F.lit("list request failed: form "), F.col("f.requested_form_id").cast("string"),
                               F.lit(" page "), (F.col("f.pages_read") + 1).cast("string")), 1, 4000)
    out = (runs.join(counts, "run_id", "left").join(answers, "run_id", "left").join(failed, "run_id", "left")
           .select("run_id",
                   F.coalesce("submissions_fetched", F.lit(0).cast("bigint")).alias("submissions_fetched"),
                   F.coalesce("submissions_after_filter", F.lit(0).cast("bigint")).alias("submissions_after_filter"),
                   F.coalesce("responses_fetched", F.lit(0).cast("bigint")).alias("responses_fetched"),
                   F.when(F.col("f").isNotNull(), "FAILED").otherwise("SUCCESS").alias("status"),
                   F.when(F.col("f").isNotNull(), msg).alias("error_message")))
    own = new_output_dir(spark, "run_metrics")
    out.write.parquet(own)
    rows = spark.read.parquet(own)
    if ledger_dir:
        X.append_rows(rows, ledger_dir)
    return rows
