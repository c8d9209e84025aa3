"""Document headers: projection to the staged header row, key checks and quarantine."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.functions import json as J
from fieldbook.functions.times import iso_to_utc

# Staging column limits (code points) checked before a document is written.
INTAKE_LIMITS = {"field_type": 100, "label": 500, "export_label": 500, "multi_key": 200}
SHIFT_LIMITS = {"field_type": 255, "label": 1000, "export_label": 1000, "multi_key": 500}


_HEADER_MEMBERS = ("id", "form_id", "client_guid", "submission_number", "submission_name", "created_at",
                   "revision", "revised_at", "department_id", "user_id", "status")


def _h(name):
    return J.member("h_", name)


def created_at_text(doc):
    f = J.field(doc, "created_at")
    return F.when(J.kind(f) == "string", J.as_string(f))


def _string_text(name):
    v, k = _h(name)
    return F.when(k == "string", J.as_string(v))


def project_submission_headers(docs: DataFrame, *more: F.Column) -> DataFrame:
    """Usable documents (with ``doc``) to the wide staged header row, one per (run, listed id).

    Ids are JSON integers or digit strings; text fields keep strings and give other JSON as
    text; times are ISO text read as UTC; ``revision`` is the document's truthiness of
    true, a non-zero number or a non-empty string; ``raw_json`` is the payload unchanged.
    ``more`` are further columns over ``docs``.
    """
    m = J.with_members(docs, "doc", _HEADER_MEMBERS, "h_")
    rev, rk = _h("revision")
    revision = (F.when(rk == "bool", F.try_variant_get(rev, "$", "boolean"))
                .when(rk.isin("int", "number"), F.try_variant_get(rev, "$", "double") != 0)
                .when(rk == "string", F.length(J.as_string(rev)) > 0)
                .otherwise(False))
    return m.select(
        "run_id", "submission_id", "fetched_at_utc",
        J.int_or_digits(*_h("id")).alias("doc_id"),
        J.int_or_digits(*_h("form_id")).alias("form_id"),
        *[J.text_or_json(*_h(n)).alias(n) for n in ("client_guid", "submission_number", "submission_name")],
        iso_to_utc(_string_text("created_at")).alias("created_at_utc"),
        F.coalesce(revision, F.lit(False)).alias("revision"),
        iso_to_utc(_string_text("revised_at")).alias("revised_at_utc"),
        J.int_or_digits(*_h("department_id")).alias("department_id"),
        J.int_or_digits(*_h("user_id")).alias("user_id"),
        J.text_or_json(*_h("status")).alias("status"),
        F.col("payload").alias("raw_json"), *more)


def normalize_event_times(docs: DataFrame) -> DataFrame:
    """Each usable document's ``created_at`` text and its UTC timestamp."""
    txt = docs.select("run_id", "submission_id", created_at_text(F.col("doc")).alias("created_at_text"))
    return txt.select("run_id", "submission_id", "created_at_text",
                      iso_to_utc(F.col("created_at_text")).alias("created_at_utc"))


def _response_objects(doc):
    """``responses`` elements that are objects or strings holding one (others dropped)."""
    arr = F.coalesce(J.elements(J.field(doc, "responses")), F.array().cast("array<variant>"))
    return F.filter(F.transform(arr, lambda e: J.as_object(e)), lambda e: e.isNotNull())


def has_unusable_answer_id(doc) -> F.Column:
    """True when some answer's id is neither a non-zero integer nor a string of digits."""

    def unusable(answer):
        value = J.field(answer, "id")
        number = J.int_or_digits(value)
        return number.isNull() | ((number == 0) & (J.kind(value) == "int"))

    return F.exists(_response_objects(doc), unusable)


def require_keys(docs: DataFrame) -> DataFrame:
    """Key check per usable document: kept when id and form id are present, with the number
    of answer objects that have an id and that lack one."""
    d = F.col("doc")
    objs = _response_objects(d)
    with_id = F.size(F.filter(objs, lambda e: J.present(J.field(e, "id"))))
    reason = (F.when(~J.present(J.field(d, "id")), "missing id")
              .when(~J.present(J.field(d, "form_id")), "missing form id"))
    return (docs.select("run_id", "submission_id", reason.alias("reason"),
                        with_id.cast("int").alias("responses_kept"),
                        (F.size(objs) - with_id).cast("int").alias("responses_dropped"))
            .withColumn("doc_kept", F.col("reason").isNull())
            .select("run_id", "submission_id", "doc_kept", "reason", "responses_kept", "responses_dropped"))


def quarantine_checks(docs: DataFrame, limits: dict | None = None) -> DataFrame:
    """Validation before a write, so a submission loads whole or not at all.

    The first failing check is the reason: ``missing id`` (document id not a non-zero integer
    or digit string), ``non-object response``, ``missing response id``, ``too long`` (a text
    slot over the staging limit). Adds ``quarantined`` and ``reason`` to ``docs``.
    """
    limits = limits or INTAKE_LIMITS
    d = F.col("doc")
    docs = docs.withColumn("_answers", J.element_members(d, "responses", ("id", *limits)))
    doc_id = J.int_or_digits(J.field(d, "id"))

    def _bad_id(e):
        rid = J.int_or_digits(e["id"])
        return rid.isNull() | (rid == 0)

    def _too_long(e):
        return reduce(or_, [F.coalesce(F.length(J.text_or_json(e[name])) > lim, F.lit(False)) for name, lim in limits.items()])

    reason = (F.when(doc_id.isNull() | (doc_id == 0), "missing id")
              .when(F.exists("_answers", lambda e: e.isNull()), "non-object response")
              .when(F.exists("_answers", _bad_id), "missing response id")
              .when(F.exists("_answers", _too_long), "too long"))
    return docs.withColumn("reason", reason).withColumn("quarantined", F.col("reason").isNotNull()).drop("_answers")
