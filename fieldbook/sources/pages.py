"""Landed list pages: envelope unwrapping and the paging reader's stop rule.

A list call returns a bare array or an object holding the items under ``data``, ``items`` or
``submissions``. Each loader profile picks the items differently:

* ``intake``: ``data`` when that key exists, even empty; else the first non-empty of
  ``items``, ``submissions``.
* ``drum``: the first non-empty of ``items``, ``submissions``, ``data``.
* ``legacy``: ``data`` only.

All accept a bare array; any other body lists nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions import json as J

PAGE_SIZE = 100
# With early stop, a reader that has found its form ends after so many pages in a row without it.
EARLY_STOP_MISSES = 2
PROFILES = ("intake", "drum", "legacy")


def ok_pages(list_pages: DataFrame) -> DataFrame:
    """Status-200 pages, one per (run, requested form, page): a page landed twice counts once,
    and a page landed again with another body replaces the earlier landing (latest fetch wins,
    ties by body text, so the choice does not depend on read order)."""
    w = Window.partitionBy("run_id", "requested_form_id", "page").orderBy(
        F.col("fetched_at_utc").desc(), F.col("body").desc())
    return (list_pages.where(F.col("status_code") == 200)
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn"))


def _non_empty(arr: Column) -> Column:
    return F.when(F.coalesce(F.array_size(arr), F.lit(0)) > 0, arr)


def envelope_items(body, profile: str = "intake") -> Column:
    """The item array of a page body under a profile, as ``array<variant>`` (null: no items)."""
    body = F.col(body) if isinstance(body, str) else body
    v = J.parse(body)
    is_array = body.rlike(r"^[ \t\r\n]*\[")
    is_object = body.rlike(r"^[ \t\r\n]*\{")
    data, items, subs = (J.elements(J.field(v, k)) for k in ("data", "items", "submissions"))
    if profile == "intake":
        has_data = J.field(v, "data").isNotNull()
        from_obj = F.when(has_data, data).otherwise(F.coalesce(_non_empty(items), _non_empty(subs)))
    elif profile == "drum":
        from_obj = F.coalesce(_non_empty(items), _non_empty(subs), _non_empty(data))
    elif profile == "legacy":
        from_obj = data
    else:
        raise ValueError(f"unknown envelope profile {profile!r}")
    return F.when(is_array, J.elements(v)).when(is_object, from_obj)


def unwrap_envelopes(list_pages: DataFrame, profile: str = "intake") -> DataFrame:
    """One row per listed item that is a JSON object, with its 1-based position on the page.

    Columns: run_id, requested_form_id, page, position, submission_id, form_id, created_at,
    submission_number, status, fetched_at_utc.
    """
    pages = ok_pages(list_pages)
    exploded = pages.select(
        "run_id", "requested_form_id", "page", "fetched_at_utc",
        F.posexplode(envelope_items("body", profile)).alias("pos", "item"))
    it = F.col("item")
    return (exploded
            .where(J.kind(it) == "object")
            .select(
                "run_id", "requested_form_id", "page",
                (F.col("pos") + 1).cast("int").alias("position"),
                J.json_int(J.field(it, "id")).alias("submission_id"),
                J.json_int(J.field(it, "form_id")).alias("form_id"),
                F.when(J.kind(J.field(it, "created_at")) == "string",
                       J.as_string(J.field(it, "created_at"))).alias("created_at"),
                J.text_or_json(J.field(it, "submission_number")).alias("submission_number"),
                J.text_or_json(J.field(it, "status")).alias("status"),
                "fetched_at_utc"))


def page_item_stats(list_pages: DataFrame, profile: str = "intake") -> DataFrame:
    """Per status-200 page: items returned, items kept for the requested form, sorted form ids
    and the envelope's ``total``, ``page`` and ``per_page`` when they are JSON integers."""
    v = J.parse(F.col("body"))
    form_of = F.transform(F.coalesce(envelope_items("body", profile), F.array().cast("array<variant>")),
                          lambda x: F.when(J.kind(x) == "object", J.json_int(J.field(x, "form_id"))))
    is_object = F.col("body").rlike(r"^[ \t\r\n]*\{")
    own = F.filter("forms", lambda f: f == F.col("requested_form_id"))
    return (ok_pages(list_pages)
            .select("run_id", "requested_form_id", "page", form_of.alias("forms"),
                    *[F.when(is_object, J.json_int(J.field(v, name))).alias(column)
                      for name, column in (("total", "total"), ("page", "env_page"), ("per_page", "per_page"))])
            .select("run_id", "requested_form_id", "page", F.size("forms").alias("items_returned"), F.size(own).alias("items_kept"),
                    F.array_sort(F.array_compact(F.array_distinct("forms"))).alias("form_ids"), "total", "env_page", "per_page"))


def page_facts(list_pages: DataFrame, profile: str = "intake") -> DataFrame:
    """One narrow row per landed (run, form, page), made in one scan: ``ok`` (it has a status-200 landing), ``n_items``,
    and ``matches``, the items of exactly the requested form with their id and creation text."""
    ok = F.coalesce(F.col("status_code") == 200, F.lit(False))
    w = Window.partitionBy("run_id", "requested_form_id", "page").orderBy(
        F.desc("ok"), F.desc("fetched_at_utc"), F.desc("body"))
    latest = (list_pages.select("run_id", "requested_form_id", "page", "fetched_at_utc", ok.alias("ok"), F.when(ok, F.col("body")).alias("body"))
              .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1))
    items = F.transform(F.coalesce(envelope_items("body", profile), F.array().cast("array<variant>")), lambda x: F.struct(
        J.json_int(J.field(x, "id")).alias("submission_id"), J.json_int(J.field(x, "form_id")).alias("form_id"),
        F.when(J.kind(J.field(x, "created_at")) == "string", J.as_string(J.field(x, "created_at"))).alias("created_at")))
    matches = F.filter("items", lambda x: x["form_id"] == F.col("requested_form_id"))
    return (latest.select("run_id", "requested_form_id", "page", "ok", items.alias("items"))
            .select("run_id", "requested_form_id", "page", "ok", F.size("items").alias("n_items"), matches.alias("matches")))


def read_pages(facts: DataFrame, page_size: int = PAGE_SIZE, misses: int = EARLY_STOP_MISSES) -> DataFrame:
    """The facts of each page with how a reader that goes from page 1 upwards takes it.

    ``read``: the reader comes to the page and gets it. It ends at the first page number without a status-200 landing
    (``http_error``, not read), without items (``empty_page``) or with fewer than ``page_size`` (``short_page``); ``ends`` gives
    the reason on the page where it does. ``read_early``: the page is also read when the reader ends, after a first match, with the
    page that is the last of ``misses`` in a row without one.

    Page rows are narrow, so one task can order all pages of a run and form.
    """
    w = Window.partitionBy("run_id", "requested_form_id").orderBy("page")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    missing = ~F.col("ok") | (F.col("page") != F.row_number().over(w))
    ends = (F.when(missing, "http_error").when(F.col("n_items") == 0, "empty_page").when(F.col("n_items") < page_size, "short_page"))
    last_match = F.max(F.when(F.size("matches") > 0, F.col("page"))).over(w)
    rows = (facts.where(F.col("page") >= 1).withColumn("ends", ends)
            .withColumn("_over", F.coalesce(F.max(F.col("ends").isNotNull()).over(before), F.lit(False)))
            .withColumn("_enough", F.col("page") - last_match >= misses))
    read = ~F.col("_over") & ~F.coalesce(F.col("ends") == "http_error", F.lit(False))
    return (rows.withColumn("read", read)
            .withColumn("read_early", read & ~F.coalesce(F.max("_enough").over(before), F.lit(False)))
            .withColumn("ends", F.when(~F.col("_over"), F.col("ends"))).drop("_over", "_enough"))


def scan_submission_pages(list_pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """How many pages and items a paging reader consumes per (run, requested form), and why it stops.

    See :func:`read_pages`; when the pages run out first it is ``no_more_pages``.
    """
    pages = read_pages(page_facts(list_pages).withColumn("matches", F.array().cast("array<int>")), page_size)
    return pages.groupBy("run_id", "requested_form_id").agg(
        F.count_if("read").cast("int").alias("pages_read"),
        F.coalesce(F.sum(F.when(F.col("read"), F.col("n_items"))), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.max("ends"), F.lit("no_more_pages")).alias("ended_by"))


def paging_early_stop(list_pages: DataFrame, misses: int = EARLY_STOP_MISSES) -> DataFrame:
    """Per (run, requested form): the pages read with early stop, those it saves against a full reading, and the
    submissions it misses (matching items that no page read lists)."""
    pages = read_pages(page_facts(list_pages), misses=misses)
    keys = ["run_id", "requested_form_id"]
    counts = pages.groupBy(*keys).agg(F.count_if("read_early").cast("int").alias("pages_read"),
                                      F.count_if(F.col("read") & ~F.col("read_early")).cast("int").alias("pages_saved"))
    missed = (pages.where("read").select(*keys, "read_early", F.explode("matches.submission_id").alias("id"))
              .where("id is not null").groupBy(*keys, "id").agg(F.max("read_early").alias("found")).where("not found")
              .groupBy(*keys).agg(F.count("*").alias("submissions_missed")))
    return counts.join(missed, keys, "left").select(
        *keys, "pages_read", "pages_saved", F.coalesce("submissions_missed", F.lit(0).cast("bigint")).alias("submissions_missed"))


def pages_until_early_stop(list_pages: DataFrame) -> DataFrame:
    """The landed pages that a reader with early stop gets."""
    read = read_pages(page_facts(list_pages)).where("read_early").select("run_id", "requested_form_id", "page")
    return list_pages.join(read, ["run_id", "requested_form_id", "page"], "left_semi")
