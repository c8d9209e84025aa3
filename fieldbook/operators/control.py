"""Process control: form selection, load windows, watermarks and listing filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.times import iso_to_utc, utc_text

# With no stored watermark a process loads from this instant, with no overlap.
DEFAULT_START = dt.datetime(2025, 1, 1, 0, 0, 0)
OVERLAP = dt.timedelta(hours=6)
LEGACY_OVERLAP = dt.timedelta(days=1)


class NoActiveForms(RuntimeError):
    """A loader found no active form to read."""


def active_forms(registry: DataFrame, process_area: str | None = None,
                 etl_process_name: str | None = None) -> DataFrame:
    """Distinct active form ids for an area and/or a process name, exact match; null flag is
    not active. Ordered by form id."""
    cond = F.coalesce(F.col("is_active"), F.lit(False))
    if process_area is not None:
        cond = cond & (F.col("process_area") == process_area)
    if etl_process_name is not None:
        cond = cond & (F.col("etl_process_name") == etl_process_name)
    return registry.where(cond).select("form_id").distinct().orderBy("form_id")


def require_forms(forms: DataFrame, what: str) -> DataFrame:
    """Fail when the form list is empty (the registry is small, so the check is cheap)."""
    if forms.isEmpty():
        raise NoActiveForms(f"no active forms for {what}")
    return forms


def interval(td: dt.timedelta) -> Column:
    return F.make_dt_interval(F.lit(td.days), F.lit(td.seconds // 3600), F.lit((td.seconds // 60) % 60),
                              F.lit(td.seconds % 60 + td.microseconds / 1e6))


def window_start(watermark: Column, overlap: dt.timedelta = OVERLAP) -> Column:
    """Lower creation-time bound: the watermark minus the overlap, or the default start."""
    return F.coalesce(watermark - interval(overlap), F.lit(DEFAULT_START).cast("timestamp_ntz"))


def resolve_load_windows(control: DataFrame, overlap: dt.timedelta = OVERLAP) -> DataFrame:
    start = window_start(F.col("last_created_after_utc"), overlap)
    return control.select("process_name", start.alias("created_after_utc"), utc_text(start).alias("created_after"))


def global_watermark(subs: DataFrame, overlap: dt.timedelta = LEGACY_OVERLAP) -> DataFrame:
    """Latest staged creation time minus the overlap; null means a full load."""
    return subs.agg((F.max("created_at_utc") - interval(overlap)).alias("created_after"))


def per_form_watermark(subs: DataFrame, forms: DataFrame, overlap: dt.timedelta = LEGACY_OVERLAP) -> DataFrame:
    """Per form: its latest staged creation time minus the overlap; null is a full load."""
    latest = (subs.join(F.broadcast(forms.select("form_id").distinct()), "form_id", "left_semi")
              .groupBy("form_id").agg(F.max("created_at_utc").alias("m")))
    return (forms.select("form_id").distinct().join(latest, "form_id", "left")
            .select("form_id", (F.col("m") - interval(overlap)).alias("created_after")))


def exact_form_filter(items: DataFrame) -> DataFrame:
    """Items whose form id is exactly the requested one (the API returns other versions)."""
    return items.where(F.col("form_id") == F.col("requested_form_id"))


def with_created_utc(items: DataFrame) -> DataFrame:
    return items.withColumn("created_at_utc", iso_to_utc(F.col("created_at")))


def incremental_filter(items: DataFrame, bound: Column | None) -> DataFrame:
    """Items created strictly after the bound; unparseable times dropped. No bound keeps all."""
    items = with_created_utc(items)
    if bound is None:
        return items
    return items.where(F.col("created_at_utc") > bound)


def backfill_window(items: DataFrame, after: Column, before: Column) -> DataFrame:
    """Items created inside [after, before], both ends included; missing times dropped."""
    return with_created_utc(items).where(F.col("created_at_utc").between(after, before))


def insert_if_absent_control(control: DataFrame, registry: DataFrame) -> DataFrame:
    from fieldbook.operators.merge import insert_if_absent
    names = registry.select(F.col("etl_process_name").alias("process_name"))
    return insert_if_absent(control, names, "process_name")


def unregistered_forms(items: DataFrame, registry: DataFrame, catalog: DataFrame, staged: DataFrame) -> DataFrame:
    """Listed forms that no active registry row names, so that every loader drops their submissions.

    ``items`` are listed items. Per form: its catalog name, the requested forms whose pages listed it, its submissions, those
    that aren't staged, and its first and last creation time.
    """
    active = registry.where(F.coalesce("is_active", F.lit(False))).select("form_id").distinct()
    listed = (with_created_utc(items.where("submission_id is not null and form_id is not null"))
              .join(F.broadcast(active), "form_id", "left_anti"))
    # One row per submission first: submissions listed again, or a form with most of them, cost no more than that.
    each = listed.groupBy("form_id", "submission_id").agg(
        F.collect_set("requested_form_id").alias("asked"), F.min("created_at_utc").alias("first"), F.max("created_at_utc").alias("last"))
    known = staged.select("submission_id").distinct().withColumn("staged", F.lit(True))
    forms = each.join(known, "submission_id", "left").groupBy("form_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("asked")))).alias("requested_form_ids"), F.count("*").alias("submissions"),
        F.count_if(F.col("staged").isNull()).alias("submissions_not_staged"), F.min("first").alias("first_created_at"), F.max("last").alias("last_created_at"))
    names = catalog.select(F.col("id").alias("form_id"), F.col("name").alias("form_name"))
    return forms.join(names, "form_id", "left").select("form_id", "form_name", *forms.columns[1:])
