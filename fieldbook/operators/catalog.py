"""The API's form catalog: typed scan, keyword search and most-recent list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions.times import iso_to_utc

CATALOG_KEYWORDS = ("tomato", "drum", "shift")
SEARCH_KEYWORDS = ("drum", "intake")
RECENT_LIMIT = 20


def scan_form_catalog(forms: DataFrame) -> DataFrame:
    return forms.select(F.col("id").alias("form_id"), "name", "status",
                        iso_to_utc(F.col("updated_at")).alias("updated_at_utc"))


def keyword_match(forms: DataFrame, keywords) -> DataFrame:
    """Forms whose lower-cased name contains any lower-cased keyword; null names never match."""
    name = F.lower(F.coalesce(F.col("name"), F.lit("")))
    cond = None
    for k in keywords:
        c = name.contains(k.lower())
        cond = c if cond is None else cond | c
    return forms.where(cond)


def most_recent_forms(forms: DataFrame, limit: int = RECENT_LIMIT) -> DataFrame:
    """The ``limit`` forms with the greatest ``updated_at`` text (code-point order, nulls last,
    ties by id). A top-k report: Spark keeps ``limit`` rows per partition, then merges."""
    top = forms.orderBy(F.col("updated_at").desc_nulls_last(), F.col("id").asc()).limit(limit)
    # The rank window runs over the ``limit`` rows kept, never over the whole catalog.
    w = F.row_number().over(Window.orderBy(F.col("updated_at").desc_nulls_last(), F.col("id").asc()))
    return top.select(w.cast("int").alias("rank"), "id", "name", "updated_at")
