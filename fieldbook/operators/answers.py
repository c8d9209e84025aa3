"""Staged answers (``stg_response``): typing, normalisation, overflow audit and profiles.

All are narrow projections or one aggregation keyed by submission or (form, label), so they
scan only the columns they read and shuffle at most once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldbook.functions import values as V
from fieldbook.functions.text import blank_to_null, utrim
from fieldbook.operators.headers import INTAKE_LIMITS

# Label spellings the forms use for the same field.
LABEL_ALIASES = {"Seies Number": "Series Number"}


def label_norm(label) -> F.Column:
    """Trimmed label with known misspellings mapped; case-sensitive; null stays null."""
    t = utrim(F.col(label) if isinstance(label, str) else label)
    out = t
    for wrong, right in LABEL_ALIASES.items():
        out = F.when(t == wrong, right).otherwise(out)
    return out


def normalize_answers(resp: DataFrame) -> DataFrame:
    """Trimmed, alias-mapped labels; trimmed values and group keys with blanks as null."""
    return resp.select("response_id", label_norm("label").alias("label_norm"),
                       blank_to_null("value_text").alias("value_norm"),
                       blank_to_null("multi_key").alias("group_key"))


def type_numeric_values(resp: DataFrame) -> DataFrame:
    out = V.add_typed(resp.select("response_id", "value_text", "field_type"), "value_text",
                      {"num_sniffed": "num_sniffed", "num_declared": "num_strict", "num_pivot": "num_strict"},
                      gate={"num_declared": F.col("field_type").isin("Decimal", "Calculation")})
    return out.select("response_id", "num_sniffed", "num_declared", "num_pivot")


def type_date_values(resp: DataFrame) -> DataFrame:
    out = V.add_typed(resp.select("response_id", "value_text", "field_type"), "value_text",
                      {"date_intake": "date:intake", "date_shift": "date:shift",
                       "date_declared": "date:declared", "date_pivot": "date:pivot"},
                      gate={"date_declared": F.col("field_type") == "Date"})
    return out.select("response_id", "date_intake", "date_shift", "date_declared", "date_pivot")


def type_time_values(resp: DataFrame) -> DataFrame:
    out = V.add_typed(resp.select("response_id", "value_text", "field_type"), "value_text",
                      {"time_sniffed": "time", "time_declared": "time", "time_legacy": "time24"},
                      gate={"time_declared": F.col("field_type") == "Time"})
    return out.select("response_id", "time_sniffed", "time_declared", "time_legacy")


def column_overflow_audit(resp: DataFrame, limits: dict | None = None) -> DataFrame:
    """(response_id, column, length) for each text slot longer than its staging limit.

    Values are measured untrimmed in code points and never cut.
    """
    limits = limits or INTAKE_LIMITS
    parts = [F.struct(F.lit(c).alias("column"), F.length(F.col(c)).cast("int").alias("length"),
                      F.lit(lim).alias("limit")) for c, lim in limits.items()]
    return (resp.select("response_id", F.explode(F.array(*parts)).alias("p"))
            .where(F.col("p.length") > F.col("p.limit"))
            .select("response_id", "p.column", "p.length"))


def group_structure_summary(resp: DataFrame) -> DataFrame:
    """Per submission: answers, header answers (null key), group answers and distinct keys."""
    mk = F.col("multi_key")
    return resp.groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(mk.isNull()).alias("header_rows"),
        F.count_if(mk.isNotNull()).alias("detail_rows"),
        F.count_distinct(mk).alias("groups"))


def label_profile(resp: DataFrame) -> DataFrame:
    """Per (form, trimmed label): how many answers, and how many inside repeating groups."""
    lab = F.coalesce(utrim("label"), F.lit(""))
    return (resp.where(F.col("form_id").isNotNull())
            .groupBy("form_id", lab.alias("label"))
            .agg(F.count(F.lit(1)).alias("answers"),
                 F.count_if(F.col("multi_key").isNotNull()).alias("in_groups")))


def sorted_group_keys(resp: DataFrame) -> DataFrame:
    """Distinct group keys per submission: numeric order if all are ASCII digits, else text.

    Keys are reduced to distinct values per submission before being gathered, so the list is
    bounded by the number of repeating groups a form allows.
    """
    keys = resp.where(F.col("multi_key").isNotNull()).select("submission_id", "multi_key").distinct()
    gathered = keys.groupBy("submission_id").agg(F.collect_list("multi_key").alias("ks"))
    all_digits = F.forall("ks", lambda k: k.rlike(r"^[0-9]+$"))
    # Digit strings compare numerically by (length without leading zeros, digits), ties by text.
    def _num_key(k):
        digits = F.regexp_replace(k, r"^0+(?=.)", "")
        return F.struct(F.length(digits).alias("len"), digits.alias("digits"), k.alias("k"))

    numeric = F.transform(F.array_sort(F.transform("ks", _num_key)), lambda s: s["k"])
    return gathered.select("submission_id", F.when(all_digits, numeric).otherwise(F.array_sort("ks")).alias("keys"))


def attach_headers(resp: DataFrame, subs: DataFrame) -> DataFrame:
    """Header fields copied onto answers; answers without a staged header are dropped."""
    h = subs.select("submission_id", "form_id", "submission_number", "created_at_utc", "status")
    a = resp.select("response_id", "submission_id", "label", "value_text", "multi_key")
    return a.join(h, "submission_id", "inner").select(
        "response_id", "submission_id", "label", "value_text", "multi_key", "form_id",
        "submission_number", "created_at_utc", "status")


def headers_without_answers(subs: DataFrame, resp: DataFrame) -> DataFrame:
    """Staged headers with no staged answer (a stop between the two writes leaves them)."""
    return (subs.select("submission_id", "form_id", "created_at_utc", "loaded_at_utc")
            .join(resp.select("submission_id"), "submission_id", "left_anti"))


def scan_staged_form(subs: DataFrame, resp: DataFrame, form_id: int) -> DataFrame:
    """One form's staged headers with the number of its staged answers of that form."""
    h = subs.where(F.col("form_id") == form_id).select(
        "submission_id", "submission_number", "created_at_utc", "status")
    n = (resp.where(F.col("form_id") == form_id).groupBy("submission_id")
         .agg(F.count(F.lit(1)).alias("responses")))
    return (h.join(n, "submission_id", "left")
            .withColumn("responses", F.coalesce("responses", F.lit(0).cast("bigint"))))
