"""Schema-drift and yield profiles of fetched documents and list pages."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions import json as J


def payload_shape_profile(docs: DataFrame) -> DataFrame:
    """Per usable document: which sections exist, their sizes, whether any answer carries a
    group key, and the first answer's key names."""
    d = F.col("doc")
    resp = J.field(d, "responses")
    reps = J.field(d, "repeatable_sections")
    arr = F.coalesce(J.elements(resp), F.array().cast("array<variant>"))
    first = F.try_element_at(arr, F.lit(1))
    first_keys = F.when(J.kind(first) == "object", F.array_sort(F.array_distinct(F.json_object_keys(F.to_json(first)))))
    any_mk = F.exists(arr, lambda e: F.coalesce(
        J.kind(J.field(J.as_object(e), "multi_key")).isin("string", "int", "number", "bool", "array", "object"),
        F.lit(False)))
    return docs.select(
        "run_id", "submission_id",
        resp.isNotNull().alias("has_responses"),
        F.coalesce(F.array_size(J.elements(resp)), F.lit(0)).cast("int").alias("responses_count"),
        reps.isNotNull().alias("has_repeatable_sections"),
        F.coalesce(F.array_size(J.elements(reps)), F.lit(0)).cast("int").alias("repeatable_sections_count"),
        any_mk.alias("any_multi_key"),
        F.coalesce(first_keys, F.array().cast("array<string>")).alias("first_response_keys"))


_JSON_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean"}


def json_paths(text: str) -> set[tuple[str, str]]:
    """The path and JSON type of every value in an object, nulls left out: keys joined by dots, ``[]`` for elements."""
    found, open_values = set(), [("", json.loads(text, strict=False))]
    while open_values:
        path, value = open_values.pop()
        inner = ([(f"{path}.{key}" if path else key, v) for key, v in value.items()] if isinstance(value, dict)
                 else [(f"{path}[]", v) for v in value] if isinstance(value, list) else [])
        inner = [(p, v) for p, v in inner if v is not None]
        found |= {(p, _JSON_TYPES[type(v)]) for p, v in inner}
        open_values += [(p, v) for p, v in inner if isinstance(v, (dict, list))]
    return found


def payload_schema_drift(heads: DataFrame) -> DataFrame:
    """Fields that a form's documents gain or lose from one polling run to another, by path and JSON type.

    ``heads`` has form_id, run_id and raw_json. ADDED names the first run with a field unless it is the form's first, REMOVED
    the form's run after the last with it. Each task sends on a field of a run once, so what is shuffled grows with
    runs and fields and not with documents.
    """

    def fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set = set()
        for batch in batches:
            new = {(form, run, *field) for form, run, text in zip(*(c.to_pylist() for c in batch.columns)) for field in json_paths(text)} - seen
            seen |= new
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in new], schema=schema)

    names = ["form_id", "run_id", "path", "json_type"]
    schema = pa.schema([("form_id", pa.int64()), ("run_id", pa.int64()), ("path", pa.string()), ("json_type", pa.string())])
    found = heads.select("form_id", "run_id", "raw_json").mapInArrow(fields, "form_id long, run_id long, path string, json_type string")
    spans = found.groupBy("form_id", "path", "json_type").agg(F.min("run_id").alias("first"), F.max("run_id").alias("last"))
    order = Window.partitionBy("form_id").orderBy("run_id")
    runs = heads.select("form_id", "run_id").distinct().select(
        F.col("form_id").alias("form"), "run_id", F.lag("run_id").over(order).alias("before"), F.lead("run_id").over(order).alias("after"))
    changes = spans.select("form_id", "path", "json_type", F.inline(F.array(
        F.struct(F.lit("ADDED").alias("change"), F.col("first").alias("at")), F.struct(F.lit("REMOVED").alias("change"), F.col("last").alias("at")))))
    joined = changes.join(runs, F.col("form_id").eqNullSafe(F.col("form")) & (F.col("at") == F.col("run_id")))
    # A field is new in its first run if the form had a run before, and gone in the run after its last.
    run = F.when(F.col("change") == "REMOVED", F.col("after")).when(F.col("before").isNotNull(), F.col("at"))
    return joined.select("form_id", run.alias("run_id"), "path", "json_type", "change").where("run_id is not null")
