"""Schema drift of made-up documents against a plain reading of all runs."""

from __future__ import annotations

import json
import random

from fieldbook.operators.profiling import json_paths, payload_schema_drift
from fieldbook.plans import ingest


def test_paths_of_all_values():
    text = '{"a": 1, "A": null, "b": {"c": [true, [2.5, "x"], {"d": null, "e": "{\\"f\\": 1}"}]}, "g": [], "h": 1, "h": "last"}'
    assert json_paths(text) == {
        ("a", "number"), ("b", "object"), ("b.c", "array"), ("b.c[]", "boolean"), ("b.c[]", "array"), ("b.c[][]", "number"), ("b.c[][]", "string"),
        ("b.c[]", "object"), ("b.c[].e", "string"), ("g", "array"), ("h", "string")}


def test_drift_equals_a_plain_reading(spark):
    draw = random.Random(6)
    rows = []
    for form in (1, 2, None):
        for run in draw.sample(range(20), 12):
            for _ in range(draw.randint(1, 3)):
                rows.append((form, run, json.dumps({name: draw.choice([1, "x", None, [1]]) for name in "abcdef" if draw.random() < 0.15})))
    found = payload_schema_drift(spark.createDataFrame(rows, "form_id long, run_id long, raw_json string").repartition(5))
    want = set()
    for form in (1, 2, None):
        runs = sorted({run for f, run, _ in rows if f == form})
        held = {run: set().union(*(json_paths(text) for f, r, text in rows if (f, r) == (form, run))) for run in runs}
        for pair in set().union(*held.values()):
            having = [i for i, run in enumerate(runs) if pair in held[run]]
            if having[0]:
                want.add((form, runs[having[0]], *pair, "ADDED"))
            if having[-1] + 1 < len(runs):
                want.add((form, runs[having[-1] + 1], *pair, "REMOVED"))
    result = [tuple(r) for r in found.collect()]
    assert len(result) == len(want) > 20 and set(result) == want


def test_landed_documents(spark, sf001):
    drift = ingest.payload_schema_drift(spark, sf001)
    assert drift.count() == drift.select("form_id", "run_id", "path", "json_type").distinct().count() > 0
