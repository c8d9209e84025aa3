"""Exports read back exactly: CSV records and JSON Lines documents."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from fieldbook.plans import ingest as G
from fieldbook.plans import staging as S


def test_csv_round_trip(spark, data_root):
    for scale in ("odd", "sf0.01"):
        folder = f"{data_root}/{scale}"
        out = os.path.join(tempfile.mkdtemp(prefix="fieldbook-csv-"), "csv")
        back = S.export_form_csv(spark, folder, out_dir=out)
        want = spark.read.parquet(f"{folder}/form_catalog.parquet").select(
            F.col("id").cast("string").alias("form_id"), "name", "status", "updated_at")
        assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
        files = [f for f in os.listdir(out) if f.endswith(".csv")]
        assert len(files) == 1
        with open(os.path.join(out, files[0]), encoding="utf-8") as fh:
            assert fh.readline().strip() == "form_id,name,status,updated_at"


def test_json_round_trip(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="fieldbook-json-"), "json")
    back = {(r.run_id, r.submission_id, json.dumps(json.loads(r.document), sort_keys=True))
            for r in G.export_json(spark, sf001, out_dir=out).collect()}
    src = spark.read.parquet(f"{sf001}/submission_docs.parquet").where("status_code = 200").collect()
    want = set()
    for r in src:
        try:
            want.add((r.run_id, r.submission_id, json.dumps(json.loads(r.payload), sort_keys=True)))
        except (TypeError, ValueError):
            continue
    assert back == want
    text = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in os.listdir(out) if f.startswith("part-"))
    assert "\\u00" not in text
