"""Documents with repeated keys, and numbers that must keep their written form."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fieldbook.functions import json as J
from fieldbook.functions import values as V
from fieldbook.plans import ingest, staging

SCHEMA = "run_id long, submission_id long, fetched_at_utc timestamp_ntz, status_code int, payload string"
NUMBERS = ("1.50", "1e3", "12345678.5", "123456789012.123456", "-0.10", "7")


@pytest.fixture(params=[True])
def folder(request, spark, tmp_path):
    """One invented document for each number, with a repeated key and a list that holds the number, too.

    With a true parameter, one more response stands in the document as text.
    """
    rows = []
    for i, n in enumerate(NUMBERS, 1):
        answer = f'{{"id": {i}, "label": "W \\"1.0\\" 2.0", "type": "Decimal", "value": {n}}}'
        nested = f'{{"id": {100 + i}, "label": "L", "value": [{n}, {{"a": {n}, "b": "3.10"}}]}}'
        text = answer.replace("\\", "\\\\").replace('"', '\\"').replace(f'"id\\": {i}', f'"id\\": {200 + i}')
        more = f', "{text}"' if request.param else ""
        payload = f'{{"id": {i}, "x": 1, "x": 2, "form_id": 9, "responses": [{answer}, {nested}{more}]}}'
        rows.append((1, i, dt.datetime(2026, 1, 1), 200, payload))
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "submission_docs.parquet"))
    return str(tmp_path)


def test_flattened_numbers_stand_as_written(spark, folder):
    rows = {r.response_id: r for r in ingest.flatten_responses_sniffed(spark, folder).collect()}
    assert len(rows) == 3 * len(NUMBERS)
    for i, n in enumerate(NUMBERS, 1):
        assert rows[i].value_text == n and rows[i].label == 'W "1.0" 2.0'
        assert rows[i].value_numeric == Decimal(n)
        assert rows[100 + i].value_json == f'[{n},{{"a":{n},"b":"3.10"}}]'
        assert rows[200 + i].value_text == n


@pytest.mark.parametrize("folder", [False], indirect=True)
def test_declared_answers_keep_the_whole_response(spark, folder):
    rows = {r.response_id: r for r in ingest.flatten_responses_declared(spark, folder).collect()}
    for i, n in enumerate(NUMBERS, 1):
        assert rows[i].value_text == n
        assert rows[i].value_json.endswith(f'"value":{n}}}')


def test_serialised_numbers_are_shortest(spark, folder):
    rows = {r.response_id: r.value_text for r in ingest.serialize_values(spark, folder).collect()}
    assert [rows[i] for i in range(1, 7)] == ["1.5", "1000", "12345678.5", "123456789012.12346", "-0.1", "7"]


def test_a_number_at_the_bound_is_null(spark):
    df = spark.createDataFrame([("999999999999.9999996",), ("999999999999.5",)], "t string")
    assert [r.v for r in df.select(V.num_strict("t").alias("v")).collect()] == [None, Decimal("999999999999.500000")]


def test_text_that_is_too_large_is_an_error(spark, monkeypatch):
    monkeypatch.setattr(J, "LARGE_TEXT", 10)
    df = spark.createDataFrame([('{"a": 1234567',)], "t string")
    with pytest.raises(Exception, match="too large"):
        df.select(J.parse("t").isNull()).collect()


def test_drum_groups_removed_upstream_stay(spark, sf0001, tmp_path):
    staging.drum_rows_refresh(spark, sf0001, out_dir=str(tmp_path / "one"))
    table = spark.read.parquet(str(tmp_path / "one"))
    removed = table.limit(1).withColumn("multi_key", F.lit("removed upstream"))
    table.union(removed).write.parquet(str(tmp_path / "two"))
    after = staging.drum_rows_refresh(spark, sf0001, out_dir=str(tmp_path / "three"), drum_table=str(tmp_path / "two"))
    assert after.count() == table.count() + 1
    assert after.where("multi_key = 'removed upstream'").count() == 1


def test_upserted_headers_serve_as_staging(spark, sf0001, tmp_path):
    merged = ingest.upsert_submissions(spark, sf0001, out_dir=str(tmp_path / "stg"))
    assert "action" in merged.columns
    assert spark.read.parquet(str(tmp_path / "stg")).columns == [c for c in merged.columns if c != "action"]


def test_rejected_documents_are_written_whole(spark, sf0001, tmp_path):
    checked = ingest.require_keys(spark, sf0001, str(tmp_path / "rejects"))
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    assert rejects.count() == checked.where("not doc_kept").count()
    assert rejects.where("payload is null").count() == 0


def test_private_use_characters_and_long_integers_stay(spark, tmp_path):
    """Icon fonts use U+E000, the character that marks numbers internally; the answers are made up for the test."""
    texts = ['a \ue000"quoted"\ue000 b', '\ue000"\ue000', "\ue000 7 \ue000", "12345678901234567890"]
    answers = [{"id": i, "label": "L", "value": t} for i, t in enumerate(texts, 1)]
    answers += [{"id": 11, "value": {"a": [texts[0], 5]}}, {"id": 12, "value": 12345678901234567890}]
    payload = json.dumps({"id": 1, "form_id": 9, "responses": answers}, ensure_ascii=False)
    spark.createDataFrame([(1, 1, dt.datetime(2026, 1, 1), 200, payload)], SCHEMA).write.parquet(str(tmp_path / "submission_docs.parquet"))
    for job in (ingest.flatten_responses_sniffed, ingest.serialize_values):
        rows = {r.response_id: r.value_text for r in job(spark, str(tmp_path)).collect()}
        assert [rows[i] for i in range(1, 5)] == texts
        assert json.loads(rows[11]) == {"a": [texts[0], 5]}
        assert rows[12] == "12345678901234567890"
