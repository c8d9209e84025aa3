"""Jobs over documents read each answer once, and only what their columns need."""

from __future__ import annotations

import datetime as dt

from fieldbook.plans import ingest

DOCS = "run_id long, submission_id long, fetched_at_utc timestamp_ntz, status_code int, payload string"
STAGED = ("response_id long, submission_id long, form_id long, entry_id long, field_type string, label string, export_label string, "
          "displayed boolean, value_text string, value_numeric decimal(18,6), value_date date, value_time string, value_json string, "
          "loaded_at_utc timestamp_ntz, multi_key string, response_ordinal int")
# Made up for the test: values whose spelling a parsed number or object doesn't keep, beside plain ones.
VALUES = {1: '"12"', 2: "-0", 3: "1.50", 4: '{"b": 1e3, "a": [2.0]}', 5: "true", 6: "null", 7: "7", 8: '" 5 "'}
TEXTS = {1: "12", 2: "-0", 3: "1.50", 4: '{"b":1e3,"a":[2.0]}', 5: "true", 6: None, 7: "7", 8: " 5 "}


def _folder(spark, tmp_path):
    rows = []
    for i, value in VALUES.items():
        payload = f'{{"id": {i}, "form_id": 9, "responses": [{{"id": {i}, "type": "Decimal", "label": "L", "value": {value}}}]}}'
        rows.append((1, i, dt.datetime(2026, 1, 1), 200, payload))
    rows.append((1, 99, dt.datetime(2026, 1, 1), 200, '{"id": 99, "responses": ["no object"]}'))
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "submission_docs.parquet"))
    spark.createDataFrame([], STAGED).write.parquet(str(tmp_path / "stg_response.parquet"))
    return str(tmp_path)


def _steps(df, name):
    return df._jdf.queryExecution().optimizedPlan().toString().count(name)


def test_declared_answers(spark, tmp_path):
    found = ingest.flatten_responses_declared(spark, _folder(spark, tmp_path))
    assert {r.response_id: r.value_text for r in found.collect()} == TEXTS
    assert _steps(found, "schemaOfVariant") <= 5


def test_upserted_answers(spark, tmp_path):
    found = ingest.upsert_responses(spark, _folder(spark, tmp_path))
    assert {r.response_id: r.value_text for r in found.collect()} == TEXTS
    assert _steps(found, "variant_get") <= 45


def test_latest_answers(spark, tmp_path):
    found = ingest.dedupe_latest_response(spark, _folder(spark, tmp_path))
    assert {r.response_id: r.value_text for r in found.collect()} == TEXTS
    assert _steps(found, "variant_get") <= 30


def test_latest_answers_read_only_ids_and_values(spark, tmp_path):
    plan = ingest.dedupe_latest_response(spark, _folder(spark, tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert "value_text" in plan and "export_label" not in plan


def test_written_texts_of_mixed_answers(spark, tmp_path):
    # Made up for the test: objects and a string holding one, whole numbers beside others, text that looks like a number.
    answers = ['{"id": 1, "value": {"b": -0, "a": [0, 10, 2.50, -7, "a\\\\", ": 1.50, \\" 3.0"]}}', '{"id": 0.0, "value": 1}',
               '{"id": "3", "value_text": null, "value": 1.0e2, "value_numeric": 3.10}', '{"id": -4, "value": 120}']
    texts = {1: '{"b":-0,"a":[0,10,2.50,-7,"a\\\\",": 1.50, \\" 3.0"]}', 3: "1.0e2", -4: "120"}
    held = '"{\\"id\\": 5, \\"value\\": [1.50, 2]}"'
    for name, listed, expected in (("objects", answers, texts), ("mixed", [*answers, held], texts | {5: "[1.50,2]"})):
        payload = f'{{"id": 7, "form_id": 9, "responses": [{", ".join(listed)}]}}'
        rows = [(1, 7, dt.datetime(2026, 1, 1), 200, payload)]
        spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / name / "submission_docs.parquet"))
        for job in (ingest.dedupe_latest_response, ingest.flatten_responses_sniffed):
            found = {r.response_id: r.value_text for r in job(spark, str(tmp_path / name)).collect()}
            assert found == expected


def test_documents_are_checked_once(spark, tmp_path):
    found = ingest.quarantine_submissions(spark, _folder(spark, tmp_path))
    assert {r.submission_id: r.reason for r in found.collect() if r.quarantined} == {99: "non-object response"}
    assert _steps(found, "parseJson") == 0
