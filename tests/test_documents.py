"""Envelopes, flattening profiles and drum pivots on documents built here (made up for the test)."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from fieldbook.operators import headers as H
from fieldbook.sources import documents as DOC
from fieldbook.sources import pages as PG

T0 = dt.datetime(2026, 3, 14, 7, 0)

DRUM_DOC = {
    "id": 11, "form_id": 101, "submission_number": "00011", "created_at": "2026-03-14T06:30:00Z",
    "status": "completed", "responses": [
        {"id": 1, "type": "Text", "label": "Seies Number", "value": " S-7 "},
        {"id": 2, "type": "Date", "label": "Start Date", "value": "03/04/2026"},
        {"id": 3, "type": "Decimal", "label": "Content Weight", "value": "230.5", "multi_key": "1"},
        {"id": 4, "type": "Time", "label": "Filling Time", "value": "1:05 PM", "multi_key": "1"},
        {"id": 5, "type": "Decimal", "label": "Content Weight", "value": "228", "multi_key": "2"},
        {"id": 6, "type": "Decimal", "label": "Content Weight", "value": "", "multi_key": "2"}]}


def _docs(spark, payloads, status=200):
    rows = [(1, i + 1, T0, status, p if isinstance(p, str) else json.dumps(p)) for i, p in enumerate(payloads)]
    raw = spark.createDataFrame(rows, "run_id long, submission_id long, fetched_at_utc timestamp_ntz, "
                                      "status_code int, payload string")
    return DOC.usable_documents(raw)


def test_usable_documents(spark):
    docs = _docs(spark, [DRUM_DOC, "not json", "[1, 2]", "  {\"id\": 3}"])
    assert sorted(r.submission_id for r in docs.collect()) == [1, 4]


def test_headers_projection(spark):
    doc = {"id": "33", "form_id": 7, "revision": "yes", "created_at": "2026-03-14T08:30:00+02:00",
           "status": None, "user_id": 5.5, "submission_name": {"a": 1}}
    r = H.project_submission_headers(_docs(spark, [doc])).first()
    assert r.doc_id == 33 and r.revision is True and r.created_at_utc == dt.datetime(2026, 3, 14, 6, 30)
    assert r.status is None and r.user_id is None and r.submission_name == '{"a":1}'


def _pages(spark, bodies):
    rows = [(1, 100, i + 1, 200, b, T0) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "run_id long, requested_form_id long, page int, status_code int, "
                                       "body string, fetched_at_utc timestamp_ntz")


def test_envelope_profiles(spark):
    item = {"id": 1, "form_id": 100, "created_at": "2026-03-14T06:30:00Z"}
    pages = _pages(spark, [json.dumps({"data": [], "items": [item]}), json.dumps([item, 5]),
                           json.dumps({"submissions": [item]}), "<html>error</html>"])
    counts = {p: PG.unwrap_envelopes(pages, p).count() for p in PG.PROFILES}
    assert counts == {"intake": 2, "drum": 3, "legacy": 1}


def test_page_scan_stops(spark):
    full = json.dumps({"data": [{"id": i, "form_id": 100} for i in range(100)]})
    short = json.dumps({"data": [{"id": 1, "form_id": 100}]})
    rows = [(1, 100, 1, 200, full, T0), (1, 100, 2, 200, short, T0), (1, 100, 3, 200, short, T0),
            (2, 100, 1, 200, full, T0), (2, 100, 2, 502, "{}", T0),
            (3, 100, 1, 200, full, T0), (3, 100, 3, 200, full, T0),
            (4, 100, 1, 200, full, T0), (4, 100, 1, 200, full, T0),
            (5, 100, 1, 200, json.dumps({"items": []}), T0)]
    pages = spark.createDataFrame(rows, "run_id long, requested_form_id long, page int, status_code int, "
                                        "body string, fetched_at_utc timestamp_ntz")
    got = {r.run_id: (r.pages_read, r.items, r.ended_by) for r in PG.scan_submission_pages(pages).collect()}
    assert got == {1: (2, 101, "short_page"), 2: (1, 100, "http_error"), 3: (1, 100, "http_error"),
                   4: (1, 100, "no_more_pages"), 5: (1, 0, "empty_page")}


def test_quarantine_reasons(spark):
    docs = _docs(spark, [{"id": 0}, {"id": 1, "responses": ["{}"]}, {"id": 2, "responses": [{"id": None}]},
                         {"id": 3, "responses": [{"id": 1, "label": "x" * 501}]}, {"id": 4, "responses": []}])
    got = {r.submission_id: r.reason for r in H.quarantine_checks(docs).collect()}
    assert got == {1: "missing id", 2: "non-object response", 3: "missing response id", 4: "too long", 5: None}
