"""The paging reader on made-up pages: gaps, errors, and streaks of pages without the requested form."""

from __future__ import annotations

import datetime as dt
import json
import random

from fieldbook.sources import pages as PG

SCHEMA = "run_id long, requested_form_id long, page int, status_code int, body string, fetched_at_utc timestamp_ntz"
FORM, OTHER = 7, 8


def invented(seed: int):
    """Runs of pages with up to 100 items; an M page lists the form, a page without lists another version of it."""
    draw = random.Random(seed)
    rows, runs = [], {}
    for run in range(60):
        pages = []
        for page in range(1, draw.randint(1, 14) + 1):
            ids = [draw.randrange(40) or None for _ in range(draw.choice([1, 3]))] if draw.random() < 0.45 else []
            size = draw.choice([100] * 30 + [40, 0])
            ids = ids if size else []
            items = [{"id": i, "form_id": FORM} for i in ids] + [{"id": 1, "form_id": OTHER}] * (size - len(ids))
            status = 500 if draw.random() < 0.02 else 200
            if draw.random() > 0.02:
                pages.append((page, status, size, ids))
                rows.append((run, FORM, page, status, json.dumps({"data": items}), dt.datetime(2026, 1, 1)))
        if pages:
            runs[run] = pages
    return rows, runs


def reader(pages, early):
    """Pages read, one after the other."""
    landed, read, seen, misses, page = {p[0]: p for p in pages}, [], False, 0, 1
    while page in landed and landed[page][1] == 200:
        read.append(landed[page])
        size, ids = landed[page][2:]
        seen, misses = seen or bool(ids), 0 if ids else misses + seen
        if size < PG.PAGE_SIZE or (early and misses == 2):
            break
        page += 1
    return read


def test_early_stop_equals_a_reader(spark):
    rows, runs = invented(1)
    table = spark.createDataFrame(rows, SCHEMA)
    found = {r.run_id: (r.pages_read, r.pages_saved, r.submissions_missed) for r in PG.paging_early_stop(table).collect()}
    want = {}
    for run, pages in runs.items():
        full, early = reader(pages, False), reader(pages, True)
        ids = [{i for p in some for i in p[3] if i} for some in (full, early)]
        want[run] = (len(early), len(full) - len(early), len(ids[0] - ids[1]))
    assert found == want
    assert sum(w[1] for w in want.values()) > 5 and sum(w[2] for w in want.values()) > 5
    kept = {(r.run_id, r.page) for r in PG.pages_until_early_stop(table).collect()}
    assert kept == {(run, p[0]) for run, pages in runs.items() for p in reader(pages, True)}


def test_full_reading_equals_a_reader(spark):
    rows, runs = invented(2)
    found = {r.run_id: (r.pages_read, r.items) for r in PG.scan_submission_pages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {run: (len(reader(pages, False)), sum(p[2] for p in reader(pages, False))) for run, pages in runs.items()}
