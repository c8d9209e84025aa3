"""List-page jobs against a brute-force Python reading of the same landed pages."""

from __future__ import annotations

import json

import pytest

from fieldbook.plans import ingest as G

PAGE = 100


def _items(body, profile):
    try:
        v = json.loads(body)
    except (TypeError, ValueError):
        return None
    if isinstance(v, list):
        return v
    if not isinstance(v, dict):
        return None

    def arr(k):
        x = v.get(k)
        return x if isinstance(x, list) else None

    def non_empty(k):
        x = arr(k)
        return x if x else None

    if profile == "intake":
        if "data" in v:
            return arr("data")
        return non_empty("items") or non_empty("submissions")
    if profile == "drum":
        return non_empty("items") or non_empty("submissions") or non_empty("data")
    return arr("data")


def _int(x):
    return x if isinstance(x, int) and not isinstance(x, bool) else None


def _pages(spark, folder):
    """Landed pages; of several status-200 landings of one page the latest fetch counts."""
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/list_pages.parquet").collect()]
    best = {}
    for r in rows:
        if r[3] == 200:
            k = r[:3]
            if k not in best or (r[5], r[4]) > (best[k][5], best[k][4]):
                best[k] = r
    return [r for r in rows if r[3] != 200] + list(best.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("profile", ["intake", "drum", "legacy"])
def test_unwrap(spark, data_root, scale, profile):
    folder = f"{data_root}/{scale}"
    want = set()
    for run, form, page, status, body, _ in _pages(spark, folder):
        if status != 200:
            continue
        for i, it in enumerate(_items(body, profile) or []):
            if isinstance(it, dict):
                ca = it.get("created_at")
                want.add((run, form, page, i + 1, _int(it.get("id")), _int(it.get("form_id")),
                          ca if isinstance(ca, str) else None))
    got = {tuple(r) for r in G.unwrap_envelopes(spark, folder, profile).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_pages(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    by_key = {}
    for run, form, page, status, body, _ in _pages(spark, folder):
        d = by_key.setdefault((run, form), {})
        ok, n = d.get(page, (False, None))
        if status == 200:
            ok, n = True, len(_items(body, "intake") or [])
        d[page] = (ok, n)
    want = {}
    for key, pages in by_key.items():
        read, items, ended, p = 0, 0, "no_more_pages", 1
        last = max(pages)
        while p <= last:
            ok, n = pages.get(p, (False, None))
            if not ok:
                ended = "http_error"
                break
            read, items = read + 1, items + n
            if n == 0 or n < PAGE:
                ended = "empty_page" if n == 0 else "short_page"
                break
            p += 1
        want[key] = (read, items, ended)
    got = {(r.run_id, r.requested_form_id): (r.pages_read, r.items, r.ended_by)
           for r in G.scan_submission_pages(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_page_yield(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    want = {}
    for run, form, page, status, body, _ in _pages(spark, folder):
        if status != 200:
            continue
        items = _items(body, "intake") or []
        try:
            v = json.loads(body)
        except (TypeError, ValueError):
            v = None
        env = v if isinstance(v, dict) else {}
        want[(run, form, page)] = (
            len(items),
            sum(1 for it in items if isinstance(it, dict) and _int(it.get("form_id")) == form),
            sorted({_int(it.get("form_id")) for it in items if isinstance(it, dict)} - {None}),
            _int(env.get("total")), _int(env.get("page")), _int(env.get("per_page")))
    got = {(r.run_id, r.requested_form_id, r.page): (r.items_returned, r.items_kept, list(r.form_ids), r.total,
                                                     r.env_page, r.per_page)
           for r in G.page_yield_audit(spark, folder).collect()}
    assert got == want
