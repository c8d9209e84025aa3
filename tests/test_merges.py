"""Keyed merges and dedupe: properties on the given tables and on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fieldbook.operators import merge as M
from fieldbook.plans import ingest as G
from fieldbook.plans import staging as S


def test_upsert_overwrites_with_null_and_keeps_unlisted(spark):
    target = spark.createDataFrame([(1, "old", "raw", None), (2, "keep", "raw2", None)],
                                   "id long, status string, raw_json string, loaded timestamp_ntz")
    source = spark.createDataFrame([(1, None), (3, "new")], "id long, status string")
    t = dt.datetime(2026, 4, 6)
    out = {r.id: r for r in M.upsert(target, source, ["id"], ["status"], {"loaded": F.lit(t)}).collect()}
    assert (out[1].status, out[1].raw_json, out[1].action, out[1].loaded) == (None, "raw", "UPDATE", t)
    assert (out[2].status, out[2].action, out[2].loaded) == ("keep", None, None)
    assert (out[3].status, out[3].raw_json, out[3].action) == ("new", None, "INSERT")


def test_replace_children_clears_missing(spark):
    kids = spark.createDataFrame([(1, 10), (1, 11), (2, 20)], "parent long, child long")
    touched = spark.createDataFrame([(1,), (3,)], "parent long")
    new = spark.createDataFrame([(3, 30)], "parent long, child long")
    out = sorted((r.parent, r.child, r.origin) for r in M.replace_children(kids, touched, new, "parent").collect())
    assert out == [(2, 20, "kept"), (3, 30, "inserted")]


def test_upsert_submissions_counts(spark, sf001):
    merged = G.merged_submissions(spark, sf001)
    counts = {r.action: r.rows for r in G.merge_action_counts(spark, sf001).collect()}
    staged = spark.read.parquet(f"{sf001}/stg_submission.parquet")
    source = G.latest_headers(G._docs(spark, sf001))
    assert merged.count() == staged.join(source.select(F.col("doc_id").alias("submission_id")),
                                         "submission_id", "full_outer").count()
    assert counts["INSERT"] + counts["UPDATE"] == source.count()
    # a repeated merge of the same source changes nothing but the stamps
    again = G.upsert_submissions(spark, sf001)
    cols = [c for c in again.columns if c not in ("loaded_at_utc", "action")]
    assert again.select(cols).exceptAll(merged.select(cols)).count() == 0


def test_upsert_responses_keeps_removed_answers(spark, sf001):
    merged = G.upsert_responses(spark, sf001)
    staged = spark.read.parquet(f"{sf001}/stg_response.parquet")
    assert merged.join(staged.select("response_id"), "response_id", "left_semi").count() == staged.count()
    assert merged.select("response_id").distinct().count() == merged.count()


def test_dedupe_brute_force(spark, sf0001):
    """dedupe_last_seen against a per-row Python fold over the same listed items."""
    items = G._exact_items(spark, sf0001).collect()
    want = {}
    for r in sorted(items, key=lambda r: (r.run_id, r.requested_form_id, r.page, r.position)):
        if r.submission_id is None:
            continue
        k = (r.run_id, r.submission_id)
        first = want.get(k, (r.requested_form_id, r.page, r.position, None))
        want[k] = (first[0], first[1], first[2], r.created_at)
    got = {(r.run_id, r.submission_id): (r.first_form_id, r.first_page, r.first_position, r.created_at)
           for r in G.dedupe_last_seen(spark, sf0001).collect()}
    assert got == want


def test_drum_upsert_keeps_target_only_groups(spark, sf001):
    out = S.upsert_drum_rows(spark, sf001)
    assert out.select("submission_id", "multi_key").distinct().count() == out.count()
    assert out.where(F.col("action") == "INSERT").count() + out.where(F.col("action") == "UPDATE").count() == \
        S.build_drum_rows(spark, sf001).count()
