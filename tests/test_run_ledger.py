"""A load that breaks midway leaves its watermark, is on record, and is repaired by the next run."""

from __future__ import annotations

import datetime as dt

import pytest

from fieldbook.plans import ingest, loads
from fieldbook.sources.tables import read_table

PROCESS = "intake_etl.py"


@pytest.fixture(scope="module")
def run_id(spark, sf0001) -> int:
    """The polling run that lists the most submissions."""
    return loads.replay_load_runs(spark, sf0001).orderBy("items_kept", ascending=False).first().run_id


def test_failed_run_then_repair(spark, sf0001, run_id, tmp_path, monkeypatch):
    ledger = str(tmp_path / "ledger")

    def stop(*args):
        raise RuntimeError("stopped between headers and answers")

    with monkeypatch.context() as broken:
        broken.setattr(loads.FL, "flatten_responses_sniffed", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            loads.intake_incremental_load(spark, sf0001, run_id, out_dir=str(tmp_path / "first"), ledger_dir=ledger)

    def control(table):
        return table.where(f"process_name = '{PROCESS}'").first()

    before, after = control(read_table(spark, sf0001, "etl_control")), control(spark.read.parquet(str(tmp_path / "first/etl_control.parquet")))
    assert (after.last_status, after.last_message) == ("FAILED", "stopped between headers and answers")
    assert after.last_created_after_utc == before.last_created_after_utc
    assert after.last_successful_run_utc == before.last_successful_run_utc

    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    done = loads.intake_incremental_load(spark, sf0001, run_id, out_dir=str(tmp_path / "second"), ledger_dir=ledger).first()
    assert done.status == "SUCCESS" and done.responses_inserted + done.responses_updated > 0
    written = spark.read.parquet(str(tmp_path / "second/stg_response.parquet")).where(f"loaded_at_utc >= timestamp_ntz'{started}'")
    assert written.count() == done.responses_inserted + done.responses_updated
    runs = spark.read.parquet(ledger).orderBy("started_at_utc").collect()
    assert [(r.status, r.error_message, r.responses_fetched) for r in runs] == [
        ("FAILED", "stopped between headers and answers", None), ("SUCCESS", None, done.responses_fetched)]


def test_overlap_widens_the_window(spark, sf0001, run_id, tmp_path):
    narrow, wide = (
        loads.intake_incremental_load(spark, sf0001, run_id, out_dir=str(tmp_path / str(days)), overlap=dt.timedelta(days)).first()
        for days in (-400, 400))
    assert narrow.submissions_fetched == 0 < wide.submissions_fetched


def test_metrics_return_only_their_own_rows(spark, sf001, tmp_path):
    ledger = str(tmp_path / "ledger")
    first, again = (ingest.run_metrics(spark, sf001, ledger) for _ in range(2))
    assert first.count() == again.count() == again.select("run_id").distinct().count()
    assert spark.read.parquet(ledger).count() == 2 * first.count()
    answers = ingest.flatten_responses_sniffed(spark, sf001)
    listed = ingest.exact_form_filter(spark, sf001).select("run_id", "submission_id")
    want = {r.run_id: r["count"] for r in answers.join(listed, ["run_id", "submission_id"], "left_semi").groupBy("run_id").count().collect()}
    assert {r.run_id: r.responses_fetched for r in again.collect() if r.responses_fetched} == want


def test_set_aside_documents_are_counted(spark, sf001, tmp_path):
    checked = ingest.quarantine_submissions(spark, sf001, str(tmp_path / "rejects"), str(tmp_path / "counts"))
    counts = {r.reason: r.documents for r in spark.read.parquet(str(tmp_path / "counts")).collect()}
    assert counts == {r.reason: r["count"] for r in checked.where("quarantined").groupBy("reason").count().collect()} and counts
