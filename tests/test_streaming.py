"""Tests for exactly-once stream processing across crashes, restarts and full replays."""

import os
import shutil
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgermatch.catalog import jobs, load_sql_definition
from ledgermatch.schemas import INVOICE_FEED
from ledgermatch.sources.csv_delivery import read_text_lines
from ledgermatch.streaming.balances import InvoiceFileWatcher
from ledgermatch.streaming.job import CheckpointMismatchError, read_feed_stream
from ledgermatch.streaming.postings import InvoiceIngest
from tests.support.example import INVOICES_CSV
from tests.support.odd_tables import SCHEMAS
from tests.support.rows import run_sql, collect_tuples
from tests.support.stops import stopped_at_commit


@pytest.mark.parametrize(
    ("name", "published"),
    [
        ("stream_invoice_ingest", True),
        ("stream_invoice_ingest", False),
        ("stream_daily_postings", True),
        ("stream_claim_balances", False),
        ("stream_overpayment_alerts", True),
        ("stream_claim_status_counts", True),
        ("stream_new_claim_invoicing", False),
    ],
)
def test_stream_resumes_after_crash_and_ignores_replayed_feed(
    spark, data_dirs, tmp_path, name, published
):
    job, data_dir = jobs()[name], data_dirs["odd"]
    with stopped_at_commit(tmp_path, 2, published):
        job(spark, data_dir, str(tmp_path))
    assert collect_tuples(job(spark, data_dir, str(tmp_path))) == collect_tuples(
        run_sql(data_dir, load_sql_definition(name))
    )


def backdate(path, days):
    os.utime(path, (time.time() - days * 86_400,) * 2)


def test_late_arriving_file_is_ingested_and_missing_state_raises(spark, tmp_path):
    def run_ingest(state_dir):
        job = InvoiceIngest(spark, tmp_path / state_dir).initialize()
        job.start(
            read_feed_stream(spark, tmp_path / "inbox", INVOICE_FEED)
        ).awaitTermination()
        return collect_tuples(job.read(), "posting_id")

    (tmp_path / "inbox").mkdir()
    for posting_id, age_days in enumerate((0, 45)):
        path = tmp_path / "inbox" / f"{posting_id}.parquet"
        pq.write_table(
            pa.Table.from_pylist([{"posting_id": posting_id}], SCHEMAS["invoice_feed"]),
            path,
        )
        backdate(path, age_days)
        assert len(run_ingest("state")) == posting_id + 1

    for retained_dir in ("tables", "checkpoint"):
        shutil.copytree(
            tmp_path / "state" / retained_dir,
            tmp_path / f"only {retained_dir}" / retained_dir,
        )
        with pytest.raises(CheckpointMismatchError):
            run_ingest(f"only {retained_dir}")


def test_watcher_deduplicates_files_by_name_regardless_of_age(
    spark, example_files, tmp_path
):
    input_dir = tmp_path / "inbox"

    def ingest_files(*file_names, age_days=0):
        for name in file_names:
            (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
            # The last line is deliberately truncated.
            (input_dir / name).write_text(INVOICES_CSV + "I13,C000001\n")
            backdate(input_dir / name, age_days)
        job = InvoiceFileWatcher(spark, tmp_path / "state").initialize(example_files[0])
        job.start(read_text_lines(spark.readStream, input_dir)).awaitTermination()
        return job

    def get_first_claim_total(job):
        return job.read().filter("claim_id = 'C000001'").first().total_transaction_value

    assert get_first_claim_total(ingest_files("monday.csv")) == 150
    with stopped_at_commit(tmp_path, 2):
        ingest_files(
            "resent/monday.csv", "tuesday.csv", "resent/tuesday.csv", age_days=45
        )
    job = ingest_files()
    assert get_first_claim_total(job) == 300
    assert collect_tuples(job.log.read("rejected_invoices"), "file_name reason") == [
        (name, "expected 7 fields, found 2") for name in ("monday.csv", "tuesday.csv")
    ]
