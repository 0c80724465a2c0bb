"""Tests for persisted state: atomic commits, crash recovery, batch replay and monthly reprocessing."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from ledgermatch import CLAIMS, INVOICES
from ledgermatch.operators.feeds import CLAIM_CHANGES_FEED
from ledgermatch.plans.changes.backfill import backfill, monthly_backfill
from ledgermatch.plans.changes.incremental import StoredReconciliation
from ledgermatch.plans.changes.merge import merge_feed
from ledgermatch.schemas import CLAIM_CHANGES, INVOICE_FEED
from ledgermatch.session import run_concurrently
from ledgermatch.sources import commit_log, keyed_table
from ledgermatch.sources.commit_log import CommitLog
from ledgermatch.sources.folders import Folder
from ledgermatch.sources.keyed_table import KeyedTable
from ledgermatch.sources.merged_table import MergedTable
from ledgermatch.sources.scratch import materialize, scratch_scope, get_shared_folder
from ledgermatch.sources.tables import create_literal_df
from tests.support.rows import get_executed_plan, table, collect_tuples
from tests.support.stops import stopped_at_commit

CHANGE_COLUMNS = "change_id change_type changed_at received_at claim_id benefit_amount"
POSTING_COLUMNS = (
    "posting_id posted_at received_at invoice_id claim_id transaction_value"
)


def test_scratch_tables_are_written_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(folder in path for path in materialize(spark.range(3)).inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(unscoped_df))
        files = [Path(urlparse(path).path) for path in scoped_df.inputFiles()]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)
    assert unscoped_df.count() == 3


def test_failed_batch_is_rolled_back(spark, tmp_path):
    log = CommitLog(spark, tmp_path)
    with log.commit("first"):
        log.append("numbers", spark.range(2))
    with pytest.raises(ZeroDivisionError), log.commit("second"):
        log.replace("numbers", spark.range(5, 6))
        raise ZeroDivisionError
    for reader in (log, CommitLog(spark, tmp_path)):
        assert (reader.batches, collect_tuples(reader.read("numbers"))) == (
            ["first"],
            [(0,), (1,)],
        )


def test_batch_name_cannot_cause_path_traversal(spark, tmp_path):
    with CommitLog(spark, tmp_path / "log").commit("../../2025/01"):
        pass
    assert list(tmp_path.rglob("*.json")) == [
        tmp_path / "log" / "commits" / "000000000.json"
    ]


def test_opening_and_committing_do_not_list_manifests(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(Folder, "names")
    for batch_id in range(10):
        log = CommitLog(spark, tmp_path)
        assert (log.count, log.notes.get("last", -1)) == (batch_id, batch_id - 1)
        with log.commit(str(batch_id)):
            log.notes["last"] = batch_id


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    writer = CommitLog(spark, tmp_path)
    stale_writer = CommitLog(spark, tmp_path)
    with writer.commit("first"):
        pass
    with pytest.raises(RuntimeError, match="another writer"), stale_writer.commit(
        "second"
    ):
        pass


def test_appends_are_compacted_without_data_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commit_log, "MOST_APPENDED_PARTS", 3)
    log = CommitLog(spark, tmp_path)
    for batch_id in range(8):
        with log.commit(str(batch_id)):
            assert collect_tuples(
                log.append("numbers", spark.range(batch_id, batch_id + 1))
            ) == [(batch_id,)]
    assert collect_tuples(CommitLog(spark, tmp_path).read("numbers")) == [
        (batch_id,) for batch_id in range(8)
    ]
    assert len(log.parts("numbers")) == 4


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MOST_UPDATE_PARTS", 2)
    log = CommitLog(spark, tmp_path)
    target_table = KeyedTable(log, "values", ["key"])
    schema = "key string, value int"
    with log.commit("start"):
        target_table.start(
            create_literal_df(
                spark, [("a", 0), ("a", 0), ("b", 0), ("c", 0), (None, 0)], schema
            )
        )
    for batch_id, rows in enumerate(
        [[("a", 1), ("b", None)], [("a", 2), ("a", 3)], [(None, 4)], [("d", 5)]]
    ):
        with log.commit(str(batch_id)):
            target_table.upsert(
                create_literal_df(spark, rows, schema), deleted=F.isnull("value")
            )
    assert collect_tuples(target_table.read()) == [
        ("a", 2),
        ("a", 3),
        ("c", 0),
        ("d", 5),
        (None, 4),
    ]
    assert max(log.partitions("values_updates").values()) <= 2
    assert ("a", 3) in collect_tuples(log.read("values"), "key value")


def test_stale_message_is_ignored_after_compaction(session_with, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MOST_UPDATE_PARTS", 1)
    spark = session_with({"spark.sql.shuffle.partitions": "1"})
    messages = [
        (1, "delete", "2025-01-20", "2025-01-20", "A", None),
        (2, "update", "2025-02-02", "2025-02-02", "B", 4),
    ]
    messages += [
        (3, "update", "2025-01-01", "2025-03-01", "A", 9),
        (4, "update", "2025-01-01", "2025-03-01", "B", 9),
    ]
    claims = table(
        spark, CLAIMS, "claim_id benefit_amount", ("A", 1), ("B", 2), ("C", 3)
    )
    merged = merge_feed(
        claims,
        table(spark, CLAIM_CHANGES, CHANGE_COLUMNS, *messages),
        CLAIM_CHANGES_FEED,
        tmp_path,
    )
    assert collect_tuples(merged, "claim_id benefit_amount") == [("B", 4), ("C", 3)]


def test_single_key_lookup_prunes_files(session_with, tmp_path):
    spark = session_with({"spark.ledgermatch.storedBuckets": "20"})
    log = CommitLog(spark, tmp_path)
    target_table = KeyedTable(log, "values", ["id"])
    with log.commit("start"):
        target_table.start(spark.range(1000).withColumn("value", F.lit(0)))
    with log.commit("update"):
        target_table.upsert(spark.range(500).withColumn("value", F.lit(1)))
    single_key_df = target_table.read(only=spark.range(7, 8))
    assert collect_tuples(single_key_df) == [(7, 1)]
    assert (len(single_key_df.inputFiles()), len(target_table.read().inputFiles())) == (
        2,
        40,
    )
    assert "GreaterThanOrEqual(id,7)" in get_executed_plan(single_key_df)


def test_merge_handles_crash_rerun_and_new_messages_in_committed_month(spark, tmp_path):
    claims = table(
        spark, CLAIMS, "claim_id benefit_amount", ("A", 1), ("A", 2), ("B", 3)
    )
    messages = [
        (1, "delete", "2025-01-20", "2025-01-31 23:59:59.999999", "A", None),
        (2, "update", "2025-01-10", "2025-02-01", "A", 9),
        (3, "update", "2025-02-02", "2025-02-02", "B", 4),
    ]

    def run_merge(*changes):
        merged = merge_feed(
            claims,
            table(spark, CLAIM_CHANGES, CHANGE_COLUMNS, *changes),
            CLAIM_CHANGES_FEED,
            tmp_path,
        )
        return collect_tuples(merged, "claim_id benefit_amount")

    with stopped_at_commit(tmp_path, 2):
        run_merge(*messages)
    last_committed = MergedTable(
        CommitLog(spark, tmp_path), "records", CLAIM_CHANGES_FEED
    ).read()
    assert collect_tuples(last_committed, "claim_id benefit_amount") == [("B", 3)]
    assert run_merge(*messages) == run_merge(*messages) == [("B", 4)]
    assert [name[:7] for name in CommitLog(spark, tmp_path).batches] == [
        "start",
        "2025-01",
        "2025-02",
    ]
    assert run_merge(*messages, (4, "insert", "2025-02-09", "2025-02-09", "A", 5)) == [
        ("A", 5),
        ("B", 4),
    ]


def test_incremental_reconciliation_rewrites_only_affected_claims(spark, tmp_path):
    claims = table(
        spark, CLAIMS, "claim_id benefit_amount", ("A", 10), ("B", 10), ("quiet", 7)
    )
    invoices = table(
        spark,
        INVOICES,
        "invoice_id claim_id transaction_value",
        ("I1", "A", 10),
        ("I2", "quiet", 7),
    )
    changes = table(
        spark,
        CLAIM_CHANGES,
        CHANGE_COLUMNS,
        (1, "insert", "2025-02-01", "2025-02-01", "new", 5),
    )
    reassigned = (1, "2025-01-05", "2025-01-05", "I1", "B", 10)
    early_arrival = (2, "2025-01-06", "2025-01-06", "I3", "new", 6)
    postings = table(spark, INVOICE_FEED, POSTING_COLUMNS, reassigned, early_arrival)

    def run_incremental():
        reconciliation = StoredReconciliation(spark, tmp_path)
        reconciliation.start(claims, invoices)
        reconciliation.catch_up(changes, postings)
        return reconciliation

    after_january = [("A", -10), ("B", 0), ("quiet", 0)]
    with stopped_at_commit(tmp_path, 2):
        run_incremental()
    assert (
        collect_tuples(
            StoredReconciliation(spark, tmp_path).read(), "claim_id variance"
        )
        == after_january
    )
    reconciliation = run_incremental()
    reconciliation.apply("everything-again", changes, postings)
    assert collect_tuples(reconciliation.read(), "claim_id variance") == sorted(
        [*after_january, ("new", 1)]
    )
    assert collect_tuples(
        reconciliation.log.read("reconciled_updates"), "claim_id"
    ) == [("A",), ("B",), ("new",)]


def test_backfill_resumes_and_reprocesses_selected_months(spark, tmp_path):
    claim_rows = [
        ("A", "2024-01-05"),
        ("B", "2024-02-05"),
        ("C", "2024-03-05"),
        ("D", None),
    ]
    claims = table(spark, CLAIMS, "claim_id date_of_service", *claim_rows)

    def make_invoices(value):
        return table(
            spark,
            INVOICES,
            "claim_id transaction_value",
            *((claim_id, value) for claim_id, _ in claim_rows)
        )

    def collect_monthly_totals(df):
        return dict(collect_tuples(df, "service_month total_transaction_value"))

    with stopped_at_commit(tmp_path, 2):
        backfill(claims, make_invoices(1), tmp_path)
    resumed = backfill(claims, make_invoices(2), tmp_path)
    assert collect_monthly_totals(resumed) == {
        "2024-01": 1,
        "2024-02": 1,
        "2024-03": 2,
        "unknown": 2,
    }
    assert set(backfill(claims, make_invoices(9), tmp_path).inputFiles()) == set(
        resumed.inputFiles()
    )

    reprocessed = backfill(
        claims.filter("claim_id <> 'C'"),
        make_invoices(3),
        tmp_path,
        redo=["2024-02", "2024-03"],
    )
    assert collect_monthly_totals(reprocessed) == {
        "2024-01": 1,
        "2024-02": 3,
        "unknown": 2,
    }
    new_files = set(reprocessed.inputFiles()) - set(resumed.inputFiles())
    assert [Path(path).parent.name for path in new_files] == ["stored_in=2024-02"]


def test_backfill_job_commits_each_month_and_pushes_down_date_filter_on_redo(
    spark, data_dirs, tmp_path, monkeypatch
):
    with stopped_at_commit(tmp_path, 1):
        monthly_backfill(spark, data_dirs["small"], str(tmp_path))
    resumed = collect_tuples(monthly_backfill(spark, data_dirs["small"], str(tmp_path)))
    assert CommitLog(spark, tmp_path).batches == [
        "2024-10",
        "2024-11",
        "2024-12",
        "unknown",
    ]

    plans, original_stage = [], CommitLog.stage
    monkeypatch.setattr(
        CommitLog,
        "stage",
        lambda *args: plans.append(get_executed_plan(args[2])) or original_stage(*args),
    )
    assert (
        collect_tuples(
            monthly_backfill(spark, data_dirs["small"], str(tmp_path), redo=["2024-11"])
        )
        == resumed
    )
    assert "GreaterThanOrEqual(date_of_service,2024-11-15)" in plans[0]
