"""Tests for splitting the ledger into settled and open claims."""

from datetime import date

import pytest

from ledgermatch import CLAIMS, INVOICES, reconcile
from ledgermatch.plans.ledger import archive
from ledgermatch.plans.ledger.archive import (
    ARCHIVE,
    OPEN,
    SplitLedger,
    UnbalancedSplitError,
    settled_claim_ids,
)
from ledgermatch.sources.tables import read_tables
from tests.support.rows import sort_rows, table, collect_tuples
from tests.support.stops import stopped_at_commit


def test_claim_is_settled_only_if_all_its_rows_are_settled(spark):
    before_cutoff = "2024-06-30"
    on_cutoff = "2024-07-01"
    approved_rows = [
        (claim_id, before_cutoff, 5, "Approved")
        for claim_id in ("paid", "paid", "unpaid", "late", "mixed", "vague")
    ]
    other_rows = [
        ("mixed", before_cutoff, 4, "Approved"),
        ("vague", before_cutoff, None, "Approved"),
        ("denied", before_cutoff, 0, "Denied"),
    ]
    other_rows += [
        ("new", on_cutoff, 0, "Denied"),
        ("pending", before_cutoff, 0, None),
        (None, before_cutoff, 0, "Denied"),
    ]
    invoice_rows = [
        (claim_id, 5, before_cutoff, "Paid")
        for claim_id in ("paid", "mixed", "vague", "unknown")
    ]
    invoice_rows += [
        ("unpaid", 5, before_cutoff, "paid"),
        ("late", 5, on_cutoff, "Paid"),
    ]
    claims = table(
        spark,
        CLAIMS,
        "claim_id date_of_service benefit_amount claim_status",
        *approved_rows,
        *other_rows
    )
    invoices = table(
        spark,
        INVOICES,
        "claim_id transaction_value invoice_date payment_status",
        *invoice_rows
    )
    assert collect_tuples(settled_claim_ids(claims, invoices, date(2024, 7, 1))) == [
        ("denied",),
        ("paid",),
    ]


def test_split_is_atomic_and_each_store_reconciles_independently(
    spark, data_dirs, tmp_path, monkeypatch
):
    tables = read_tables(spark, data_dirs["small"], "claims", "invoices")
    cutoff = date(2025, 1, 1)

    def reconcile_store(store):
        ledger = SplitLedger(spark, tmp_path)
        return collect_tuples(
            reconcile(ledger.read("claims", store), ledger.read("invoices", store))
        )

    SplitLedger(spark, tmp_path).split(*tables, cutoff)
    with stopped_at_commit(tmp_path, 1):
        SplitLedger(spark, tmp_path).split(*tables, date(2020, 1, 1))
    monkeypatch.setattr(
        archive, "salted_join", lambda df, settled_df, keys: df.join(settled_df, keys)
    )
    with pytest.raises(UnbalancedSplitError):
        SplitLedger(spark, tmp_path).split(*tables, cutoff)
    archived_rows = reconcile_store(ARCHIVE)
    assert [row[0] for row in archived_rows] == ["C4"]
    assert sort_rows(archived_rows + reconcile_store(OPEN)) == collect_tuples(
        reconcile(*tables)
    )
