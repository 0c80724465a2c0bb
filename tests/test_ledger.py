"""Tests for ledger and data quality jobs against hand-computed results."""

from datetime import date

from ledgermatch import CLAIMS, INVOICES, reconcile
from ledgermatch.plans.ledger.balances import compute_settlement_times
from ledgermatch.plans.ledger.lags import chain_ladder
from ledgermatch.plans.ledger.overpayments import (
    explain_overpayments,
    offset_overpayments,
)
from ledgermatch.plans.quality.repeats import find_double_billing
from ledgermatch.plans.quality.unmatched import control_totals
from ledgermatch.plans.quality.validation import validate_dataset
from ledgermatch.sources.tables import read_table
from tests.support.rows import table, collect_tuples


def test_offsets_apply_to_oldest_claims_first(spark):
    benefits = {
        "over-1": -50,
        "over-2": -30,
        "under-1": 20,
        "under-2": 30,
        "under-3": 100,
    }
    rows = [
        (claim_id, benefit, "Acme", "North") for claim_id, benefit in benefits.items()
    ]
    claims = table(
        spark, CLAIMS, "claim_id benefit_amount provider_name insurance_company", *rows
    )
    offsets = offset_overpayments(reconcile(claims, table(spark, INVOICES, "")))
    assert collect_tuples(
        offsets, "offset_no overpaid_claim_id underpaid_claim_id offset_amount"
    ) == [
        (1, "over-1", "under-1", 20),
        (2, "over-1", "under-2", 30),
        (3, "over-2", "under-3", 30),
    ]


def test_overpayment_explanation_does_not_reuse_an_invoice(spark):
    payments_by_claim = {
        "single": [10, 4, 6, 100],
        "twins": [5, 5, 100],
        "half": [5, 100],
        "two pairs": [4, 6, 1, 9, 100],
    }
    claim_rows = [
        (claim_id, sum(payments) - 10)
        for claim_id, payments in payments_by_claim.items()
    ]
    invoice_rows = [
        (claim_id, value)
        for claim_id, payments in payments_by_claim.items()
        for value in payments
    ]
    claims = table(spark, CLAIMS, "claim_id benefit_amount", *claim_rows)
    invoices = table(spark, INVOICES, "claim_id transaction_value", *invoice_rows)
    assert collect_tuples(
        explain_overpayments(claims, invoices),
        "claim_id cause first_value second_value",
    ) == [
        ("half", "unexplained", None, None),
        ("single", "one_invoice", 10, None),
        ("twins", "two_invoices", 5, 5),
        ("two pairs", "two_invoices", 1, 9),
    ]


def test_refund_reopens_settled_claim(spark):
    claims = table(
        spark,
        CLAIMS,
        "claim_id benefit_amount date_of_service",
        ("C1", 100, "2024-01-01"),
    )
    invoice_rows = [
        ("C1", value, date(2024, 1, day))
        for day, value in [(2, 100), (3, -1), (5, 1), (6, -9), (6, 9)]
    ]
    invoices = table(
        spark, INVOICES, "claim_id transaction_value invoice_date", *invoice_rows
    )
    assert collect_tuples(compute_settlement_times(claims, invoices)) == [
        ("C1", date(2024, 1, 2), 1, date(2024, 1, 5), 4)
    ]


def test_chain_ladder_projects_recent_months_from_historical_development(spark):
    claims = table(
        spark,
        CLAIMS,
        "claim_id date_of_service",
        ("old", "2024-11-20"),
        ("young", "2024-12-01"),
    )
    invoice_rows = [("old", 40, "2024-11-30"), ("old", 60, "2024-12-01")]
    invoice_rows += [("young", 10, "2024-12-31"), ("young", 7, "2025-01-01")]
    invoices = table(
        spark, INVOICES, "claim_id transaction_value invoice_date", *invoice_rows
    )
    assert collect_tuples(chain_ladder(claims, invoices)) == [
        (date(2024, 11, 1), 100, 100.0),
        (date(2024, 12, 1), 10, 25.0),
    ]


def test_double_billing_session_can_span_more_than_max_gap(spark):
    visits = [("C3", 1), ("C2", 4), ("C3", 7), ("C4", 11), ("C4", 12)]
    rows = [
        (claim_id, date(2024, 1, day), "P1", "Acme", 50) for claim_id, day in visits
    ]
    claims = table(
        spark,
        CLAIMS,
        "claim_id date_of_service patient_id provider_name charges_amount",
        *rows
    )
    assert collect_tuples(find_double_billing(claims)) == [
        ("P1", "Acme", 50, date(2024, 1, 1), date(2024, 1, 7), 2, "C3", 50)
    ]


def test_control_totals_balance_exactly(spark, data_dirs):
    totals = control_totals(spark, data_dirs["odd"]).first()
    assert all(totals)
    assert (
        totals.ledger_total
        == totals.unkeyed_total + totals.orphan_total + totals.matched_total
    )
    assert totals.reconciled_total == totals.matched_total + totals.recounted_total
    assert (
        totals.reconciled_total
        == totals.benefit_total + totals.net_variance + totals.unpriced_total
    )


def test_validation_splits_input_into_passed_and_quarantined_rows(
    spark, data_dirs, tmp_path
):
    validate_dataset(spark, data_dirs["sf0.001"], str(tmp_path))
    for name in ("patients", "claims", "invoices"):
        original = read_table(spark, data_dirs["sf0.001"], name)
        validated = spark.read.parquet(str(tmp_path / name))
        assert collect_tuples(validated.select(*original.columns)) == collect_tuples(
            original
        )
        outcomes = validated.selectExpr("outcome", "size(broken_rules) > 0").distinct()
        assert collect_tuples(outcomes) == [("passed", False), ("quarantined", True)]
