"""Compare job output on the small ledger with expected results calculated by hand, without SQL."""

from datetime import date

import pytest

from ledgermatch.catalog import jobs
from tests.support.odd_tables import write_tables
from tests.support.rows import assert_same_rows, sort_rows, collect_tuples
from tests.support.small_ledger import day, moment

OVER = "OVERPAID"
UNDER = "UNDERPAID"
EVEN = "BALANCED"

# Columns to compare for each job. Jobs not listed here are compared on all columns.
COLUMNS = {
    "benefit_at_posting": "posting_id claim_id basis change_id benefit_amount",
    "dense_invoice_numbers": "new_invoice_id place_in_claim claim_id invoice_id",
    "invoice_adjustment_journal": "posting_id claim_id invoice_id adjustment",
    "running_claim_balance": "claim_id entry_no invoice_id running_total running_variance running_status",
}

EXPECTED = {
    "approx_heavy_keys": [
        *(
            ("invoices.claim_id", key, 9, n)
            for key, n in {"C1": 4, "C2": 2, "C4": 1, "C10": 1, "c-003": 1}.items()
        ),
        *(
            ("claims.patient_id", key, 6, n)
            for key, n in {"P1": 3, "P2": 2, "P9": 1}.items()
        ),
        *(
            ("claims.provider_name", key, 6, n)
            for key, n in {"Acme": 4, "ACME ": 1, "Birch": 1}.items()
        ),
    ],
    "audit_sample_by_amount": [(6000, "C1", 6000, 1)],
    "benefit_at_posting": [
        (1, "C2", "change", 2, 45),
        (2, "C5", "unknown", None, None),
        (3, "C3", "deleted", 3, None),
        (4, "C1", "snapshot", None, 100),
    ],
    "claim_status_crosstab": [
        ("Approved", 4, 1, 2, 1, 12000, 30),
        ("Denied", 1, 0, 0, 1, 0, 10),
        ("Pending", 1, 0, 0, 1, 0, 10),
        (None, 1, 0, 0, 1, 0, 0),
    ],
    "claim_version_history": [
        ("C2", 1, "Approved", 45, moment(1, 10), None),
        ("C3", 1, "Pending", 31, moment(1, 15), moment(1, 20)),
        ("C5", 1, "Pending", 7, moment(2, 5), None),
    ],
    "csv_file_audit": [
        ("claims", "a.csv", "standard", 2, 1, None),
        ("claims", "b.csv", "standard", 2, 1, "a.csv"),
        ("invoices", "c.csv", "rearranged", 0, 0, None),
        ("invoices", "d.csv", "unusable", 1, 1, None),
    ],
    "dense_invoice_numbers": [
        *((f"I000000{n}", n, "C1", f"I{n}") for n in (1, 2, 3, 4)),
        ("I0000005", 1, "C2", "I5"),
        ("I0000006", 2, "C2", "I5"),
        ("I0000007", 1, "C4", "I6"),
        ("I0000008", 1, "C10", "I6"),
        ("I0000009", 1, "c-003", "I7"),
        ("I0000010", 1, None, None),
    ],
    "duplicate_payments": [("C1", 60, day(10, 17), "I2", "I1", 7)],
    "insurer_ranking": [
        (1, "North", 5, 11950, 2390.0),
        (2, "South", 1, 0, 0.0),
        (3, None, 1, 0, None),
    ],
    "invoice_adjustment_journal": [
        (1, "C2", "I5", 5),
        (2, "C5", "I8", 9),
        (3, "C1", "I4", -6040),
        (3, "C3", "I4", 6040),
    ],
    "invoice_totals": [
        ("C1", 4, 6100),
        ("C2", 2, 40),
        ("C4", 1, 20),
        ("C10", 1, 5),
        ("c-003", 1, 30),
        (None, 1, 0),
    ],
    "largest_variances_per_provider": [
        ("Acme", OVER, 1, "C1", 6000),
        ("Acme", OVER, 2, "C1", 6000),
        ("Acme", UNDER, 1, "C3", -30),
        ("ACME ", UNDER, 1, "C2", -10),
        (None, UNDER, 1, None, -10),
    ],
    "month_end_positions": [
        (day(10, 31), "North", 0, 2, 1, 40, 10),
        (day(11, 30), "North", 0, 0, 3, 0, 90),
        (day(11, 30), "South", 0, 0, 1, 0, 20),
        (day(11, 30), None, 0, 0, 1, 0, 0),
        (day(12, 31), "North", 0, 2, 2, 12000, 40),
        (day(12, 31), "South", 1, 0, 0, 0, 0),
        (day(12, 31), None, 0, 0, 1, 0, 0),
    ],
    "monthly_variance_trend": [
        ("Acme", day(10, 1), 2, 12000, None, 6000.0),
        ("Acme", day(11, 1), 1, 0, -12000, 4000.0),
        ("Acme", day(12, 1), 1, -30, -30, 2992.5),
        ("ACME ", day(10, 1), 1, -10, None, -10.0),
    ],
    "orphan_invoice_matches": [("c-003", 1, 30, 1, "C3")],
    "overpayment_networks": [("Acme", "Acme", 1, 1, 12000)],
    "patient_balances": [
        ("P1", True, "Basic", 3, 380, 250, 12240, 12000, 10),
        ("P2", True, "Basic", 2, 40, 30, 5, 0, 30),
        ("P3", True, "Plus", 0, 0, 0, 0, 0, 0),
        ("P9", False, None, 1, 20, 20, 20, 0, 0),
        (None, False, None, 1, 0, 10, 0, 0, 10),
    ],
    "payment_lag_triangle": [
        ("North", day(10, 1), 0, 6, 280, 280),
        ("North", day(10, 1), 1, 2, -120, 160),
        ("North", day(10, 1), 2, 2, 12080, 12240),
        ("South", day(11, 1), 1, 1, 20, 20),
    ],
    "provider_spelling_variance": [
        ("acme", "Acme", 2, 5, 11960),
        ("birch", "Birch", 1, 1, 0),
        (None, None, 0, 1, -10),
    ],
    "reconcile_deduplicated": [
        ("C1", 100, 6100, 6000, OVER, 0),
        ("C2", 50, 20, -30, UNDER, 20),
        ("C3", 30, 0, -30, UNDER, 0),
        ("C4", 20, 20, 0, EVEN, 0),
        ("C10", None, 0, None, UNDER, 5),
    ],
    "reconcile_paid_only": [
        *[("C1", 100, 0, 60, 6040, 0, -100, UNDER)] * 2,
        ("C2", 50, 0, 0, 0, 40, -50, UNDER),
        ("C3", 30, 0, 0, 0, 0, -30, UNDER),
        ("C4", 20, 20, 0, 0, 0, 0, EVEN),
        ("C10", None, 5, 0, 0, 0, None, UNDER),
        (None, 10, 0, 0, 0, 0, -10, UNDER),
    ],
    "reconciliation_run_diff": [
        ("C1", "changed", 6100, 6000, OVER, 60, -40, UNDER),
        ("C2", "changed", 40, -10, UNDER, 45, 0, EVEN),
        ("C3", "removed", 0, -30, UNDER, None, None, None),
        ("C5", "added", None, None, None, 9, 2, OVER),
    ],
    "recovery_priority_list": [(1, "C1", 6000, 6000, 0.5), (2, "C1", 6000, 12000, 1.0)],
    "repeated_keys": [
        ("claims", "C1", 2, 1, ""),
        ("invoices", "I5", 2, 1, ""),
        ("invoices", "I6", 2, 2, "claim_id,transaction_value,invoice_date"),
    ],
    "reversal_pairs": [("C1", 60, 1, "I3", day(11, 1), True, "I1", day(10, 10))],
    "running_claim_balance": [
        ("C1", 1, "I1", 60, -40, UNDER),
        ("C1", 2, "I2", 120, 20, OVER),
        ("C1", 3, "I3", 60, -40, UNDER),
        ("C1", 4, "I4", 6100, 6000, OVER),
        ("C2", 1, "I5", 20, -30, UNDER),
        ("C2", 2, "I5", 40, -10, UNDER),
        ("C4", 1, "I6", 20, 0, EVEN),
        ("C10", 1, "I6", 5, None, UNDER),
    ],
    "underpayment_aging": [
        ("North", "0-30", 1, 30, 0.6),
        ("North", "91+", 1, 10, 0.2),
        ("North", "undated", 1, 10, 0.2),
    ],
    "unmatched_claim_ids": [
        ("claim_only", "C3", 1, 30),
        ("claim_only", None, 1, 10),
        ("invoice_only", "c-003", 1, 30),
        ("invoice_only", None, 1, 0),
    ],
    "variance_bands": [
        ("North", OVER, "over_1000", 2, 12000),
        ("North", UNDER, "up_to_10", 2, -20),
        ("North", UNDER, "up_to_100", 1, -30),
        ("South", EVEN, "none", 1, 0),
        (None, UNDER, "unknown", 1, 0),
    ],
    "variance_by_patient_segment": [
        ("TX", "Basic", "18-34", 1, 3, 11990, 11990 / 3),
        ("TX", "Basic", "35-49", 1, 2, -30, -30.0),
        (None, None, "unknown", 1, 2, -10, -5.0),
    ],
    "variance_roll_forward": [
        (date(2025, 1, 1), "North", 11950, 0, -30, 5, -10, 11995),
        (date(2025, 1, 1), "South", 0, 0, 0, 0, 0, 0),
        (date(2025, 2, 1), "North", 11995, 0, 0, -12080, 5, -90),
        (date(2025, 2, 1), "South", 0, 2, 0, 0, 0, 2),
    ],
}


@pytest.mark.parametrize(
    "result", [f"{name}@small" for name in EXPECTED], indirect=True
)
def test_job_output_matches_expected_rows(result):
    assert_same_rows(
        collect_tuples(result.rows, COLUMNS.get(result.name, "")),
        sort_rows(EXPECTED[result.name]),
    )


@pytest.mark.parametrize("result", ["variance_cube@small"], indirect=True)
def test_cube_distinguishes_null_insurer_from_grand_total(result):
    assert [row for row in collect_tuples(result.rows) if row[0] in (3, 7)] == [
        (3, "North", None, None, 5, 2, 12000, 50, 11950),
        (3, "South", None, None, 1, 1, 0, 0, 0),
        (3, None, None, None, 1, 1, 0, 0, 0),
        (7, None, None, None, 7, 3, 12000, 50, 11950),
    ]


def test_flags_outliers_beyond_three_iqr_in_groups_of_at_least_twenty(spark, tmp_path):
    # Q1 is -20 and Q3 is -10, so the lower fence (Q1 - 3 * IQR) is -50.
    benefits = [51, 51, 50, 20, 20, *[15] * 9, *[10] * 6]
    groups = {None: [*benefits, 0, None], "too few": benefits[:-1]}
    claims = [
        ("C", None, None, None, value, None, provider)
        for provider, values in groups.items()
        for value in values
    ]
    outliers = jobs()["variance_outliers"](
        spark, write_tables(tmp_path, {"claims": claims})
    )
    assert collect_tuples(outliers) == [("C", None, -51, -20, -10)] * 2
