"""Tests for patient and provider entity resolution and for matching orphan invoices to claims.

All patient and provider names are synthetic.
"""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ledgermatch import CLAIMS, INVOICES, PATIENTS
from ledgermatch.plans.identity.invoices import (
    BillingStats,
    _select_best_candidates,
    propose_claims,
)
from ledgermatch.plans.identity.patients import group_patients
from ledgermatch.plans.identity.providers import list_aliases
from ledgermatch.sources.scratch import materialize
from ledgermatch.sources.tables import create_literal_df, read_tables
from tests.support.rows import assert_same_rows, sort_rows, table, collect_tuples
from tests.support.shuffles import count_shuffled_rows

CANDIDATES_SCHEMA = "claim_id string, served_on date, transaction_value decimal(18,2), weight double, evidence string"
BILLING_PROFILE = BillingStats(
    {"none": 0.25}, [0.1, 0.4, 0.2], 0.01, 0.02, 0.03, claims_per_day_and_invoice=2.0
)


def test_patients_are_grouped_by_transitive_fuzzy_matches(spark):
    patient_rows = [
        ("P2", "Ann Lee", 40, "TX"),
        ("P10", " ANNE\tLEE", 41, "TX"),
        ("P3", "Anne Lée", 42, "TX"),
        ("P4", "Ann Lee", 38, "TX"),
        ("P5", "Ann Lee", 40, "tx"),
        ("P6", "Nan Lee", 40, "TX"),
        ("P7", " ", 40, "TX"),
        ("P8", "", 40, "TX"),
    ]
    groups = collect_tuples(
        group_patients(
            table(spark, PATIENTS, "patient_id name age state", *patient_rows)
        )
    )
    assert groups[:3] == [(patient_id, "P10", 3) for patient_id in ("P10", "P2", "P3")]
    assert groups[3:] == [(f"P{n}", f"P{n}", 1) for n in range(4, 9)]


def test_merges_typos_and_annotated_names_but_not_distinct_providers(spark):
    aliases = {
        "Marlow Clinic": (30, "Marlow Clinic"),
        " MARLOW  clinic": (2, "Marlow Clinic"),
        "Marlow Clinc": (3, "Marlow Clinic"),
        "Marlo Clinc": (1, "Marlow Clinic"),
        "Marlow Clinic (remit to\nthe annex": (1, "Marlow Clinic"),
        "Harlow Clinic": (20, "Harlow Clinic"),
        "arlow Clinic": (1, "Marlow Clinic"),
        "Marlow Clniic": (1, "Marlow Clinic"),
        "Mercy Clinic (North)": (50, "Mercy Clinic (North)"),
        "Mercy Clinc (North)": (1, "Mercy Clinic (North)"),
        "Mercy Clinic (South)": (9, "Mercy Clinic (South)"),
        "Mayo": (90, "Mayo"),
        "Mayoo": (1, "Mayo"),
        "Ward 1 Surgery": (30, "Ward 1 Surgery"),
        "Ward 2 Surgery": (1, "Ward 2 Surgery"),
    }
    claim_rows = [(name,) for name, (count, _) in aliases.items() for _ in range(count)]
    claims = table(spark, CLAIMS, "provider_name", *claim_rows)
    assert {
        name: (count, canonical_name)
        for name, canonical_name, count in collect_tuples(list_aliases(claims))
    } == aliases


def test_masked_claim_ids_are_recovered_with_calibrated_confidence(spark, data_dirs):
    claims, invoices = read_tables(spark, data_dirs["sf0.01"], "claims", "invoices")
    is_masked = F.pmod(F.xxhash64("invoice_id"), F.lit(40)) == 0
    masked_invoices = invoices.join(claims, "claim_id", "left_semi").withColumns(
        {
            "claim_id": F.when(~is_masked, F.col("claim_id")),
            "invoice_id": F.col("claim_id"),
        }
    )
    proposals = propose_claims(claims, masked_invoices).toArrow().to_pandas()
    is_correct = proposals.proposed_claim_id == proposals.invoice_id
    assert is_correct.mean() >= 0.4
    assert is_correct[proposals.confidence >= 0.8].mean() >= 0.9
    assert is_correct.mean() == pytest.approx(
        proposals.confidence.fillna(0).mean(), abs=0.1
    )


def test_proposes_claims_for_each_evidence_type(spark):
    claim_rows = [
        ("C0012", 100, "2024-03-01"),
        ("C0013", 77.77, "2024-03-01"),
        ("C0014", 77.77, "2024-04-01"),
    ]
    claims = table(
        spark, CLAIMS, "claim_id benefit_amount date_of_service", *claim_rows
    )
    invoice_rows = [
        ("keyed", "C0012", 31),
        ("mistyped", " c-12", 1),
        ("closing", None, 77.77),
        ("again", "C9", 31),
    ]
    invoice_rows += [("undo", None, -31), ("no fit", None, 5)]
    dated_rows = [(*row, "2024-03-09") for row in invoice_rows]
    invoices = table(
        spark,
        INVOICES,
        "invoice_id claim_id transaction_value invoice_date",
        *dated_rows,
    )
    assert collect_tuples(
        propose_claims(claims, invoices), "invoice_id proposed_claim_id evidence"
    ) == [
        ("again", "C0012", "repeated_amount"),
        ("closing", "C0013", "open_balance"),
        ("mistyped", "C0012", "claim_number"),
        ("no fit", None, None),
        ("undo", "C0012", "reversed_amount"),
    ]


def test_billing_lag_never_excludes_a_candidate_claim(spark):
    claim_rows = [
        ("late", 11, "2023-01-01"),
        ("early", 22, "2024-03-10"),
        ("undated", 33, None),
    ]
    claim_rows += [
        ("usual", 44, "2024-03-01"),
        ("unusual", 44, "2021-01-01"),
        ("any", 55, "2024-03-01"),
    ]
    claims = table(
        spark, CLAIMS, "claim_id benefit_amount date_of_service", *claim_rows
    )
    invoice_rows = [(amount, "2024-03-09") for amount in (11, 22, 33, 44)] + [
        (55, None)
    ]
    proposals = propose_claims(
        claims, table(spark, INVOICES, "transaction_value invoice_date", *invoice_rows)
    )
    expected = [
        (11, "late"),
        (22, "early"),
        (33, "undated"),
        (44, "usual"),
        (55, "any"),
    ]
    assert collect_tuples(proposals, "transaction_value proposed_claim_id") == expected


def day(offset):
    return None if offset is None else date(2024, 1, 1) + timedelta(offset)


def test_each_candidate_is_shuffled_once(spark):
    candidate_rows = [
        (f"C{n}", day(n // 20), n % 20, 0.5, "open_balance") for n in range(4000)
    ]
    candidates_df = materialize(
        create_literal_df(spark, candidate_rows, CANDIDATES_SCHEMA)
    )
    orphans_df = table(
        spark,
        INVOICES,
        "transaction_value invoice_date",
        *((amount, day(100)) for amount in range(20)),
    )
    assert (
        0
        < count_shuffled_rows(
            spark,
            lambda: collect_tuples(
                _select_best_candidates(
                    orphans_df, candidates_df, orphans_df, BILLING_PROFILE
                )
            ),
        )
        < 1.2 * len(candidate_rows)
    )


def test_common_and_rare_amounts_are_scored_against_all_candidates(sliced_spark):
    service_days = [None, *range(9)]
    candidates = [
        (f"C{n:03}", service_days[n % 10], 0 if n < 200 else n % 13, (1 + n % 7) / 8)
        for n in range(300)
    ]
    orphans = [
        (amount, invoice_day)
        for amount in (0, 1, 2, 3, 99)
        for invoice_day in (None, -1, 0, 4, 11, 20)
    ]
    candidate_rows = [
        (claim_id, day(service_day), amount, weight, "open_balance")
        for claim_id, service_day, amount, weight in candidates
    ]
    orphans_df = table(
        sliced_spark,
        INVOICES,
        "transaction_value invoice_date",
        *((amount, day(invoice_day)) for amount, invoice_day in orphans),
    )

    def get_lag_likelihood(service_day, invoice_day):
        if service_day is None or invoice_day is None:
            return BILLING_PROFILE.undated_share
        out_of_range_share = (
            BILLING_PROFILE.early_share
            if invoice_day < service_day
            else BILLING_PROFILE.late_share
        )
        return dict(enumerate(BILLING_PROFILE.lag_shares)).get(
            invoice_day - service_day, out_of_range_share
        )

    expected, no_match_score = [], 6 * 0.25 * 2.0
    for amount, invoice_day in orphans:
        if scores := [
            (weight * get_lag_likelihood(service_day, invoice_day), claim_id)
            for claim_id, service_day, candidate_amount, weight in candidates
            if candidate_amount == amount
        ]:
            best_score, claim_id = max(scores)
            expected.append(
                (
                    amount,
                    day(invoice_day),
                    claim_id,
                    best_score / (sum(score for score, _ in scores) + no_match_score),
                )
            )
    best_matches_df = _select_best_candidates(
        orphans_df,
        create_literal_df(sliced_spark, candidate_rows, CANDIDATES_SCHEMA),
        orphans_df,
        BILLING_PROFILE,
    ).select("*", "by_amount.*")
    assert_same_rows(
        collect_tuples(
            best_matches_df,
            "transaction_value invoice_date proposed_claim_id confidence",
        ),
        sort_rows(expected),
    )
