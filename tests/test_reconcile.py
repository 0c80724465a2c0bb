"""Tests for the reconciliation logic, its invariants and its physical plan."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgermatch import CLAIMS, INVOICES, MissingColumnError, reconcile
from ledgermatch.plans.reconciliation.claims import reconcile_claims
from ledgermatch.plans.reconciliation.variants import (
    compare_exact_and_float_totals,
    reconcile_float_ledgers,
)
from ledgermatch.sources.tables import create_literal_df, read_tables
from tests.support.rows import get_executed_plan, table, collect_tuples

OUTCOME_COLUMNS = "claim_id total_transaction_value variance reconciliation_status"


def test_worked_example(example):
    assert collect_tuples(reconcile(*example), OUTCOME_COLUMNS) == [
        ("C000001", Decimal("150"), Decimal("0"), "BALANCED"),
        ("C000002", Decimal("2234.50"), Decimal("1234.50"), "OVERPAID"),
        ("C000003", Decimal("250"), Decimal("-150"), "UNDERPAID"),
        ("C000004", Decimal("0"), Decimal("-2500"), "UNDERPAID"),
        ("C000005", Decimal("0.30"), Decimal("0"), "BALANCED"),
        ("C000006", Decimal("0"), Decimal("0"), "BALANCED"),
        ("C000007", Decimal("80.01"), Decimal("0.01"), "OVERPAID"),
        ("C000008", Decimal("0"), Decimal("-60"), "UNDERPAID"),
    ]


def test_duplicates_are_counted_and_null_keys_never_match(spark):
    claims = table(
        spark,
        CLAIMS,
        "claim_id benefit_amount",
        ("D1", None),
        ("D2", 10),
        ("D2", 30),
        (None, 5),
    )
    invoice_rows = [("D1", 7), ("D2", 5), ("D2", 5), (None, 5), ("d2", 1)]
    invoices = table(spark, INVOICES, "claim_id transaction_value", *invoice_rows)
    assert collect_tuples(reconcile(claims, invoices), OUTCOME_COLUMNS) == [
        ("D1", 7, None, "UNDERPAID"),
        ("D2", 10, -20, "UNDERPAID"),
        ("D2", 10, 0, "BALANCED"),
        (None, 0, -5, "UNDERPAID"),
    ]


def test_totals_exceeding_input_precision_stay_exact(spark):
    max_amount = "9999999999999999.99"
    claims = table(spark, CLAIMS, "claim_id benefit_amount", ("C1", "0.01"))
    invoices = table(
        spark, INVOICES, "claim_id transaction_value", *[("C1", max_amount)] * 200
    )
    assert reconcile(claims, invoices).first().variance == Decimal(
        max_amount
    ) * 200 - Decimal("0.01")


def test_error_lists_missing_columns(example):
    claims, invoices = example
    with pytest.raises(MissingColumnError, match="claims: benefit_amount"):
        reconcile(claims.drop("benefit_amount"), invoices)
    with pytest.raises(
        MissingColumnError, match="invoices: claim_id, transaction_value"
    ):
        reconcile(claims, invoices.select("invoice_id"))


def test_extra_claim_columns_pass_through_in_order(example):
    claims, invoices = example
    extended_claims = claims.select(F.lit("x").alias("batch.no"), "*")
    reconciled = reconcile(extended_claims, invoices)
    assert reconciled.columns == [
        *extended_claims.columns,
        *OUTCOME_COLUMNS.split()[1:],
    ]
    assert reconciled.first()[0] == "x"


def test_result_is_invariant_to_splitting_and_reordering_invoices(spark, data_dirs):
    claims, invoices = read_tables(spark, data_dirs["sf0.001"], "claims", "invoices")
    split_amounts = F.array(
        F.col("transaction_value") - Decimal("0.07"),
        F.col("transaction_value") * 0 + Decimal("0.07"),
    )
    split_invoices = invoices.withColumn(
        "transaction_value", F.explode(split_amounts)
    ).repartition(5)
    assert collect_tuples(
        reconcile(claims.repartition(3), split_invoices)
    ) == collect_tuples(reconcile(claims, invoices))


def test_plan_has_two_shuffles_and_reads_two_invoice_columns(session_with, data_dirs):
    session = session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(reconcile_claims(session, data_dirs["sf0.001"]))
    assert plan.count("Exchange") == 2
    assert "partial_sum" in plan
    assert "ReadSchema: struct<claim_id:string,transaction_value:decimal(18,2)>" in plan


def test_tables_bucketed_by_claim_need_no_shuffle(session_with, data_dirs):
    session = session_with({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table_names = ("claims", "invoices")
    for name, df in zip(
        table_names, read_tables(session, data_dirs["sf0.001"], *table_names)
    ):
        df.write.bucketBy(4, "claim_id").saveAsTable(name)
    assert "Exchange" not in get_executed_plan(
        reconcile(*map(session.table, table_names))
    )


def test_float_rounding_error_misclassifies_balanced_claim(example):
    mismatches = compare_exact_and_float_totals(*example).filter(
        "exact_status <> float_status"
    )
    assert collect_tuples(
        mismatches, "claim_id exact_status float_total float_status"
    ) == [("C000005", "BALANCED", 0.1 + 0.2, "OVERPAID")]


def test_float_amounts_round_by_decimal_representation(spark):
    documents = create_literal_df(
        spark, [(1, 1.005), (2, -2.675), (3, "NaN"), (4, 1e15)], "no int, due double"
    )
    lines = create_literal_df(
        spark,
        [(1, 0.505), (1, 0.495), (1, "Infinity"), (9, 1.0)],
        "of int, paid double",
    )
    reconciled = reconcile_float_ledgers(
        documents, lines, key="no", expected="due", line_key="of", amount="paid"
    )
    assert collect_tuples(
        reconciled, "no expected_amount actual_amount reconciliation_status"
    ) == [
        (1, Decimal("1.01"), Decimal("1.01"), "BALANCED"),
        (2, Decimal("-2.68"), 0, "OVERPAID"),
        (3, None, 0, "UNDERPAID"),
        (4, None, 0, "UNDERPAID"),
    ]
