"""Validate the documented primary keys, foreign keys, ranges and status values."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators.joins import salted_join, union_by_name
from ledgermatch.plans.quality.repeats import find_duplicate_ids
from ledgermatch.schemas import (
    BILL_TYPES,
    CLAIM_STATUSES,
    OLDEST_AGE,
    PAYMENT_STATUSES,
    YOUNGEST_AGE,
)
from ledgermatch.session import run_concurrently
from ledgermatch.sources.scratch import materialize, resolve_output_folder
from ledgermatch.sources.tables import read_tables, write_table


def validate(
    patients: DataFrame, claims: DataFrame, invoices: DataFrame, output_dir: str
) -> DataFrame:
    """Apply nine validation rules and return `rows_checked` and `rows_failed` for each.

    Each table is written once to `output_dir`, partitioned into `outcome=passed` and
    `outcome=quarantined`, with each row's `broken_rules`. A null in a validated column fails the rule.
    """
    is_unique = F.col("_is_unique")
    has_parent = F.col("_has_parent")
    patient_rules = {"patient_age": F.col("age").between(YOUNGEST_AGE, OLDEST_AGE)}
    claim_rules = {
        "claim_key": is_unique,
        "claim_patient": has_parent,
        "claim_benefit": F.col("benefit_amount") <= F.col("charges_amount"),
        "claim_status": F.col("claim_status").isin(*CLAIM_STATUSES),
    }
    invoice_rules = {
        "invoice_key": is_unique,
        "invoice_claim": has_parent,
        "invoice_type": F.col("type_of_bill").isin(*BILL_TYPES),
        "invoice_status": F.col("payment_status").isin(*PAYMENT_STATUSES),
    }

    def check_claims() -> DataFrame:
        flagged = _with_key_checks(claims, "claim_id", patients, "patient_id")
        return _validate_and_write(flagged, claim_rules, output_dir, "claims")

    def check_invoices() -> DataFrame:
        flagged = _with_key_checks(invoices, "invoice_id", claims, "claim_id")
        return _validate_and_write(flagged, invoice_rules, output_dir, "invoices")

    check_patients = partial(
        _validate_and_write, patients, patient_rules, output_dir, "patients"
    )
    return union_by_name(
        *run_concurrently(
            claims.sparkSession, check_patients, check_claims, check_invoices
        )
    )


def _with_key_checks(
    rows: DataFrame, key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Add uniqueness and referential integrity flags.

    Only the violating keys are joined back; there are usually few enough to avoid shuffling `rows`.
    """
    duplicates = find_duplicate_ids(rows, key).withColumn("_is_unique", F.lit(False))
    unmatched = (
        rows.select(parent_key)
        .distinct()
        .join(parents.select(parent_key).distinct(), parent_key, "left_anti")
    )
    orphans = materialize(unmatched).withColumn("_has_parent", F.lit(False))
    flagged = salted_join(
        salted_join(rows, duplicates, [key]), orphans, [parent_key], sized_like=rows
    )
    key_by_flag = {"_is_unique": key, "_has_parent": parent_key}
    return flagged.withColumns(
        {
            flag: F.coalesce(flag, F.isnotnull(column))
            for flag, column in key_by_flag.items()
        }
    )


def _validate_and_write(
    rows: DataFrame, rules: Mapping[str, Column], output_dir: str, table: str
) -> DataFrame:
    failed_names = F.concat_ws(
        ",",
        *(
            F.when(~predicate.eqNullSafe(True), name)
            for name, predicate in rules.items()
        ),
    )
    failures = F.when(failed_names == "", F.array()).otherwise(
        F.split(failed_names, ",")
    )
    outcome = F.when(F.size("broken_rules") == 0, "passed").otherwise("quarantined")
    checked = (
        rows.withColumn("broken_rules", failures)
        .withColumn("outcome", outcome)
        .drop("_is_unique", "_has_parent")
    )
    written = write_table(checked, output_dir, table, partition_by=["outcome"])
    rule_metrics = [
        F.struct(
            F.lit(name).alias("rule_name"),
            F.count("*").alias("rows_checked"),
            F.count_if(F.array_contains("broken_rules", name)).alias("rows_failed"),
        )
        for name in rules
    ]
    return written.agg(F.array(*rule_metrics).alias("tallies")).select(
        F.inline("tallies")
    )


def validate_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate primary keys, foreign keys, ranges and statuses in all tables, and quarantine failing rows."""
    tables = read_tables(spark, data_dir, "patients", "claims", "invoices")
    return validate(*tables, resolve_output_folder(spark, output_dir, "validation"))
