"""Generators for synthetic patients, their claims and those claims' invoices.

Every value is derived from a hash of the seed and the record number, so the same seed produces the
same records on any cluster and after any retry.
"""

from __future__ import annotations

from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.functions.draws import SEED, SeededRandom
from ledgermatch.functions.text import format_id, id_sort_keys
from ledgermatch.operators.ordered import running_sum, with_window_measures
from ledgermatch.plans.synthetic import vocabulary
from ledgermatch.schemas import BILL_TYPES, EXPORT_DATE, MONEY, OLDEST_AGE, YOUNGEST_AGE
from ledgermatch.session import get_shuffle_partitions
from ledgermatch.sources.tables import read_table

# Inclusive bounds of the uniform distributions, and the fraction of zero-value invoices.
CLAIMS_PER_PATIENT = (2, 20)
DAYS_SINCE_SERVICE = (0, 730)
CHARGES = (100, 5000)
COVERED_SHARE = (0.5, 1.0)
INVOICES_PER_CLAIM = (1, 5)
DAYS_TO_INVOICE = (1, 60)
TRANSACTION_VALUES = (-500, 2000)
ZERO_VALUE_SHARE = 0.05

MIN_RECORDS_PER_TASK = 20_000


def make_patients(spark: SparkSession, count: int, seed: int = SEED) -> DataFrame:
    """Generate `count` patients with sequential ids starting at 1."""
    rng = SeededRandom(seed, "id")
    name = F.concat(
        rng.choice("given name", vocabulary.GIVEN_NAMES),
        F.lit(" "),
        rng.choice("name stem", vocabulary.FAMILY_NAME_STEMS),
        rng.choice("name ending", vocabulary.FAMILY_NAME_ENDINGS),
    )
    return spark.range(1, count + 1).select(
        format_id("P", "id", 4).alias("patient_id"),
        name.alias("name"),
        rng.integer("age", YOUNGEST_AGE, OLDEST_AGE).alias("age"),
        rng.choice("state", vocabulary.STATES).alias("state"),
        rng.choice("plan", vocabulary.PLANS).alias("insurance_plan"),
    )


def make_claims(
    patients: DataFrame,
    seed: int = SEED,
    as_of: date = EXPORT_DATE,
    per_patient: tuple[int, int] = CLAIMS_PER_PATIENT,
) -> DataFrame:
    """Generate claims for each row of `patients`, with service dates in the two years up to `as_of`."""
    return _claims(
        _generate_child_rows(
            patients.select("patient_id"), "patient_id", per_patient, seed
        ),
        seed,
        as_of,
    )


def make_invoices(
    claims: DataFrame, seed: int = SEED, per_claim: tuple[int, int] = INVOICES_PER_CLAIM
) -> DataFrame:
    """Generate invoices for each distinct claim id with a service date, dated after its earliest one."""
    parents = (
        claims.dropna(subset=["claim_id", "date_of_service"])
        .groupBy("claim_id")
        .agg(F.min("date_of_service").alias("date_of_service"))
    )
    return _build_invoices(
        _generate_child_rows(parents, "claim_id", per_claim, seed), seed
    )


def make_ledger(
    spark: SparkSession, patient_count: int, seed: int = SEED, as_of: date = EXPORT_DATE
) -> list[DataFrame]:
    """Generate the output of `make_claims` and `make_invoices` for `make_patients`, without a global sort.

    No sort is needed because all parent values can be derived from sequential record numbers.
    """
    patient_cols = [format_id("P", "number", 4).alias("patient_id")]
    claim_numbers, claim_count = _generate_child_rows_from_range(
        spark, patient_count, patient_cols, CLAIMS_PER_PATIENT, seed
    )
    invoice_numbers, _ = _generate_child_rows_from_range(
        spark,
        claim_count,
        _claim_id_and_date_columns(seed, as_of),
        INVOICES_PER_CLAIM,
        seed,
    )
    return [_claims(claim_numbers, seed, as_of), _build_invoices(invoice_numbers, seed)]


def _claim_id_and_date_columns(seed: int, as_of: date) -> list[Column]:
    days = SeededRandom(seed, "number").integer(
        "days since service", *DAYS_SINCE_SERVICE
    )
    return [
        format_id("C", "number", 6).alias("claim_id"),
        F.date_sub(F.lit(as_of), days).alias("date_of_service"),
    ]


def _claims(numbered_rows: DataFrame, seed: int, as_of: date) -> DataFrame:
    rng = SeededRandom(seed, "number")
    charges = rng.amount("charges", *CHARGES)
    claim_id, date_of_service = _claim_id_and_date_columns(seed, as_of)
    return numbered_rows.select(
        claim_id,
        "patient_id",
        date_of_service,
        charges.alias("charges_amount"),
        (charges * rng.uniform("covered share", *COVERED_SHARE))
        .cast(MONEY)
        .alias("benefit_amount"),
        rng.weighted_choice("claim status", vocabulary.CLAIM_STATUS_WEIGHTS).alias(
            "claim_status"
        ),
        rng.choice("provider", vocabulary.PROVIDERS).alias("provider_name"),
        rng.choice("insurer", vocabulary.INSURERS).alias("insurance_company"),
    )


def _build_invoices(numbered_rows: DataFrame, seed: int) -> DataFrame:
    rng = SeededRandom(seed, "number")
    value = F.when(rng.uniform("is zero") < ZERO_VALUE_SHARE, 0).otherwise(
        rng.amount("value", *TRANSACTION_VALUES)
    )
    return numbered_rows.select(
        format_id("I", "number", 7).alias("invoice_id"),
        "claim_id",
        rng.choice("bill type", BILL_TYPES).alias("type_of_bill"),
        value.alias("transaction_value"),
        F.date_add(
            "date_of_service", rng.integer("days to invoice", *DAYS_TO_INVOICE)
        ).alias("invoice_date"),
        rng.weighted_choice("payment status", vocabulary.PAYMENT_STATUS_WEIGHTS).alias(
            "payment_status"
        ),
        rng.choice("payment method", vocabulary.PAYMENT_METHODS).alias(
            "payment_method"
        ),
    )


def _generate_child_rows(
    parents: DataFrame, key: str, bounds: tuple[int, int], seed: int
) -> DataFrame:
    """Generate one row per child, with a consecutive `number` assigned in parent id order.

    Only the parents are sorted: a running sum of child counts assigns each a range of numbers.
    """
    if not 0 <= bounds[0] <= bounds[1]:
        raise ValueError(
            f"the number of records per {key} needs ascending bounds from 0 up, not {bounds}"
        )
    parent_ranges = with_window_measures(
        _with_child_counts(parents, key, bounds, seed),
        [],
        id_sort_keys(key),
        last=running_sum("children"),
    )
    # Size the partitions by the exploded row count, which is far larger than the parent count.
    child_count = parent_ranges.agg(F.sum("children")).first()[0] or 0
    repartitioned = parent_ranges.repartitionByRange(
        _task_count(parents.sparkSession, child_count), "last"
    )
    return _explode_children(repartitioned.sortWithinPartitions("last"))


def _generate_child_rows_from_range(
    spark: SparkSession,
    parent_count: int,
    parent_cols: list[Column],
    bounds: tuple[int, int],
    seed: int,
) -> tuple[DataFrame, int]:
    """Return the `_generate_child_rows` output and its row count for parents numbered 1 to `parent_count`.

    The id must come first in `parent_cols`. Each task handles one block of parent numbers, and only
    the block totals are collected to the driver.
    """
    num_partitions = _task_count(spark, parent_count * sum(bounds) // 2)
    block = F.floor((F.col("number") - 1) / (parent_count // num_partitions + 1)).cast(
        "int"
    )
    parents = spark.range(1, parent_count + 1, numPartitions=num_partitions).toDF(
        "number"
    )
    parents = parents.select(
        *parent_cols, F.col("number").alias("parent"), block.alias("block")
    )
    child_counts = _with_child_counts(parents, parents.columns[0], bounds, seed)
    block_sizes = dict(child_counts.groupBy("block").sum("children").collect())
    block_offsets = list(
        accumulate(
            (block_sizes.get(block_id, 0) for block_id in range(num_partitions)),
            initial=0,
        )
    )
    running_count = F.sum("children").over(
        Window.partitionBy("block").orderBy("parent")
    )
    last_child_number = (
        F.from_json(F.lit(str(block_offsets)), "array<long>")[F.col("block")]
        + running_count
    )
    return (
        _explode_children(
            child_counts.repartitionById(num_partitions, "block").withColumn(
                "last", last_child_number
            )
        ),
        block_offsets[-1],
    )


def _with_child_counts(
    parents: DataFrame, key: str, bounds: tuple[int, int], seed: int
) -> DataFrame:
    child_counts = parents.withColumn(
        "children", SeededRandom(seed, key).integer(f"children of {key}", *bounds)
    )
    return child_counts.filter(F.col("children") > 0)


def _explode_children(parents: DataFrame) -> DataFrame:
    return parents.withColumn(
        "number", F.explode(F.sequence(F.col("last") - F.col("children") + 1, "last"))
    )


def _task_count(spark: SparkSession, record_count: int) -> int:
    return min(record_count // MIN_RECORDS_PER_TASK + 1, get_shuffle_partitions(spark))


def generate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate reproducible synthetic claims with consecutive ids from the patients table."""
    return make_claims(read_table(spark, data_dir, "patients"))


def generate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate reproducible synthetic invoices with consecutive ids from the claims table."""
    return make_invoices(read_table(spark, data_dir, "claims"))
