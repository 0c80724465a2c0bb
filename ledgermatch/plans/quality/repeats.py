"""Detect duplicate records, with either the same id or different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.operators.joins import salted_join
from ledgermatch.operators.ordered import previous_row, with_window_measures
from ledgermatch.schemas import MONEY_TOTAL
from ledgermatch.sources.scratch import materialize
from ledgermatch.sources.tables import read_table, read_tables


def find_duplicate_ids(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null values of `key` that appear in more than one row.

    The result is materialized so that, when small, it can be joined back without shuffling the wide rows.
    """
    return materialize(
        df.dropna(subset=[key])
        .groupBy(key)
        .count()
        .filter(F.col("count") > 1)
        .select(key)
    )


def profile_duplicates(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Return the row count, distinct version count and differing columns for each duplicate id."""
    versions = (
        salted_join(df, find_duplicate_ids(df, key), [key], "left_semi")
        .groupBy(*df.columns)
        .count()
    )
    diff_exprs = [
        F.when(
            (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1),
            name,
        )
        for name in df.columns
        if name != key
    ]
    profile = versions.groupBy(F.col(key).alias("record_id")).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("version_count"),
        F.concat_ws(",", *diff_exprs).alias("differing_columns"),
    )
    return profile.select(F.lit(table_name).alias("table_name"), "*")


def find_double_billing(claims: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Find sessions of nearby service dates in which the same charge was billed under multiple claim ids.

    Claims are pre-aggregated to one row per service and day, so the date range bounds each window's size.
    """
    service_keys = ["patient_id", "provider_name", "charges_amount"]
    daily_keys = [*service_keys, "date_of_service"]
    valid_claims = claims.select(*daily_keys, "claim_id").dropna()
    daily = valid_claims.groupBy(*daily_keys).agg(
        F.min("claim_id").alias("lowest"), F.max("claim_id").alias("highest")
    )

    date_window = Window.partitionBy(*service_keys).orderBy("date_of_service")
    gap_days = F.datediff("date_of_service", F.lag("date_of_service").over(date_window))
    session_start = F.when(
        gap_days.isNull() | (gap_days > max_gap_days), F.col("date_of_service")
    )
    session_window = Window.partitionBy(*service_keys, "first_date")
    flagged_days = (
        daily.withColumn("first_date", F.max(session_start).over(date_window))
        .withColumn(
            "has_several_ids",
            F.min("lowest").over(session_window)
            != F.max("highest").over(session_window),
        )
        .filter("has_several_ids")
        .select(*daily_keys, "first_date")
    )
    return (
        salted_join(valid_claims, flagged_days, daily_keys, "inner")
        .groupBy(*service_keys, "first_date")
        .agg(
            F.max("date_of_service").alias("last_date"),
            F.count_distinct("claim_id").alias("claim_count"),
            F.min(
                F.when(
                    F.col("date_of_service") == F.col("first_date"), F.col("claim_id")
                )
            ).alias("first_claim_id"),
        )
        .withColumn(
            "excess_charges",
            (F.col("charges_amount") * (F.col("claim_count") - 1)).cast(MONEY_TOTAL),
        )
    )


def find_duplicate_payments(invoices: DataFrame, max_days_apart: int = 7) -> DataFrame:
    """Find invoices that closely follow another invoice id with the same claim and positive amount.

    Exact duplicates need no extra shuffle: each follows a row with the same id, so it is not flagged.
    """
    payment_keys = ["claim_id", "transaction_value"]
    sort_keys = ["invoice_date", "invoice_id"]
    payments = (
        invoices.select(*payment_keys, *sort_keys)
        .dropna()
        .filter(F.col("transaction_value") > 0)
    )
    return (
        with_window_measures(
            payments, payment_keys, sort_keys, previous=previous_row(*sort_keys)
        )
        .select(
            *payments.columns,
            F.col("previous.invoice_id").alias("previous_invoice_id"),
            F.datediff("invoice_date", "previous.invoice_date").alias("days_apart"),
        )
        .filter(
            (F.col("previous_invoice_id") != F.col("invoice_id"))
            & (F.col("days_apart") <= max_days_apart)
        )
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate claim and invoice ids, distinguishing exact duplicates from conflicting versions."""
    claims, invoices = read_tables(spark, data_dir, "claims", "invoices")
    duplicate_claims = profile_duplicates(claims, "claim_id", "claims")
    return duplicate_claims.unionByName(
        profile_duplicates(invoices, "invoice_id", "invoices")
    )


def double_billed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services that appear to be billed more than once under different claim ids."""
    return find_double_billing(read_table(spark, data_dir, "claims"))


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag invoices that duplicate an amount on the same claim within a week under a different id."""
    return find_duplicate_payments(read_table(spark, data_dir, "invoices"))
