"""Export a statement of unbalanced claims for each insurer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.money import total
from ledgermatch.functions.variance import discrepancy_amounts
from ledgermatch.operators.ordered import range_partition
from ledgermatch.plans.reconciliation.claims import reconcile_claims
from ledgermatch.schemas import DETAIL_COLUMNS
from ledgermatch.sources.csv_tables import write_csv
from ledgermatch.sources.scratch import resolve_output_folder

MAX_FOLDER_SLUG_LENGTH = 40


def write_statements(reconciled: DataFrame, output_dir: str) -> DataFrame:
    """Write `statements`, `subtotals` and `index` to `output_dir`, and return the subtotals.

    The first two are CSV tables partitioned by insurer, and `index` maps each insurer to its folder.
    Read in name order, a statement's files are sorted by provider and claim id; a large insurer is
    written by multiple tasks. Provider subtotals are aggregated from the written files.
    """
    unbalanced = reconciled.filter(F.col("variance") != 0).select(
        *DETAIL_COLUMNS, _safe_folder_name(F.col("insurance_company")).alias("insurer")
    )
    sort_keys = [
        "insurer",
        F.asc_nulls_last("provider_name"),
        F.asc_nulls_last("claim_id"),
    ]
    written = _write_per_insurer(
        range_partition(unbalanced, sort_keys).sortWithinPartitions(*sort_keys),
        output_dir,
        "statements",
    )
    provider_totals = written.groupBy(
        "insurer", "insurance_company", "provider_name"
    ).agg(
        F.count("*").alias("claim_count"),
        *discrepancy_amounts(),
        total("variance").alias("net_variance"),
    )
    subtotals = _write_per_insurer(
        provider_totals.hint("rebalance", "insurer"), output_dir, "subtotals"
    )
    folder = F.concat(F.lit("statements/insurer="), "insurer").alias("folder")
    write_csv(
        subtotals.select("insurance_company", folder).distinct(),
        output_dir,
        "index",
        quote_empty_text=True,
    )
    return subtotals.drop("insurer")


def _write_per_insurer(df: DataFrame, output_dir: str, table_name: str) -> DataFrame:
    return write_csv(
        df, output_dir, table_name, partition_by=["insurer"], quote_empty_text=True
    )


def _safe_folder_name(insurer: Column) -> Column:
    """Build a safe folder name. A hash suffix avoids collisions between names differing only in case or spacing."""
    slug = F.lower(F.regexp_replace(insurer, "[^A-Za-z0-9]+", "-")).substr(
        1, MAX_FOLDER_SLUG_LENGTH
    )
    return F.coalesce(F.concat(slug, F.lit("-"), F.md5(insurer)), F.lit("unknown"))


def insurer_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a statement of unbalanced claims for each insurer, with subtotals per provider."""
    return write_statements(
        reconcile_claims(spark, data_dir),
        resolve_output_folder(spark, output_dir, "statements"),
    )
