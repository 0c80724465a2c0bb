"""Export worklists of overpaid and underpaid claims for manual follow-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.plans.reconciliation.claims import reconcile_claims
from ledgermatch.schemas import BALANCED, DETAIL_COLUMNS
from ledgermatch.sources.scratch import resolve_output_folder
from ledgermatch.sources.tables import write_table


def write_worklists(reconciled: DataFrame, output_dir: str) -> DataFrame:
    """Write overpaid and underpaid claims to `worklists` in a single pass, partitioned by reconciliation status."""
    unbalanced = reconciled.filter(F.col("reconciliation_status") != BALANCED).select(
        *DETAIL_COLUMNS
    )
    return write_table(
        unbalanced, output_dir, "worklists", partition_by=["reconciliation_status"]
    )


def discrepancy_worklists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write two worklists: overpaid claims for recovery and underpaid claims for collections."""
    return write_worklists(
        reconcile_claims(spark, data_dir),
        resolve_output_folder(spark, output_dir, "worklists"),
    )
