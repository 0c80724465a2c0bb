"""Format the report's summary and insight tables as display-ready text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.money import coalesce_zero
from ledgermatch.functions.text import (
    count_text,
    money_text,
    coalesce_empty,
    percent_text,
)
from ledgermatch.plans.reconciliation.claims import reconcile_claims
from ledgermatch.plans.reporting.statistics import summarise
from ledgermatch.schemas import (
    CLAIM_STATUSES,
    OVERPAID,
    RECONCILIATION_STATUSES,
    UNDERPAID,
)
from ledgermatch.sources.tables import create_literal_df

# Lines included in every report, as (caption, section, label, is_amount). Section and label identify
# the source statistics row; is_amount selects whether to show its amount or its count.
FIXED_LINES = {
    "summary": [
        ("Total Claims", "all", "all", False),
        *(
            (f"{status.title()} Claims", "reconciliation", status, False)
            for status in RECONCILIATION_STATUSES
        ),
        *(
            (f"Total {status.title()} Amount", "reconciliation", status, True)
            for status in (OVERPAID, UNDERPAID)
        ),
    ],
    "claim_status": [
        (f"{status} Claims", "claim_status", status, False) for status in CLAIM_STATUSES
    ],
}
RANKED_SECTIONS = ("provider", "insurer")


def format_summary_lines(statistics: DataFrame) -> DataFrame:
    """Format the output of `summarise` as one row of text cells per report line."""
    captions = create_literal_df(
        statistics.sparkSession,
        [
            (section, position, *line)
            for section, lines in FIXED_LINES.items()
            for position, line in enumerate(lines, 1)
        ],
        "shown_in string, place bigint, caption string, section string, label string, is_amount boolean",
    )
    is_ranked = F.col("section").isin(*RANKED_SECTIONS)
    is_amount = F.col("is_amount")
    fixed_lines = captions.join(
        statistics.filter(~is_ranked), ["section", "label"], "left"
    ).select(
        *_cells(
            "shown_in",
            "place",
            "caption",
            count=F.when(~is_amount, coalesce_zero("claim_count")),
            percentage=F.when(~is_amount, F.col("pct")),
            amount=F.when(is_amount, F.col("amount")),
        )
    )
    return fixed_lines.unionByName(
        statistics.filter(is_ranked).select(
            *_cells("section", "variance_rank", "label")
        )
    )


def _cells(
    section_col: str,
    position_col: str,
    label_col: str,
    count: Column | str = "claim_count",
    percentage: Column | str = "pct",
    amount: Column | str = "amount",
) -> list[Column]:
    return [
        F.col(section_col).alias("section"),
        F.col(position_col).alias("row_position"),
        coalesce_empty(label_col).alias("label"),
        count_text(count).alias("count_text"),
        percent_text(percentage).alias("percent_text"),
        money_text(amount).alias("amount_text"),
        money_text("rounded_avg_variance").alias("average_text"),
    ]


def report_summary_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's executive summary and insight tables as text, without the claim detail."""
    return format_summary_lines(summarise(reconcile_claims(spark, data_dir)))
