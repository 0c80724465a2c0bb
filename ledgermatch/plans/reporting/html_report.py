"""Render and write the HTML report on the executors, as part files that concatenate into one page."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.functions.text import escape_html, id_sort_keys, money_text
from ledgermatch.operators.joins import union_by_name
from ledgermatch.operators.ordered import range_partition
from ledgermatch.operators.skew import hot_key_condition
from ledgermatch.plans.reconciliation.claims import reconcile_claims
from ledgermatch.plans.reporting.rankings import TOP_PROVIDERS
from ledgermatch.plans.reporting.statistics import summarise
from ledgermatch.plans.reporting.summary import format_summary_lines
from ledgermatch.schemas import (
    APPROVED,
    BALANCED,
    DENIED,
    DETAIL_COLUMNS,
    OVERPAID,
    PENDING,
    UNDERPAID,
)
from ledgermatch.sources.csv_delivery import read_text_lines
from ledgermatch.sources.folders import claim_output_folder
from ledgermatch.sources.scratch import materialize, resolve_output_folder
from ledgermatch.sources.tables import create_literal_df

TITLE = "Claims Reconciliation"

# Summary tables in display order, as section -> (heading, column headers).
SUMMARY_TABLES = {
    "summary": (
        "Executive Summary",
        {
            "label": "Measure",
            "count_text": "Claims",
            "percent_text": "Share",
            "amount_text": "Amount",
        },
    ),
    "claim_status": ("Claims by Status", {"label": "Status", "count_text": "Claims"}),
    "provider": (
        f"Top {TOP_PROVIDERS} Providers",
        {"label": "Provider", "count_text": "Claims", "amount_text": "Net variance"},
    ),
    "insurer": (
        "Insurers",
        {
            "label": "Insurer",
            "count_text": "Claims",
            "amount_text": "Net variance",
            "average_text": "Mean variance",
        },
    ),
}
DETAIL_TABLE = (
    "Claim Detail",
    {name: name.replace("_", " ").capitalize() for name in DETAIL_COLUMNS},
)

# Maps each badge CSS class to the statuses that use it.
BADGES = {
    "status-balanced": (APPROVED, BALANCED),
    "status-overpaid": (DENIED, OVERPAID),
    "status-underpaid": (PENDING, UNDERPAID),
}

STYLE = (
    "body{font:15px/1.4 system-ui,sans-serif;margin:2rem;color:#1d2433}"
    "table{border-collapse:collapse;font-variant-numeric:tabular-nums}"
    "th,td{padding:.35rem .8rem;text-align:left;border-top:1px solid #d9dee7}"
    "th{position:sticky;top:0;background:#eef1f6}"
    ".status-badge{padding:.1rem .5rem;border-radius:.3rem}"
    ".status-balanced{background:#c9eed6}.status-overpaid{background:#fbd0cb}.status-underpaid{background:#fce8b2}"
)

DETAIL_ROW_TAG = "<tr>"
SUMMARY_ROW_TAG = '<tr class="summary">'


def write_report(reconciled: DataFrame, statistics: DataFrame, output_dir: str) -> str:
    """Write the page to the `report` folder in `output_dir`, and return that folder's path.

    `statistics` is the output of `summarise`. Concatenate the part files in name order to get the page.
    """
    spark = reconciled.sparkSession
    # Even blocks hold the markup around the tables, and odd blocks hold their rows.
    skeleton = create_literal_df(
        spark,
        [(2 * i, html) for i, html in enumerate(_render_page_skeleton())],
        "block int, html string",
    )
    claims = reconciled.select(
        F.lit(2 * len(SUMMARY_TABLES) + 1).alias("block"), *DETAIL_COLUMNS
    )
    page = union_by_name(skeleton, _render_summary_rows(statistics), claims)

    # Render claims after the shuffle, since the HTML is several times larger than the data. Only hot
    # keys (ids with too many rows for one task) are rendered earlier, to split them by their HTML.
    sort_keys = ["block", "row_position", *id_sort_keys("claim_id")]
    html = F.coalesce("html", render_detail_row())
    is_hot_key = hot_key_condition(reconciled, ["claim_id"])
    if is_hot_key is None:
        partitioned = range_partition(page, sort_keys, cut_ties=False)
    else:
        partitioned = range_partition(
            page, [*sort_keys, F.when(is_hot_key, html)], cut_ties=is_hot_key
        )
    path = claim_output_folder(spark, output_dir, "report")
    lines = (
        partitioned.withColumn("html", html)
        .sortWithinPartitions(*sort_keys, "html")
        .select("html")
    )
    lines.write.mode("overwrite").text(path, lineSep="\n")
    return path


def render_detail_row() -> Column:
    """Render a reconciled claim as an HTML table row."""
    renderers = {
        "date_of_service": lambda name: F.coalesce(
            F.col(name).cast("string"), F.lit("")
        ),
        **dict.fromkeys(
            ("charges_amount", "benefit_amount", "total_transaction_value", "variance"),
            money_text,
        ),
        **dict.fromkeys(("claim_status", "reconciliation_status"), _render_badge),
    }
    return _render_table_row(
        DETAIL_ROW_TAG,
        [renderers.get(name, escape_html)(name) for name in DETAIL_COLUMNS],
    )


def read_detail_rows(spark: SparkSession, report_path: str) -> DataFrame:
    """Read the claim rows of a written report as `row_position` and `html`.

    The files are already sorted, so a row's position is its row number within its file plus the row
    counts of the preceding files. Each file is processed by one task, and there are at most `MAX_RANGES` files.
    """
    lines = read_text_lines(spark.read, report_path).filter(
        F.col("line_text").startswith(DETAIL_ROW_TAG)
    )
    counts = dict(sorted(lines.groupBy("file_path").count().collect()))
    offsets = create_literal_df(
        spark,
        zip(counts, accumulate(counts.values(), initial=0)),
        "file_path string, before long",
    )
    file_row_number = F.row_number().over(
        Window.partitionBy("file_path").orderBy("file_block_start", "read")
    )
    return (
        lines.withColumn("read", F.monotonically_increasing_id())
        .join(F.broadcast(offsets), "file_path")
        .select(
            (F.col("before") + file_row_number).alias("row_position"),
            F.col("line_text").alias("html"),
        )
    )


def _render_page_skeleton() -> Iterator[str]:
    prefix = (
        f'<!DOCTYPE html>\n<html lang="en">\n<head><meta charset="utf-8"><title>{TITLE}</title>\n'
        f"<style>{STYLE}</style></head>\n<body>\n<h1>{TITLE}</h1>"
    )
    for heading, captions in (*SUMMARY_TABLES.values(), DETAIL_TABLE):
        header = "".join(f"<th>{caption}</th>" for caption in captions.values())
        yield f"{prefix}\n<h2>{heading}</h2>\n<table><thead><tr>{header}</tr></thead><tbody>"
        prefix = "</tbody></table>"
    yield f"{prefix}\n</body>\n</html>"


def _render_summary_rows(statistics: DataFrame) -> DataFrame:
    row_exprs = [
        F.when(
            F.col("section") == section,
            F.struct(
                F.lit(2 * i + 1).alias("block"),
                _render_table_row(
                    SUMMARY_ROW_TAG, [escape_html(column) for column in columns]
                ).alias("html"),
            ),
        )
        for i, (section, (_, columns)) in enumerate(SUMMARY_TABLES.items())
    ]
    return (
        format_summary_lines(statistics)
        .withColumn("row", F.coalesce(*row_exprs))
        .select("row_position", "row.*")
    )


def _render_table_row(tag: str, cells: list[Column]) -> Column:
    return F.concat(
        F.lit(f"{tag}<td>"), F.concat_ws("</td><td>", *cells), F.lit("</td></tr>")
    )


def _render_badge(status: str) -> Column:
    css_class = F.coalesce(
        *(
            F.when(F.col(status).isin(*statuses), name)
            for name, statuses in BADGES.items()
        ),
        F.lit(""),
    )
    return F.concat(
        F.lit('<span class="status-badge '),
        css_class,
        F.lit('">'),
        escape_html(status),
        F.lit("</span>"),
    )


def html_report_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the complete HTML report, and return its claim rows as written."""
    reconciled = materialize(reconcile_claims(spark, data_dir).select(*DETAIL_COLUMNS))
    path = write_report(
        reconciled,
        materialize(summarise(reconciled)),
        resolve_output_folder(spark, output_dir, "report"),
    )
    return read_detail_rows(spark, path)
