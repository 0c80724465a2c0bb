"""Tests for the statistics record, the HTML report, and the worklist and statement output files."""

import csv
import io
import re
from decimal import Decimal
from xml.etree import ElementTree

import pytest
from pyspark.sql.types import DoubleType

from ledgermatch import (
    CLAIMS,
    INVOICES,
    RejectedInputError,
    reconcile,
    reconcile_files,
    statistics_record,
    summarise,
)
from ledgermatch.catalog import load_sql_definition
from ledgermatch.plans.reporting.html_report import write_report
from ledgermatch.plans.reporting.statements import insurer_statements
from ledgermatch.plans.reporting.worklists import write_worklists
from ledgermatch.sources.scratch import materialize
from tests.support.example import INVOICES_CSV
from tests.support.rows import concat_part_files, table, collect_tuples

EXAMPLE_RECORD = {
    "total_claims": 8,
    "balanced": 3,
    "balanced_pct": 37.5,
    "overpaid": 2,
    "overpaid_pct": 25.0,
    "underpaid": 3,
    "underpaid_pct": 37.5,
    "total_overpaid_amount": Decimal("1234.51"),
    "total_underpaid_amount": Decimal("2710.00"),
    "claim_status_counts": {"Approved": 4, "Pending": 2, "Denied": 2},
    "top_providers": [
        {"provider_name": "Beta", "count": 1, "total_variance": Decimal("1234.50")},
        {
            "provider_name": 'A&B <Care>, "Inc"',
            "count": 1,
            "total_variance": Decimal("0.01"),
        },
        {"provider_name": "Alpha", "count": 2, "total_variance": 0},
        {"provider_name": "Epsilon", "count": 1, "total_variance": 0},
        {"provider_name": "Zeta", "count": 1, "total_variance": -60},
    ],
    "insurance_stats": [
        {
            "insurance_company": "North",
            "count": 3,
            "total_variance": Decimal("1234.50"),
            "avg_variance": 411.5,
        },
        {
            "insurance_company": "East",
            "count": 3,
            "total_variance": Decimal("-59.99"),
            "avg_variance": -59.99 / 3,
        },
        {
            "insurance_company": "South",
            "count": 2,
            "total_variance": -2650,
            "avg_variance": -1325.0,
        },
    ],
}


def parse_html_tables(report_dir):
    """Return the body cell text of each table. Parsing as XML also checks that all tags are balanced."""
    page = ElementTree.fromstring(
        re.sub("<meta [^>]*>", "", concat_part_files(report_dir))
    )
    return [
        [["".join(cell.itertext()) for cell in row] for row in body]
        for body in page.iter("tbody")
    ]


def read_csv_records(csv_dir):
    part_contents = (
        part_file.read_bytes().decode() for part_file in sorted(csv_dir.glob("part-*"))
    )
    return [
        record
        for text in part_contents
        for record in csv.DictReader(io.StringIO(text, newline=""))
    ]


def test_statistics_record_is_all_zeros_for_empty_claims(example):
    claims, invoices = example
    record = statistics_record(summarise(reconcile(claims.limit(0), invoices)))
    assert list(record) == list(EXAMPLE_RECORD)
    assert list(record.values()) == [0] * 9 + [{}, [], []]


def test_statistics_record_handles_high_cardinality_insurers_and_statuses(
    spark, example
):
    column_exprs = (
        f"string(id) AS {name}"
        for name in ("claim_id", "claim_status", "provider_name", "insurance_company")
    )
    claims = spark.range(60_000).selectExpr(
        *column_exprs, "CAST(id AS decimal(18,2)) AS benefit_amount"
    )
    record = statistics_record(materialize(summarise(reconcile(claims, example[1]))))
    insurers = record["insurance_stats"]
    statuses = record["claim_status_counts"]
    assert (record["total_claims"], len(record["top_providers"])) == (60_000, 5)
    assert (len(insurers), insurers[-1]["total_variance"]) == (60_000, -59_999)
    assert (len(statuses), statuses["17"], statuses.get("Approved", 0)) == (
        60_000,
        1,
        0,
    )


def test_reconcile_files_end_to_end_with_reruns(spark, example_files, tmp_path):
    claims_path, invoices_path = example_files
    # Append a deliberately malformed row.
    (tmp_path / "faulty.csv").write_text(
        INVOICES_CSV + "I13,C000001,fee,abc,2024-01-10,Paid,Giro\n"
    )
    output_dir = tmp_path / "out"
    run = reconcile_files(
        spark, claims_path, str(tmp_path / "faulty.csv"), str(output_dir)
    )
    assert run.record() == EXAMPLE_RECORD
    assert (run.rejected_claim_lines, run.rejected_invoice_lines) == (0, 1)
    assert collect_tuples(
        spark.read.parquet(str(output_dir / "rejected_invoices")), "file_name reason"
    ) == [("faulty.csv", "bad transaction_value")]
    summary, statuses, providers, insurers, detail = parse_html_tables(run.report_path)
    assert summary[1] == ["Balanced Claims", "3", "37.5%", ""]
    assert summary[5] == ["Total Underpaid Amount", "", "", "$2,710.00"]
    assert statuses == [
        ["Approved Claims", "4"],
        ["Pending Claims", "2"],
        ["Denied Claims", "2"],
    ]
    assert providers[1] == ['A&B <Care>, "Inc"', "1", "$0.01"]
    assert insurers[1] == ["East", "3", "$-59.99", "$-20.00"]
    assert detail[3][:5] == ["C000004", "P0002", "2024-02-29", "Delta", "South"]
    assert detail[3][5:] == [
        "$3,000.00",
        "$2,500.00",
        "$0.00",
        "Approved",
        "UNDERPAID",
        "$-2,500.00",
    ]

    with pytest.raises(RejectedInputError):
        reconcile_files(
            spark,
            claims_path,
            str(tmp_path / "faulty.csv"),
            str(output_dir),
            strict=True,
        )
    assert parse_html_tables(run.report_path)[4] == detail

    (output_dir / "notes.txt").write_text("keep me")
    float_run = reconcile_files(
        spark, claims_path, invoices_path, str(output_dir), money=DoubleType()
    )
    assert [row[1] for row in parse_html_tables(float_run.report_path)[0][:4]] == [
        "8",
        "2",
        "3",
        "3",
    ]
    assert float_run.rejected_invoice_lines == 0
    assert (output_dir / "notes.txt").exists()


def test_rows_with_duplicate_ids_stay_sorted_across_part_files(sliced_spark, tmp_path):
    rows = [
        (f"C{claim}", f"P{patient}")
        for claim in range(10, 30)
        for patient in range(10, 30)
    ]
    claims = table(sliced_spark, CLAIMS, "claim_id patient_id", *rows)
    reconciled = reconcile(claims, table(sliced_spark, INVOICES, "")).repartition(7)
    detail = parse_html_tables(
        write_report(reconciled, summarise(reconciled), str(tmp_path))
    )[-1]
    assert [tuple(row[:2]) for row in detail] == rows


def test_rerun_overwrites_both_worklists(spark, example, tmp_path):
    reconciled = reconcile(*example)
    write_worklists(reconciled, str(tmp_path))
    overpaid_dir = tmp_path / "worklists" / "reconciliation_status=OVERPAID"
    assert collect_tuples(spark.read.parquet(str(overpaid_dir)), "claim_id") == [
        ("C000002",),
        ("C000007",),
    ]
    rewritten = write_worklists(reconciled.filter("variance < -100"), str(tmp_path))
    assert collect_tuples(rewritten, "claim_id") == [("C000003",), ("C000004",)]
    assert not overpaid_dir.exists()


def test_each_statement_contains_sorted_rows_for_one_insurer(
    sliced_spark, data_dirs, tmp_path
):
    insurer_statements(sliced_spark, data_dirs["sf0.001"], str(tmp_path))
    subtotals = insurer_statements(sliced_spark, data_dirs["odd"], str(tmp_path))
    index = read_csv_records(tmp_path / "index")
    assert len(index) == subtotals.select("insurance_company").distinct().count()
    assert {tmp_path / entry["folder"] for entry in index} == set(
        tmp_path.glob("statements/insurer=*")
    )
    for entry in index:
        records = read_csv_records(tmp_path / entry["folder"])
        assert {record["insurance_company"] for record in records} == {
            entry["insurance_company"]
        }
        sort_keys = [
            key
            for key in (
                (record["provider_name"], record["claim_id"]) for record in records
            )
            if all(key)
        ]
        assert sort_keys == sorted(sort_keys)
