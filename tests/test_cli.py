"""End-to-end CLI tests, from data generation to the reconciliation report."""

import json

import pytest

from ledgermatch import cli
from ledgermatch.catalog import jobs


@pytest.fixture
def command(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args):
        exit_code = cli.main([str(arg) for arg in args])
        return exit_code, capsys.readouterr()

    return run_cli


def test_generated_files_reconcile_cleanly(command, tmp_path):
    exit_code, captured = command("generate", "--patients", 30, "--output", tmp_path)
    profile = json.loads(captured.out)
    assert (exit_code, profile["patient_rows"]) == (0, 30)
    input_args = ["--claims", tmp_path / "claims", "--invoices", tmp_path / "invoices"]
    exit_code, captured = command(
        "reconcile", *input_args, "--output", tmp_path, "--strict"
    )
    summary = json.loads(captured.out)
    assert (exit_code, summary["total_claims"], len(summary["top_providers"])) == (
        0,
        profile["claim_rows"],
        5,
    )


def test_missing_input_is_reported_without_traceback(command, tmp_path):
    missing_path = tmp_path / "absent"
    exit_code, captured = command(
        "reconcile",
        "--claims",
        missing_path,
        "--invoices",
        missing_path,
        "--output",
        tmp_path,
    )
    assert exit_code == 1 and "does not exist" in captured.err


def test_runs_and_lists_jobs_by_name(command, spark, data_dirs, tmp_path):
    exit_code, _ = command(
        "run",
        "discrepancy_worklists",
        "--data",
        data_dirs["sf0.001"],
        "--output",
        tmp_path,
    )
    assert exit_code == 0
    assert (
        spark.read.parquet(f"{tmp_path}/result").count()
        == spark.read.parquet(f"{tmp_path}/worklists").count()
        > 0
    )
    assert [line.split()[0] for line in command("jobs")[1].out.splitlines()] == list(
        jobs()
    )
