"""Command-line interface: reconcile CSV files, generate a dataset, or run a job on a data directory."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql.types import DoubleType

from ledgermatch.catalog import jobs
from ledgermatch.functions.draws import SEED
from ledgermatch.plans.reporting.files_to_report import reconcile_files
from ledgermatch.plans.synthetic.dataset import write_dataset
from ledgermatch.schemas import EXPORT_DATE, MONEY, MissingColumnError
from ledgermatch.session import build_session
from ledgermatch.sources.csv_delivery import RejectedInputError
from ledgermatch.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return the exit code."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (
        RejectedInputError,
        MissingColumnError,
        FileExistsError,
        AnalysisException,
    ) as error:
        print(f"ledgermatch: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ledgermatch",
        description="Reconcile insurance claims with their invoices.",
    )
    subparsers = parser.add_subparsers(required=True)

    reconcile = subparsers.add_parser(
        "reconcile", help="reconcile CSV files and write the HTML report"
    )
    reconcile.add_argument(
        "--claims", required=True, help="a claims CSV file, or a folder or glob of them"
    )
    reconcile.add_argument(
        "--invoices",
        required=True,
        help="an invoices CSV file, or a folder or glob of them",
    )
    reconcile.add_argument(
        "--output", required=True, help="the folder for the report and the tables"
    )
    reconcile.add_argument(
        "--strict",
        action="store_true",
        help="stop at a bad line instead of setting it aside",
    )
    reconcile.add_argument(
        "--float-money",
        action="store_true",
        help="compare doubles instead of exact cents",
    )
    reconcile.add_argument(
        "--multi-line", action="store_true", help="let quoted values hold line feeds"
    )
    reconcile.set_defaults(command=_reconcile)

    generate = subparsers.add_parser(
        "generate", help="write synthetic patients, claims and invoices as CSV"
    )
    generate.add_argument(
        "--output", required=True, help="the folder for the three tables"
    )
    generate.add_argument(
        "--patients",
        type=int,
        default=200,
        help="how many patients (default: %(default)s)",
    )
    generate.add_argument(
        "--seed", type=int, default=SEED, help="the same seed gives the same rows"
    )
    generate.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=EXPORT_DATE,
        help="the latest date of service",
    )
    generate.set_defaults(command=_generate)

    run = subparsers.add_parser("run", help="run one job on a folder of Parquet tables")
    run.add_argument(
        "job",
        choices=sorted(jobs()),
        metavar="job",
        help="a name from `ledgermatch jobs`",
    )
    run.add_argument(
        "--data",
        required=True,
        help="the folder that holds claims.parquet and the other tables",
    )
    run.add_argument(
        "--output",
        required=True,
        help="this job's own folder; the result goes to `result` in it",
    )
    run.set_defaults(command=_run)

    subparsers.add_parser(
        "jobs", help="list the jobs and what each is for"
    ).set_defaults(command=_list_jobs)
    return parser


def _reconcile(options: argparse.Namespace) -> None:
    run = reconcile_files(
        build_session(),
        options.claims,
        options.invoices,
        options.output,
        strict=options.strict,
        money=DoubleType() if options.float_money else MONEY,
        multi_line=options.multi_line,
    )
    extra_fields = ("rejected_claim_lines", "rejected_invoice_lines", "report_path")
    _print_json(run.record() | {name: getattr(run, name) for name in extra_fields})


def _generate(options: argparse.Namespace) -> None:
    _print_json(
        write_dataset(
            build_session(),
            options.patients,
            options.output,
            options.seed,
            options.as_of,
        ).profile
    )


def _run(options: argparse.Namespace) -> None:
    job = jobs()[options.job]
    job_kwargs = (
        {"output_dir": options.output}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    write_table(
        job(build_session(), options.data, **job_kwargs), options.output, "result"
    ).show()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _print_json(record: dict[str, Any]) -> None:
    sys.stdout.writelines(_iter_json_chunks(record, "\n"))
    print()


def _iter_json_chunks(value: Any, newline_indent: str) -> Iterator[str]:
    """Yield `value` as chunks of indented JSON, so long lists are never fully materialized in memory."""
    if isinstance(value, Mapping):
        brackets = "{}"
        entries = (
            (f"{json.dumps('null' if key is None else key)}: ", item)
            for key, item in value.items()
        )
    elif isinstance(value, Sequence) and not isinstance(value, str):
        brackets = "[]"
        entries = (("", item) for item in value)
    else:
        yield json.dumps(value, default=str)
        return
    yield brackets[0]
    for index, (key_prefix, item) in enumerate(entries):
        yield f"{',' if index else ''}{newline_indent}  {key_prefix}"
        yield from _iter_json_chunks(item, f"{newline_indent}  ")
    yield newline_indent + brackets[1]
