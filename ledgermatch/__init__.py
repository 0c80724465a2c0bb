"""Reconciliation of insurance claims with the invoices booked against them, on Apache Spark."""

from ledgermatch.operators.reconcile import claim_balances, reconcile
from ledgermatch.plans.reporting.files_to_report import (
    ReconciliationRun,
    reconcile_files,
)
from ledgermatch.plans.reporting.html_report import write_report
from ledgermatch.plans.reporting.statistics import statistics_record, summarise
from ledgermatch.plans.synthetic.dataset import write_dataset
from ledgermatch.schemas import CLAIMS, INVOICES, PATIENTS, MissingColumnError
from ledgermatch.session import build_session
from ledgermatch.sources.csv_delivery import RejectedInputError, read_delivery

__all__ = [
    "CLAIMS",
    "INVOICES",
    "PATIENTS",
    "MissingColumnError",
    "ReconciliationRun",
    "RejectedInputError",
    "build_session",
    "claim_balances",
    "read_delivery",
    "reconcile",
    "reconcile_files",
    "statistics_record",
    "summarise",
    "write_dataset",
    "write_report",
]
