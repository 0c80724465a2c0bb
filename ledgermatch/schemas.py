"""Table schemas, monetary types and categorical values used by the business logic."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)

# Outcomes of comparing a claim's invoiced total with its benefit.
BALANCED, OVERPAID, UNDERPAID = RECONCILIATION_STATUSES = (
    "BALANCED",
    "OVERPAID",
    "UNDERPAID",
)

# Documented values of the categorical columns, and the documented range of patient ages.
APPROVED, PENDING, DENIED = CLAIM_STATUSES = ("Approved", "Pending", "Denied")
PAID, UNPAID, OVERDUE = PAYMENT_STATUSES = ("Paid", "Pending", "Overdue")
BILL_TYPES = ("fee", "procedure payment")
YOUNGEST_AGE, OLDEST_AGE = 18, 90

# Date of the claims export; the default wherever a job needs an as-of date.
EXPORT_DATE = date(2024, 12, 31)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PATIENTS = build_schema(
    patient_id=StringType(),
    name=StringType(),
    age=IntegerType(),
    state=StringType(),
    insurance_plan=StringType(),
)

CLAIMS = build_schema(
    claim_id=StringType(),
    patient_id=StringType(),
    date_of_service=DateType(),
    charges_amount=MONEY,
    benefit_amount=MONEY,
    claim_status=StringType(),
    provider_name=StringType(),
    insurance_company=StringType(),
)

INVOICES = build_schema(
    invoice_id=StringType(),
    claim_id=StringType(),
    type_of_bill=StringType(),
    transaction_value=MONEY,
    invoice_date=DateType(),
    payment_status=StringType(),
    payment_method=StringType(),
)

CLAIM_CHANGES = build_schema(
    change_id=LongType(),
    change_type=StringType(),
    changed_at=TimestampType(),
    received_at=TimestampType(),
    **{field.name: field.dataType for field in CLAIMS},
)

INVOICE_FEED = build_schema(
    posting_id=LongType(),
    posted_at=TimestampType(),
    received_at=TimestampType(),
    **{field.name: field.dataType for field in INVOICES},
)

# Columns of a reconciled claim, in display order.
DETAIL_COLUMNS = (
    "claim_id",
    "patient_id",
    "date_of_service",
    "provider_name",
    "insurance_company",
    "charges_amount",
    "benefit_amount",
    "total_transaction_value",
    "claim_status",
    "reconciliation_status",
    "variance",
)


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


def require_columns(
    df: DataFrame, required_cols: Iterable[str], input_name: str
) -> None:
    """Fail fast with a `MissingColumnError` listing any required columns missing from `df`."""
    actual_cols = set(df.columns)
    missing = [name for name in required_cols if name not in actual_cols]
    if missing:
        raise MissingColumnError(
            f"missing column in {input_name}: {', '.join(missing)}"
        )


def with_money_type(schema: StructType, money_type: DataType) -> StructType:
    """Return `schema` with its `MONEY` columns typed as `money_type`, such as a double or a higher-scale decimal."""
    return build_schema(
        **{f.name: money_type if f.dataType == MONEY else f.dataType for f in schema}
    )
