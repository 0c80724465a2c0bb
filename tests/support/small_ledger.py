"""A synthetic test dataset small enough to calculate every expected result by hand.

The variances are +6000 on both rows of C1, -10 on C2, -30 on C3, 0 on C4, null on C10, and -10 on the
claim with a null ID.
"""

from __future__ import annotations

from datetime import UTC, date, datetime

from ledgermatch.schemas import CLAIMS, INVOICES


def day(month: int, day_of_month: int) -> date:
    """Return a date in 2024, the year covered by the export."""
    return date(2024, month, day_of_month)


def moment(month: int, day_of_month: int) -> datetime:
    """Return midnight UTC on a date in 2025, the year covered by the feeds."""
    return datetime(2025, month, day_of_month, tzinfo=UTC)


def _change(
    sequence_number,
    change_type,
    changed_on,
    received_on,
    claim_id,
    benefit=None,
    status=None,
    insurer=None,
) -> tuple:
    return (
        sequence_number,
        change_type,
        moment(*changed_on),
        moment(*received_on),
        claim_id,
        None,
        None,
        None,
        benefit,
        status,
        None,
        insurer,
    )


def _posting(sequence_number, posted_on, invoice_id, claim_id, amount) -> tuple:
    return (
        sequence_number,
        moment(*posted_on),
        moment(*posted_on),
        invoice_id,
        claim_id,
        "fee",
        amount,
        None,
        "Overdue",
    )


def _file_line_rows(file_name: str, *lines: str) -> list[tuple]:
    return [(file_name, line_no, line) for line_no, line in enumerate(lines, 1)]


_CLAIM_LINES = (
    ",".join(CLAIMS.names),
    "C1,P1,2024-10-02,1,1,Approved,Acme,North",
    "",
    "C2,P1,2024,1,1,,,",
)

SMALL_LEDGER = {
    "patients": [
        ("P1", "Ann", 34, "TX", "Basic"),
        ("P2", "Bo", 35, "TX", "Basic"),
        ("P3", "Cy", 91, "NY", "Plus"),
    ],
    "claims": [
        *[("C1", "P1", day(10, 2), 150, 100, "Approved", "Acme", "North")] * 2,
        ("C2", "P1", day(10, 1), 80, 50, "Denied", "ACME ", "North"),
        ("C3", "P2", day(12, 1), 30, 30, "Approved", "Acme", "North"),
        ("C4", "P9", day(11, 30), 20, 20, "Approved", "Acme", "South"),
        ("C10", "P2", day(11, 15), 10, None, None, "Birch", None),
        (None, None, None, None, 10, "Pending", None, "North"),
    ],
    "invoices": [
        ("I1", "C1", "fee", 60, day(10, 10), "Paid"),
        ("I2", "C1", "fee", 60, day(10, 17), "Pending"),
        ("I3", "C1", "fee", -60, day(11, 1), "Paid"),
        ("I4", "C1", "fee", 6040, day(12, 31), "Overdue"),
        *[("I5", "C2", "fee", 20, day(9, 30), "paid")] * 2,
        ("I6", "C4", "fee", 20, day(12, 1), "Paid"),
        ("I6", "C10", "fee", 5, None, "Paid"),
        ("I7", "c-003", "fee", 30, day(12, 5), "Paid"),
        (None, None, None, None, None, None),
    ],
    "claim_changes": [
        _change(1, "update", (1, 10), (1, 10), "C2", 40, "Approved", "North"),
        *[_change(2, "update", (1, 10), (2, 1), "C2", 45, "Approved", "North")] * 2,
        _change(3, "delete", (1, 20), (1, 20), "C3"),
        _change(4, "insert", (2, 5), (2, 5), "C5", 7, "Pending", "South"),
        _change(5, "update", (2, 10), (2, 10), "C2", 45, "Approved", "North"),
        _change(6, "update", (1, 15), (2, 11), "C3", 31, "Pending", "North"),
    ],
    "invoice_feed": [
        _posting(1, (1, 10), "I5", "C2", 45),
        *[_posting(2, (1, 25), "I8", "C5", 9)] * 2,
        _posting(3, (2, 2), "I4", "C3", 6040),
        _posting(4, (2, 3), "I1", "C1", 60),
    ],
    "claim_csv_lines": _file_line_rows("b.csv", *_CLAIM_LINES)
    + _file_line_rows("a.csv", *_CLAIM_LINES),
    "invoice_csv_lines": _file_line_rows("c.csv", ",".join(reversed(INVOICES.names)))
    + _file_line_rows("d.csv", "invoice_id", "I1"),
}
