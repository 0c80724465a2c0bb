"""A small synthetic test dataset that is far dirtier than real data.

Values are sampled from small pools, so ties, duplicates, nulls and boundary cases are common. The
data is also skewed: one claim ID, provider and invoice ID each account for a large share of the rows.
"""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgermatch.schemas import CLAIM_CHANGES, CLAIMS, INVOICE_FEED, INVOICES, PATIENTS

LINES_SCHEMA = pa.schema(
    {"file_name": pa.string(), "line_no": pa.int64(), "line_text": pa.string()}
)
SCHEMAS = {
    "patients": to_arrow_schema(PATIENTS),
    "claims": to_arrow_schema(CLAIMS),
    "invoices": to_arrow_schema(INVOICES),
    "claim_changes": to_arrow_schema(CLAIM_CHANGES),
    "invoice_feed": to_arrow_schema(INVOICE_FEED),
    "claim_csv_lines": LINES_SCHEMA,
    "invoice_csv_lines": LINES_SCHEMA,
    "orders": pa.schema({"o_orderkey": pa.int64(), "o_totalprice": pa.float64()}),
    "lineitem": pa.schema({"l_orderkey": pa.int64(), "l_extendedprice": pa.float64()}),
}

EDGE_CASE_IDS = [None, "", "c7", " C8 ", "9", "C-0010", "C000", "C\U0001f600", "CＡ"]
PROVIDERS = [
    None,
    "",
    " ",
    "Acme",
    "Acme",
    "ACME ",
    "Acme\t",
    'A&B <"x">, Inc',
    "Two\nLines\r",
    "Ärzte",
    "診療所",
    "P3",
]
INSURERS = [None, "", "North", "North", "North", "north", "North ", "S/outh=%", "Møll"]
NAMES = [
    None,
    "",
    "Ann Lee",
    "ANN  LEE ",
    "Anne Lee",
    "Anne Le",
    "Ann Lée",
    "Bo",
    "B",
    "Ob",
    "\U0001f600o",
    "Kim Vu",
]
AMOUNTS = [
    None,
    "0",
    "0.01",
    "1",
    "10",
    "10",
    "20",
    "30",
    "50",
    "100",
    "100",
    "-10",
    "-20",
    "1000",
    "5000",
    "25000.55",
]
PRICES = [
    None,
    0.0,
    1.005,
    -1.005,
    2.675,
    0.1,
    0.2,
    0.3,
    1e-9,
    1e15,
    123456789012.345,
    float("nan"),
    float("-inf"),
]
AMOUNT_TEXTS = [
    "",
    "10",
    "10.005",
    "-0.004",
    "20.00",
    "-20",
    "30.1234567890",
    "007",
] * 4 + [*("1,000.50", "NaN", "1e3", "+5", " 5", "5.", ".5", "1234567890123456", "١٢")]
DATE_TEXTS = ["", "2024-02-29", "2023-12-31"] * 8 + [
    "2023-02-29",
    "2024",
    "2024-1-2",
    "0000-01-01",
    "2024-01-02 x",
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as three Parquet files. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        (data_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            records = [
                dict(zip(schema.names, row)) for row in tables.get(name, [])[part::3]
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                data_dir / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(data_dir)


class EdgeCaseTables:
    """Seeded generator of edge-case rows for every table."""

    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def build(self) -> dict[str, list[tuple]]:
        pick = self._pick
        ages = [None, -1, 17, 18, 19, 20, 21, 34, 35, 64, 65, 90, 91, 2**31 - 1]
        return {
            "patients": [
                (
                    f"P{n}",
                    pick(NAMES),
                    pick(ages),
                    pick([None, "TX", "TX", "TX", "tx"]),
                    pick([None, "Basic", "Plus"]),
                )
                for n in range(3, 120)
            ],
            "claims": self._with_repeats([self._claim() for _ in range(500)]),
            "invoices": self._with_repeats([self._invoice() for _ in range(1200)]),
            "claim_changes": self._with_repeats([self._change(n) for n in range(400)]),
            "invoice_feed": self._with_repeats([self._posting(n) for n in range(700)]),
            "claim_csv_lines": self._files(CLAIMS.names, self._claim),
            "invoice_csv_lines": self._files(INVOICES.names, self._invoice),
            "orders": [(n, pick(PRICES)) for n in range(60)],
            "lineitem": [(pick(range(5, 70)), pick(PRICES)) for _ in range(120)],
        }

    def _claim_id(self) -> str | None:
        return self._pick(
            [
                self._pick(EDGE_CASE_IDS),
                "C1",
                "C1",
                "C1",
                *(f"C{self._pick(range(260))}" for _ in range(6)),
            ]
        )

    def _amount(self) -> Decimal | None:
        text = self._pick(AMOUNTS)
        return text and Decimal(text)

    def _date(self) -> date | None:
        days_back = self._pick(
            [
                -40,
                -1,
                0,
                3,
                4,
                7,
                8,
                30,
                31,
                60,
                61,
                90,
                91,
                200,
                203,
                206,
                300,
                370,
                420,
            ]
        )
        return self._pick(
            [None, date(1970, 1, 1), *[date(2024, 12, 31) - timedelta(days_back)] * 14]
        )

    def _claim(self) -> tuple:
        pick = self._pick
        status = pick(
            [None, "", "Approved", "Approved", "approved", "Pending", "Denied", "<b>"]
        )
        patient_id = pick(
            [None, "P3", "P3", *(f"P{pick(range(25))}" for _ in range(5))]
        )
        amounts = self._amount(), self._amount()
        return (
            self._claim_id(),
            patient_id,
            self._date(),
            *amounts,
            status,
            pick(PROVIDERS),
            pick(INSURERS),
        )

    def _invoice(self) -> tuple:
        pick = self._pick
        invoice_id = pick(
            [None, "I1", "I1", *(f"I{pick(range(1500))}" for _ in range(9))]
        )
        status = pick([None, "Paid", "Paid", "paid", "Pending", "Overdue"])
        method = pick([None, "", "Card", "Giro, X"])
        bill_type = pick([None, "fee", "procedure payment", "Fee"])
        return (
            invoice_id,
            self._claim_id(),
            bill_type,
            self._amount(),
            self._date(),
            status,
            method,
        )

    def _times(self) -> tuple[datetime, datetime]:
        """Return a message's event time and arrival time, often exactly on a boundary."""
        offset = timedelta(
            days=self._pick(range(0, 91, 6)), microseconds=self._pick([0, 0, 1, -1])
        )
        delay = timedelta(
            days=self._pick([0, 0, 0, 1, 25]), microseconds=self._pick([0, 1])
        )
        event_time = datetime(2025, 1, 2, tzinfo=UTC) + offset
        return event_time, event_time + delay

    def _change(self, sequence_number: int) -> tuple:
        change_type = self._pick(["insert", "update", "update", "delete", "DELETE"])
        claim_id, *rest = self._claim()
        return (
            sequence_number,
            change_type,
            *self._times(),
            claim_id or "C2",
            *([None] * 7 if change_type == "delete" else rest),
        )

    def _posting(self, sequence_number: int) -> tuple:
        invoice_id, *rest = self._invoice()
        return sequence_number, *self._times(), invoice_id or "I2", *rest

    def _with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows = (
            rows
            + self._random.sample(rows, len(rows) // 10)
            + [rows[0]] * (len(rows) // 5)
        )
        return self._random.sample(rows, len(rows))

    def _files(self, columns: list[str], make_record) -> list[tuple]:
        """Generate the lines of deliberately corrupted CSV files, covering every header variant."""
        headers = {
            "plain.csv": columns,
            "back to front+ü%.csv": columns[::-1],
            "extra.csv": ["remark", *columns, "remark"],
            "lacking.csv": [*columns[:3], "amt", *columns[4:]],
            "twice.csv": [*columns, columns[0]],
        }
        files = {
            name: [",".join(header)]
            + [self._line(header, dict(zip(columns, make_record()))) for _ in range(60)]
            for name, header in headers.items()
        }
        header, *body = files["plain.csv"]
        files["copy.csv"] = files["plain.csv"]
        files["windows.csv"] = [f"{line}\r" for line in (f"\ufeff{header}", *body)]
        files["_header_only.csv"] = ['"' + header.replace(",", '","') + '"']
        files["malformed.csv"] = [f'"{header}', *body[:5]]
        files["blank_first.csv"] = ["", header, *body[:5]]
        lines = [
            (name, line_no, line)
            for name, content in files.items()
            for line_no, line in enumerate(content, 1)
        ]
        return lines + [
            ("headless.csv", line_no, line)
            for line_no, line in enumerate([header, *body[:5]], 2)
        ]

    def _line(self, header: list[str], record: dict) -> str:
        fields = []
        for name in header:
            pool = (
                AMOUNT_TEXTS
                if name.endswith(("amount", "value"))
                else DATE_TEXTS if "date" in name else None
            )
            text = (
                self._pick(pool)
                if pool
                else (record.get(name) or "").replace("\n", " ")
            )
            needs_quotes = "," in text or '"' in text or self._random.random() < 0.1
            fields.append('"' + text.replace('"', '""') + '"' if needs_quotes else text)
        line = ",".join(fields)
        return self._pick(
            [line] * 30
            + [
                "",
                " ",
                ",".join(header),
                line[:-9],
                f"{line},x",
                f'"{line}',
                f'x"{line}',
            ]
        )
