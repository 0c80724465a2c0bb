"""Tests for CSV ingestion and lossless CSV export. The malformed lines are synthetic."""

import gzip
import re
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DateType, DecimalType, StringType

from ledgermatch import CLAIMS, PATIENTS, RejectedInputError, read_delivery
from ledgermatch.catalog import load_sql_definition
from ledgermatch.plans.intake.csv_export import export_tables_csv
from ledgermatch.plans.intake.csv_load import load_csv
from ledgermatch.schemas import MONEY, build_schema, with_money_type
from ledgermatch.sources import csv_delivery, csv_records
from ledgermatch.sources.csv_tables import write_csv
from ledgermatch.sources.line_archive import restore_files
from ledgermatch.sources.scratch import materialize
from ledgermatch.sources.tables import create_literal_df, read_table
from tests.support.rows import concat_part_files, sort_rows, collect_tuples
from tests.support.shuffles import count_shuffled_rows

SCHEMA = build_schema(name=StringType(), amount=MONEY, day=DateType())
HEADER = "name,amount,day"

VALID_LINES = {
    "a,1.005,2024-02-29": ("a", Decimal("1.01"), date(2024, 2, 29)),
    "b,-1.005,": ("b", Decimal("-1.01"), None),
    f"c,1.004{'9' * 50},0001-01-01": ("c", Decimal("1.00"), date(1, 1, 1)),
    '"d, ""x""",999999999999999.995,""': ('d, "x"', Decimal(10**15), None),
    ' e\r ,"007",\r': (" e\r ", Decimal(7), None),
    '"",,': (None, None, None),
}
INVALID_LINES = {
    'a,"1,000.50",': "bad amount",
    "a,NaN,": "bad amount",
    "a, 5,": "bad amount",
    "a,1234567890123456,": "bad amount",
    "a,1,2024": "bad day",
    "a,1,2023-02-29": "bad day",
    "a,1,2024-01-02\r\r": "bad day",
    "a,1": "expected 3 fields, found 2",
    "a,1,,": "expected 3 fields, found 4",
    " ": "expected 3 fields, found 1",
    '"a,1,': "stray or unclosed quote",
    'a"b,1,': "stray or unclosed quote",
    '"a"b,1,': "stray or unclosed quote",
    HEADER: "repeated header",
}


def write_input_files(directory, **files):
    directory.mkdir(exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_bytes("\n".join(lines).encode())
    return str(directory)


def test_each_line_is_accepted_or_rejected_with_reason(spark, tmp_path):
    path = write_input_files(
        tmp_path, f=[HEADER, "", *VALID_LINES, "\r", *INVALID_LINES]
    )
    delivery = read_delivery(spark, path, SCHEMA)
    assert collect_tuples(delivery.accepted, "name amount day") == sort_rows(
        VALID_LINES.values()
    )
    assert collect_tuples(delivery.rejected) == sort_rows(
        ("f", line, reason) for line, reason in INVALID_LINES.items()
    )


def test_columns_are_mapped_by_header_per_file(spark, tmp_path):
    files = {
        "marked": [f"\ufeff{HEADER}\r", "a,1,\r"],
        "mixed up+1%": ['note,day,"amount",name', "x,,2,b"],
        "lacking": ["name,amt", "c,3"],
        "twice": [f"{HEADER},day", "d,4,,"],
        "broken": [f'"{HEADER}', "e,5,"],
        "late": ["", HEADER],
    }
    delivery = read_delivery(spark, write_input_files(tmp_path, **files), SCHEMA)
    assert collect_tuples(delivery.accepted) == [
        ("marked", "a", 1, None),
        ("mixed up+1%", "b", 2, None),
    ]
    assert collect_tuples(delivery.rejected) == [
        ("broken", "e,5,", "malformed header"),
        ("lacking", "c,3", "header lacks amount, day"),
        ("late", HEADER, "missing header"),
        ("twice", "d,4,,", "header repeats day"),
    ]


def test_reads_multi_partition_and_compressed_files(session_with, tmp_path):
    lines = ["day,amount,name", *(f",{n},row" for n in range(3000))]
    path = write_input_files(tmp_path, large=lines)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    delivery = read_delivery(
        session_with({"spark.sql.files.maxPartitionBytes": "4k"}), path, SCHEMA
    )
    expected = [(name, n) for name in ("large", "packed.csv.gz") for n in range(3000)]
    assert collect_tuples(delivery.accepted, "file_name amount") == expected
    assert delivery.rejected.isEmpty()


def test_rejects_non_utf8_lines(spark, tmp_path):
    (tmp_path / "f").write_bytes(f"{HEADER}\nÄrzte,1,\nplain,2,".encode("latin-1"))
    delivery = read_delivery(spark, tmp_path, SCHEMA)
    assert (
        collect_tuples(delivery.accepted, "name"),
        collect_tuples(delivery.rejected, "reason"),
    ) == ([("plain",)], [("not UTF-8",)])


def test_multi_line_mode_allows_newlines_in_quoted_fields(spark, tmp_path):
    path = write_input_files(
        tmp_path,
        f=["day,name,note,amount", ',"two', 'lines",,1.005', ', x ,,"1,000.50"'],
    )
    delivery = read_delivery(spark, path, SCHEMA, multi_line=True)
    assert collect_tuples(delivery.accepted) == [
        ("f", "two\nlines", Decimal("1.01"), None)
    ]
    assert collect_tuples(delivery.rejected) == [
        ("f", ', x ,,"1,000.50"', "bad amount")
    ]
    with pytest.raises(RejectedInputError, match="header lacks patient_id, age"):
        read_delivery(spark, path, PATIENTS, multi_line=True).require_clean()


@pytest.mark.parametrize("line_ending", ["\n", "\r\n"])
def test_malformed_records_do_not_affect_adjacent_records(
    spark, sliced_spark, tmp_path, line_ending
):
    valid_records = {
        f'"a\n\n""b"",\r\n{HEADER}\n",1,': f'a\n\n"b",\r\n{HEADER}\n',
        "plain,2,": "plain",
        '"c",3,': "c",
    }
    invalid_records = {
        '"short\nrecord",1': "expected 3 fields, found 2",
        '"long\n",1,,"\nrecord"': "expected 3 fields, found 4",
        'st"ray,1,': "stray or unclosed quote",
        '"unclosed,1,': "stray or unclosed quote",
    }
    first, *rest = valid_records
    records = [
        HEADER,
        *(
            record
            for invalid_record in invalid_records
            for record in (first, invalid_record, *rest)
        ),
    ]
    (tmp_path / "f").write_bytes(
        "".join(record + line_ending for record in records).encode()
    )
    delivery = read_delivery(
        spark if line_ending == "\n" else sliced_spark,
        tmp_path,
        SCHEMA,
        multi_line=True,
    )
    assert collect_tuples(delivery.accepted, "name") == sort_rows(
        (name,) for name in valid_records.values() for _ in invalid_records
    )
    assert collect_tuples(delivery.rejected) == sort_rows(
        ("f", raw + line_ending[:-1], reason) for raw, reason in invalid_records.items()
    )


@pytest.mark.parametrize("name", ['"on\nthree\nlines"', "unquoted"])
def test_large_file_lines_are_shuffled_once(spark, tmp_path, name):
    records = [f"{name},{n}," for n in range(12_000)]
    path = write_input_files(tmp_path, f=[HEADER, *records])
    amounts = []

    def load_amounts():
        amounts.extend(
            collect_tuples(
                read_delivery(spark, path, SCHEMA, multi_line=True).accepted, "amount"
            )
        )

    assert (
        0
        < count_shuffled_rows(spark, load_amounts)
        < 1.1 * len("\n".join(records).splitlines())
    )
    assert amounts == [(n,) for n in range(len(records))]


@pytest.mark.parametrize("stretch_bits", [0, 2, 12])
def test_records_can_span_chunks_and_input_splits(
    session_with, tmp_path, monkeypatch, stretch_bits
):
    monkeypatch.setattr(csv_records, "STRETCH_BITS", stretch_bits)
    names = ["\n", "a\n", "\n\nb", 'c,"\n"\n,', "long\n" * 100, "d\n,", "one line"]
    valid_records = {'"' + name.replace('"', '""') + '",1,': name for name in names} | {
        "plain,2,": "plain"
    }
    # The quote in the last line is not a valid closing quote, so these three lines do not form one record.
    unclosed_lines = ['"unclosed,1,', "between,3,", 'st"ray,1,']
    records = [
        record
        for offset in range(5)
        for record in (*valid_records, *["plain,2,"] * offset, *unclosed_lines)
    ]
    path = write_input_files(
        tmp_path, **{file: [HEADER, *records, *unclosed_lines[:2]] for file in "fg"}
    )
    delivery = read_delivery(
        session_with({"spark.sql.files.maxPartitionBytes": "300"}),
        path,
        SCHEMA,
        multi_line=True,
    )
    accepted = [*valid_records.values()] * 5 + ["plain"] * 10 + ["between"] * 6
    rejected = [unclosed_lines[0]] * 6 + [unclosed_lines[2]] * 5
    assert collect_tuples(delivery.accepted, "file_name name") == sort_rows(
        (file, name) for file in "fg" for name in accepted
    )
    assert collect_tuples(delivery.rejected, "file_name line_text") == sort_rows(
        (file, raw) for file in "fg" for raw in rejected
    )


def test_reports_empty_and_hidden_files(spark, tmp_path):
    path = write_input_files(
        tmp_path,
        **{
            "a b": [HEADER, "a,1,"],
            "_b.csv": [HEADER, "b,2,"],
            "void": [],
            "_SUCCESS": [],
        },
    )
    delivery = read_delivery(spark, path, SCHEMA)
    assert collect_tuples(delivery.rejected) == [
        ("_b.csv", None, csv_delivery.HIDDEN_FILE_REASON)
    ]
    assert collect_tuples(delivery.headers) == [
        ("_b.csv", "unusable", csv_delivery.HIDDEN_FILE_REASON),
        ("a b", "standard", None),
        ("void", "unusable", "missing header"),
    ]
    with pytest.raises(RejectedInputError, match="_b.csv: not read"):
        delivery.require_clean()


def test_parser_codegen_stays_under_jit_method_size_limit(
    session_with, example_files, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain("codegen")
        return materialize(df)

    monkeypatch.setattr(csv_delivery, "materialize", explain_and_materialize)
    read_delivery(
        session_with({"spark.sql.adaptive.enabled": "false"}), example_files[0], CLAIMS
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_parses_very_long_quoted_values(spark, tmp_path):
    path = write_input_files(tmp_path, f=[HEADER, '"' + 'x,""' * 100_000 + '",1,'])
    assert read_delivery(spark, path, SCHEMA).accepted.first().name == 'x,"' * 100_000


def test_parses_custom_decimal_and_integer_types(spark, tmp_path):
    high_precision_schema = with_money_type(SCHEMA, DecimalType(20, 4))
    amounts = read_delivery(
        spark,
        write_input_files(tmp_path / "a", f=[HEADER, "a,1.005,"]),
        high_precision_schema,
    )
    assert amounts.accepted.first().amount == Decimal("1.005")
    path = write_input_files(
        tmp_path / "b", f=[",".join(PATIENTS.names), "P1,A,40,,", "P2,B,4.5,,"]
    )
    patients = read_delivery(spark, path, PATIENTS)
    assert (
        collect_tuples(patients.accepted, "age"),
        collect_tuples(patients.rejected, "reason"),
    ) == ([(40,)], [("bad age",)])


def test_large_archived_file_is_restored_in_parts(spark, tmp_path):
    lines = [
        ("a b/ü.csv", n, HEADER if n == 1 else f"row,{n},") for n in range(25, 0, -1)
    ]
    archive_df = create_literal_df(
        spark, lines, "file_name string, line_no bigint, line_text string"
    )
    restore_files(archive_df, tmp_path / "in", lines_per_part=10)
    parts = sorted(tmp_path.glob("in/part_of=*.[0-9]"))
    assert [concat_part_files(part).splitlines()[:2] for part in parts] == [
        [HEADER, f"row,{n},"] for n in (2, 11, 21)
    ]
    delivery = read_delivery(spark, tmp_path / "in", SCHEMA)
    assert collect_tuples(delivery.accepted, "file_name amount") == [
        ("a b/ü.csv", n) for n in range(2, 26)
    ]
    assert delivery.rejected.isEmpty()


def test_load_quarantines_invalid_rows_or_fails_in_strict_mode(spark, tmp_path):
    path = write_input_files(tmp_path / "in", f=[HEADER, "a,1,", "b,abc,"])
    output_dir = tmp_path / "out"
    with pytest.raises(RejectedInputError, match="f: bad amount"):
        load_csv(spark, path, SCHEMA, str(output_dir), strict=True)
    with pytest.raises(RejectedInputError, match="g: header lacks day"):
        load_csv(
            spark,
            write_input_files(tmp_path / "bare", g=["name,amount"]),
            SCHEMA,
            str(output_dir),
            strict=True,
        )
    assert not output_dir.exists()
    assert collect_tuples(load_csv(spark, path, SCHEMA, str(output_dir))) == [
        ("f", "a", 1, None)
    ]
    assert collect_tuples(spark.read.parquet(str(output_dir / "rejected"))) == [
        ("f", "b,abc,", "bad amount")
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    texts=st.lists(st.none() | st.text(' ,"\\\n\r\t#\0\ufeffaß\U0001f600'), min_size=20)
)
@example(texts=["", None, " x ", '"', "\r\n", "a\\", "#c", "null", '"\0'])
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, texts):
    df = create_literal_df(
        spark,
        [(text, n, text) for n, text in enumerate(texts)],
        "a string, n int, b string",
    )
    assert collect_tuples(
        write_csv(df, str(tmp_path_factory.mktemp("csv")), "t", quote_empty_text=True)
    ) == collect_tuples(df)


def test_export_is_lossless_and_overwrites_only_its_own_directories(
    spark, data_dirs, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep me")
    export_tables_csv(spark, data_dirs["sf0.001"], str(tmp_path))
    export_tables_csv(spark, data_dirs["odd"], str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
    for name in ("patients", "claims", "invoices"):
        original = read_table(spark, data_dirs["odd"], name)
        assert concat_part_files(tmp_path / name).startswith(
            ",".join(original.columns) + "\n"
        )
        reloaded = read_delivery(
            spark, tmp_path / name, original.schema, multi_line=True
        ).require_clean()
        assert collect_tuples(reloaded.accepted.drop("file_name")) == collect_tuples(
            original.replace("", None)
        )


def test_export_does_not_overwrite_unmanaged_directory(spark, data_dirs, tmp_path):
    write_input_files(tmp_path / "patients", precious=["data"])
    with pytest.raises(FileExistsError, match="patients"):
        export_tables_csv(spark, data_dirs["odd"], str(tmp_path))
    assert (tmp_path / "patients" / "precious").read_text() == "data"
