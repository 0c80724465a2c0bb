"""Read delivered CSV files and split them into accepted rows and rejected lines."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ledgermatch.operators.joins import adaptive_lookup_join, union_by_name
from ledgermatch.sources.csv_records import join_quoted_lines
from ledgermatch.sources.csv_rules import validate_headers, parse_lines
from ledgermatch.sources.folders import ALL_FILES, Folder
from ledgermatch.sources.scratch import materialize
from ledgermatch.sources.tables import create_literal_df

# A file too large for one writer may arrive as parts that each start with the header, in folders named
# `part_of=<file name>.<part number>`. A file name that is not a valid folder name is replaced by an
# arbitrary label, and the original name is stored URL-encoded in the folder `part_of=<label>.name`.
PART_PATH_PATTERN = r"/part_of=([^/]*)\.([0-9]+|name)/[^/]+\z"

# Spark skips names that begin with `_` or `.`. This pattern matches those known to contain no data.
METADATA_FILE_PATTERN = re.compile(
    r"\..*\.crc|\.DS_Store|\.spark-staging.*|_(SUCCESS|temporary|spark_metadata|ledgermatch|(started|committed)_.*)"
)
HIDDEN_FILE_REASON = "not read: the name begins with _ or ."


class RejectedInputError(ValueError):
    """Raised when strict validation finds an invalid header, a rejected line or a skipped file."""


@dataclass(frozen=True)
class CsvValidationResult:
    """The result of validating CSV files. Each data record is in exactly one of `accepted` and `rejected`."""

    accepted: DataFrame
    """`file_name` and the declared columns."""

    rejected: DataFrame
    """`file_name`, the raw `line_text` and the `reason`. A skipped file appears as one row with null text."""

    headers: DataFrame
    """`file_name`, `header_state` and `header_problem` of every file."""

    def require_clean(self) -> CsvValidationResult:
        """Return this result if validation passed, otherwise raise `RejectedInputError` describing one failure."""
        invalid_header = (
            self.headers.filter(F.col("header_problem").isNotNull())
            .orderBy("file_name")
            .first()
        )
        if invalid_header:
            raise RejectedInputError(
                f"{invalid_header.file_name}: {invalid_header.header_problem}"
            )
        rejected_line = (
            self.rejected.select("file_name", "reason")
            .orderBy("file_name", "reason")
            .first()
        )
        if rejected_line:
            raise RejectedInputError(
                f"{rejected_line.file_name}: {rejected_line.reason}"
            )
        return self


def read_delivery(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = False
) -> CsvValidationResult:
    """Read the CSV files at `path` (a file, folder or glob) and validate them against `schema`.

    Both LF and CRLF line endings are supported. Each record is one line, unless `multi_line` allows
    line breaks in quoted values, which requires shuffling the lines. Empty files and hidden files
    that Spark skips are reported as unusable.
    """
    lines = read_text_lines(spark.read, path)
    if multi_line:
        lines = join_quoted_lines(lines)
    files = materialize(validate_headers(list_files(lines), schema))
    result = _validate_csv_lines(lines, files, schema)

    visible_files, hidden_files = _list_visible_and_hidden_files(spark, path)
    path_matches = _strip_scheme(F.col("path")) == _strip_scheme(
        _decode_uri(F.col("file_path"))
    )
    file_name = _base_name(F.col("path"))
    empty_files = visible_files.join(files, path_matches, "left_anti").select(
        file_name, F.lit("missing header").alias("reason")
    )
    hidden_files = hidden_files.select(
        file_name, F.lit(HIDDEN_FILE_REASON).alias("reason")
    )
    unusable_files = union_by_name(empty_files, hidden_files).select(
        "file_name", F.lit("unusable"), "reason"
    )
    return CsvValidationResult(
        result.accepted,
        union_by_name(result.rejected, hidden_files),
        result.headers.union(unusable_files),
    )


def read_text_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the raw lines under `path`. Large files are split into blocks and read in parallel."""
    return (
        reader.schema("line_text string")
        .options(**ALL_FILES)
        .text(str(path), lineSep="\n")
        .select("_metadata.file_path", "_metadata.file_block_start", "line_text")
    )


def list_files(lines: DataFrame) -> DataFrame:
    """Return the `file_path`, `header`, `file_name` and `part` of each source file in `lines`."""
    path = F.col("file_path")
    label, part = (F.regexp_extract(path, PART_PATH_PATTERN, group) for group in (1, 2))
    name_from_path = _decode_uri(F.when(part == "", _base_name(path)).otherwise(label))
    original_name = F.max(F.when(part == "name", F.url_decode("header"))).over(
        Window.partitionBy(name_from_path)
    )
    return (
        lines.filter(F.col("file_block_start") == 0)
        .withColumn(
            "_place",
            (
                F.col("place")
                if "place" in lines.columns
                else F.monotonically_increasing_id()
            ),
        )
        .groupBy("file_path")
        .agg(F.min_by("line_text", "_place").alias("header"))
        .withColumn("file_name", F.coalesce(original_name, name_from_path))
        .filter(part != "name")
        .withColumn("part", F.coalesce(part.try_cast("long"), F.lit(0)))
    )


def validate_csv_lines(
    lines: DataFrame, files: DataFrame, schema: StructType
) -> CsvValidationResult:
    """Parse the lines of `files` once and split them into accepted and rejected records.

    The lines are not shuffled unless there are too many files to broadcast their headers.
    """
    return _validate_csv_lines(
        lines, materialize(validate_headers(files, schema)), schema
    )


def _validate_csv_lines(
    lines: DataFrame, files: DataFrame, schema: StructType
) -> CsvValidationResult:
    is_valid = F.col("reason").isNull()
    lines_with_headers = adaptive_lookup_join(
        lines, files.drop("header_state", "part"), ["file_path"], "inner"
    )
    parsed = materialize(
        parse_lines(lines_with_headers, schema).select(
            "file_name",
            "reason",
            "record",
            F.when(~is_valid, F.col("line_text")).alias("line_text"),
            F.when(F.col("line_text") == F.col("header"), F.col("file_path")).alias(
                "header_of"
            ),
        )
    )
    rejected = parsed.filter(~is_valid).select(
        "file_name", "line_text", "reason", "header_of"
    )
    # One of the lines matching a file's header is the header itself, so only the duplicates are rejected.
    header_counts = (
        rejected.dropna(subset=["header_of"])
        .groupBy(*rejected.columns)
        .count()
        .filter(F.col("count") > 1)
    )
    repeated_headers = header_counts.withColumn(
        "count", F.explode(F.sequence(F.lit(2), "count"))
    )
    return CsvValidationResult(
        accepted=parsed.filter(is_valid).select("file_name", "record.*"),
        rejected=union_by_name(
            rejected.filter(F.col("header_of").isNull()), repeated_headers
        ).drop("header_of", "count"),
        headers=files.select("file_name", "header_state", "header_problem").distinct(),
    )


def _list_visible_and_hidden_files(spark: SparkSession, path: str) -> list[DataFrame]:
    """List the data files at `path`, split into those Spark reads and those it skips as hidden."""
    folder = Folder(spark, path)
    visible_files = []
    hidden_files = []
    for file_path, components in folder.walk():
        hidden_names = [
            name
            for name in components or [file_path.rpartition("/")[2]]
            if re.match(r"\.|_[^=]*$", name)
        ]
        if not any(map(METADATA_FILE_PATTERN.fullmatch, hidden_names)):
            (hidden_files if hidden_names else visible_files).append((file_path,))
    return [
        create_literal_df(spark, paths, "path string")
        for paths in (visible_files, hidden_files)
    ]


def _base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1).alias("file_name")


def _decode_uri(uri: Column) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _strip_scheme(path: Column) -> Column:
    return F.regexp_replace(path, r"\A[^/]*:/+", "")
