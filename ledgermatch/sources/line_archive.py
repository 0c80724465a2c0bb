"""Restore delivered files from an archive table with columns `file_name`, `line_no` and `line_text`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.functions.text import coalesce_empty
from ledgermatch.operators.joins import union_by_name
from ledgermatch.sources.scratch import new_scratch_path
from ledgermatch.sources.tables import read_table

LINES_PER_PART = 100_000

# Names that are valid on any file system. All other names are replaced by their hash.
SAFE_NAME_PATTERN = r"\A[A-Za-z0-9._-]{1,60}\z"


def restore_files(
    lines: DataFrame,
    path: str,
    lines_per_part: int = LINES_PER_PART,
    **partition_exprs: Column,
) -> None:
    """Write the archived files under the new folder `path`, in the layout the CSV reader expects.

    Each file is written by a single task, so a large file is restored as several parts that each
    start with its header. `partition_exprs` are expressions over `file_name` that partition the output.
    """
    is_header = F.col("line_no") == 1
    lines_with_part = lines.withColumn(
        "part", F.floor(F.abs(F.col("line_no") - 1) / lines_per_part)
    )
    # A file without a header gets an empty first line, which the reader reports as a missing header.
    headers = (
        lines_with_part.groupBy("file_name", "part")
        .agg(
            F.get(F.collect_list(F.when(is_header, F.col("line_text"))), 0).alias(
                "header"
            )
        )
        .withColumn(
            "line_text",
            coalesce_empty(F.max("header").over(Window.partitionBy("file_name"))),
        )
    )
    is_safe_name = F.col("file_name").rlike(SAFE_NAME_PATTERN)
    label = F.when(is_safe_name, F.col("file_name")).otherwise(F.sha2("file_name", 256))
    encoded_names = (
        lines.filter(~is_safe_name)
        .select("file_name", F.url_encode("file_name").alias("line_text"))
        .distinct()
    )
    part_of = F.concat_ws(
        ".", label, F.coalesce(F.col("part").cast("string"), F.lit("name"))
    )
    partition_cols = [*partition_exprs, "part_of"]
    (
        union_by_name(lines_with_part.filter(~is_header), headers, encoded_names)
        .withColumns({**partition_exprs, "part_of": part_of})
        .repartition("part_of")
        .sortWithinPartitions(*partition_cols, F.asc_nulls_first("line_no"))
        .select(*partition_cols, "line_text")
        .write.partitionBy(*partition_cols)
        .option("maxRecordsPerFile", 0)
        .text(str(path), lineSep="\n")
    )


def restore_to_scratch(spark: SparkSession, data_dir: str, archive_table: str) -> str:
    """Restore the files in `archive_table` to a scratch folder and return its path."""
    path = new_scratch_path(spark)
    restore_files(read_table(spark, data_dir, archive_table), path)
    return path
