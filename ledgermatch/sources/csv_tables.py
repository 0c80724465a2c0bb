"""Lossless CSV reads and writes that preserve newlines and leading and trailing whitespace."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgermatch.sources.folders import claim_output_folder

# Spark's defaults escape quotes with a backslash, trim values, and drop NULs from quoted fields.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task reads each file), so cap the rows per file.
ROWS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame,
    output_dir: str,
    name: str,
    partition_by: Sequence[str] = (),
    quote_empty_text: bool = False,
) -> DataFrame:
    """Write `df` as CSV to `<output_dir>/<name>` and return it read back from storage.

    Nulls are written as empty fields. So are empty strings, unless `quote_empty_text` is set to distinguish them.
    """
    path = claim_output_folder(df.sparkSession, output_dir, name)
    (
        df.write.mode("overwrite")
        .partitionBy(*partition_by)
        .options(
            **DIALECT, maxRecordsPerFile=ROWS_PER_FILE, partitionOverwriteMode="static"
        )
        .csv(path, emptyValue='""' if quote_empty_text else "")
    )
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read well-formed CSV files whose header lists the columns of `schema` in order.

    The read fails on a header mismatch or a value of the wrong type.
    """
    # Empty fields are always null. A random `nullValue` sentinel prevents `""` from also being read as null.
    options = {**DIALECT, "nullValue": uuid.uuid4().hex}
    return spark.read.options(
        **options, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).csv(str(path), schema)
