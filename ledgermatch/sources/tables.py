"""Read and write Parquet tables, and create small DataFrames from literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ledgermatch.sources.folders import claim_output_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`, which may be a file or a folder.

    The schema is inferred from the files: with an explicit schema, a missing column would be read as nulls.
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from `data_dir`, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from a single literal. Unlike `createDataFrame`, this starts no Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    parsed = F.from_json(F.lit(records_json), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def write_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as Parquet to `<output_dir>/<name>` and return it read back from storage."""
    path = claim_output_folder(df.sparkSession, output_dir, name)
    df.write.mode("overwrite").partitionBy(*partition_by).option(
        "partitionOverwriteMode", "static"
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
