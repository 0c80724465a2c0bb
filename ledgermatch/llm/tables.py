"""Spark helpers shared by the operators: row keys, passthrough columns and scratch storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators.joins import lookup_join
from ledgermatch.operators.skew import hot_key_condition
from ledgermatch.sources.scratch import new_scratch_path, scratch_scope

ROW_KEY = ("doc_id", "text_hash")

# Each step materializes its output, so its shuffle files can be deleted without waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def with_row_key(docs_df: DataFrame) -> DataFrame:
    """Cast `text` to string and add the `text_hash` column required by `ROW_KEY`."""
    text = F.col("text").cast("string")
    return docs_df.withColumns({"text": text, "text_hash": F.xxhash64(text)})


def select_keyed_texts(docs_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `ROW_KEY`, `text` and `extra_cols` for each document."""
    return with_row_key(docs_df.select("doc_id", "text", *extra_cols))


def dedup_priority(*subkey_cols: str) -> Column:
    """Build a sort key from `ROW_KEY` and `subkey_cols`, with null ids last. Deduplication keeps the minimum."""
    return F.struct(F.col("doc_id").isNull().alias("anonymous"), *ROW_KEY, *subkey_cols)


def alias_passthrough_columns(
    docs_df: DataFrame, input_cols: Sequence[str] = ("doc_id", "text")
) -> DataFrame:
    """Rename all columns except `input_cols` to avoid name collisions with intermediate columns."""
    return docs_df.toDF(
        *(
            name if name in input_cols else f"_other_{i}"
            for i, name in enumerate(docs_df.columns)
        )
    )


def restore_passthrough_columns(
    aliased_df: DataFrame, docs_df: DataFrame, *added_cols: str
) -> DataFrame:
    """Undo `alias_passthrough_columns(docs_df)` on `aliased_df`, selecting the original columns and `added_cols`."""
    original_cols = [
        F.col(f"_other_{i}" if f"_other_{i}" in aliased_df.columns else name).alias(
            name
        )
        for i, name in enumerate(docs_df.columns)
        if name.lower() not in added_cols
    ]
    return aliased_df.select(*original_cols, *added_cols)


def join_results(
    docs_df: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Alias the passthrough columns and join `results_df`, which must have at most one row per `ROW_KEY`."""
    return join_on_row_key(
        with_row_key(alias_passthrough_columns(docs_df)), results_df, how
    )


def join_on_row_key(
    texts_df: DataFrame,
    results_df: DataFrame,
    how: str,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join on `ROW_KEY`, salting heavily duplicated keys. Texts are checked for skew only if a `doc_id` is hot."""
    skew_check_df = texts_df if sized_like is None else sized_like
    hot_id_condition = hot_key_condition(skew_check_df, ["doc_id"])
    return lookup_join(
        texts_df,
        results_df,
        ROW_KEY,
        how,
        None if hot_id_condition is None else hot_key_condition(skew_check_df, ROW_KEY),
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that cleans up its scratch tables and shuffle files.

    Yields a function that persists a single result beyond the end of the scope.
    """
    path = new_scratch_path(spark)

    def persist_result(result_df: DataFrame) -> DataFrame:
        result_df.write.parquet(path)
        return spark.read.schema(result_df.schema).parquet(path)

    with scratch_scope(spark), settings(spark, SHUFFLE_CLEANUP_CONF):
        yield persist_result


def materialize_in_workspace(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Run `build_fn` in its own `workspace` and return the materialized result."""
    with workspace(spark) as persist_result:
        return persist_result(build_fn())


@contextmanager
def settings(spark: SparkSession, wanted: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the Spark configs in `wanted`, skipping any that are already set on the session."""
    unset_keys = [key for key in wanted if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, wanted[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def most_frequent_condition(counts_df: DataFrame, limit: int) -> Column:
    """Return a filter on `occurrences` that selects at most `limit` of the most frequent rows in `counts_df`.

    Only the distinct counts are collected to the driver: fewer than sqrt(2n) for n total occurrences.
    """
    cumulative_rows = 0
    for occurrences, row_count in sorted(
        counts_df.groupBy("occurrences").count().collect(), reverse=True
    ):
        cumulative_rows += row_count
        if cumulative_rows > limit:
            return F.col("occurrences") > occurrences
    return F.lit(True)
