"""Skew-aware joins, with broadcast and union helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions import exact_column
from ledgermatch.operators.skew import hot_key_condition, tasks_per_key
from ledgermatch.session import get_shuffle_partitions

MAX_BROADCAST_SETTING = "spark.ledgermatch.largestBroadcastBytes"
MAX_BROADCAST_BYTES = 256 * 2**20

# Approximate size of one broadcast bitmap row (a 64-bit word and its index), including hash table overhead.
BITMAP_ROW_BYTES = 64


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one or a few rows per key, salting any hot keys.

    The column order of `df` is preserved and null keys never match. Skew is measured up front on
    `df`, or on `sized_like` if given as a cheaper proxy. Each hot key is salted in proportion to its
    row count. With no hot keys this is a plain join, which reuses existing partitioning or bucketing.
    """
    columns = [*df.columns, *lookup_df.drop(*keys).columns]
    df, lookup_df, sizing_df = _align_key_types(
        keys, df, lookup_df, df if sized_like is None else sized_like
    )
    df, lookup_df, keys = _salt_join_inputs(
        df, lookup_df, keys, tasks_per_key(sizing_df, keys)
    )
    return df.join(lookup_df, keys, how).select(*map(exact_column, columns))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    is_hot: Column | None = None,
) -> DataFrame:
    """Join like `salted_join`, but with null-safe equality and no up-front skew detection.

    Known hot keys can be passed as `is_hot` and are salted. Remaining skew is left to adaptive query
    execution, which splits a skewed join partition only if both sides come directly from a
    shuffle. Plain equality would prevent that by reusing the partitioning of an aggregated
    `lookup_df`; null-safe equality forces a shuffle on each side.
    """
    if is_hot is not None:
        num_salts = F.when(is_hot, get_shuffle_partitions(df.sparkSession)).otherwise(1)
        df, lookup_df, keys = _salt_join_inputs(
            *_align_key_types(keys, df, lookup_df), keys, num_salts
        )
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        "_salt", *aliases.values()
    )


def adaptive_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Run `lookup_join` on a stored `lookup_df`, broadcasting it if small enough and salting hot keys otherwise."""
    hinted_df = broadcast_if_small(lookup_df)
    if hinted_df is not lookup_df:
        return lookup_join(df, hinted_df, keys, how)
    return lookup_join(
        df,
        lookup_df,
        keys,
        how,
        hot_key_condition(df if sized_like is None else sized_like, keys),
    )


def semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], is_hot: Column | None = None
) -> DataFrame:
    """Return the rows of `df` whose key occurs in `other` at least once."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_semi", is_hot)


def anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], is_hot: Column | None = None
) -> DataFrame:
    """Return the rows of `df` whose key does not occur in `other`."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_anti", is_hot)


def bloom_semi_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Filter `df` to rows whose `key` may occur in `other`, without shuffling `df`.

    The keys are broadcast as a single-hash Bloom filter, so the result includes every match and
    possibly some false positives. The filter size is fixed by the broadcast threshold, so the false
    positive rate rises with the number of keys.
    """
    df, other = _align_key_types([key], df, other)
    key_hash = F.xxhash64(key)
    word_index = F.pmod(
        F.shiftright(key_hash, 6),
        F.lit(max(get_broadcast_threshold(df.sparkSession) // BITMAP_ROW_BYTES, 1)),
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        "left_semi",
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored `df` if its estimated size allows; otherwise return it unchanged.

    Intended for joins where shuffling the other side costs far more than Spark's own threshold assumes.
    """
    size_bytes = df.agg(estimated_size_bytes()).first()[0]
    return (
        F.broadcast(df)
        if size_bytes <= get_broadcast_threshold(df.sparkSession)
        else df
    )


def estimated_size_bytes() -> Column:
    """Return an aggregate that estimates the in-memory size of all columns in bytes, erring high."""
    return F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum `estimated_size_bytes` at which a table is broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_SETTING, str(MAX_BROADCAST_BYTES)))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _align_key_types(keys: Sequence[str], *dfs: DataFrame) -> Sequence[DataFrame]:
    """Cast join keys to common types, since hot keys are identified by a type-dependent hash."""
    if len({tuple(dict(df.dtypes)[key] for key in keys) for df in dfs}) == 1:
        return dfs
    key_schema = union_by_name(*(df.select(*keys) for df in dfs)).schema
    return [
        df.withColumns(
            {field.name: F.col(field.name).cast(field.dataType) for field in key_schema}
        )
        for df in dfs
    ]


def _salt_join_inputs(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], num_salts: Column | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt `df`, replicate `lookup_df` rows once per salt, and return both with the join keys.

    The salt is derived from the row's values and source partition. Unlike a random salt, it is
    deterministic across task retries.
    """
    if num_salts is None:
        return df, lookup_df, list(keys)
    hashable_cols = (
        exact_column(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    salt = F.when(
        num_salts > 1,
        F.pmod(F.hash(*hashable_cols).cast("long") + F.spark_partition_id(), num_salts),
    ).otherwise(0)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return df.withColumn("_salt", salt.cast("int")), replicated_df, [*keys, "_salt"]
