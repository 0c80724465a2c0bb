"""Detect data skew: hot keys with too many rows for a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.session import get_shuffle_partitions

# A key with at most this many rows is never worth splitting. A negative value disables
# skew detection, for data that is known to have no hot keys.
SMALL_GROUP_SETTING = "spark.ledgermatch.smallGroupRows"
SMALL_GROUP_ROWS = 10_000

BUCKETS = 1024


def get_small_group_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group can always be processed by a single task."""
    return int(spark.conf.get(SMALL_GROUP_SETTING, str(SMALL_GROUP_ROWS)))


def hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a condition matching keys with more rows than an average shuffle partition of `df`.

    Returns None if there are no hot keys. The condition affects only how work is distributed, never
    the query result.
    """
    return key_hash_in(keys, list(measure_hot_key_shares(df, keys)))


def key_hash_in(keys: Sequence[str], hashes: list[int]) -> Column | None:
    """Build the `hot_key_condition` from precomputed key hashes."""
    return F.xxhash64(*keys).isin(hashes) if hashes else None


def tasks_per_key(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of tasks to distribute each key across, or None if there are no hot keys.

    Hot keys are split into quarter-partition chunks, since a chunk may share a partition with
    other keys and other chunks.
    """
    shares = measure_hot_key_shares(df, keys)
    if not shares:
        return None
    key_hash = F.xxhash64(*keys)
    hot_hashes = F.lit(list(shares)).cast("array<long>")
    task_counts = F.map_from_arrays(
        hot_hashes, F.lit([math.ceil(4 * share) for share in shares.values()])
    )
    return F.when(key_hash.isin(list(shares)), task_counts[key_hash]).otherwise(1)


def measure_hot_key_shares(df: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map each hot key's hash to its row count as a multiple of the per-partition row threshold.

    Rows are first counted in a fixed number of hash buckets, which needs minimal shuffling; keys
    are then counted only in skewed buckets. There are fewer hot keys than shuffle partitions,
    which bounds the data collected to the driver.
    """
    spark = df.sparkSession
    small_group_rows = get_small_group_rows(spark)
    if small_group_rows < 0:
        return {}
    key_hash = F.xxhash64(*keys)
    bucket = F.pmod(key_hash, F.lit(BUCKETS))
    bucket_sizes = dict(
        df.groupBy(bucket).count().coalesce(_aggregation_task_count(spark)).collect()
    )
    threshold = max(
        small_group_rows, sum(bucket_sizes.values()) // get_shuffle_partitions(spark)
    )
    median_size = median(bucket_sizes.get(bucket_id, 0) for bucket_id in range(BUCKETS))
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > max(threshold, median_size + threshold / 2)
    ]
    if not skewed_buckets:
        return {}
    hot_key_counts = (
        df.filter(bucket.isin(skewed_buckets))
        .groupBy(key_hash)
        .count()
        .filter(F.col("count") > threshold)
        .collect()
    )
    return {key: count / threshold for key, count in hot_key_counts}


def _aggregation_task_count(spark: SparkSession) -> int:
    """Return a reduced task count for the final aggregation, since map tasks emit only bucket counts."""
    return math.ceil(get_shuffle_partitions(spark) / 32)
