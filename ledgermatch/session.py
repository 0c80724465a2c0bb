"""SparkSession setup, plus helpers for partition sizing and concurrent execution."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

NUM_BUCKETS_CONF_KEY = "spark.ledgermatch.storedBuckets"

# A task can run several sorts over this many bytes without spilling.
TARGET_BYTES_PER_TASK = 32 * 2**20

# Defaults applied only if not already configured. They do not affect results.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when runtime stats show every partition fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master and resource settings come from spark-submit or `settings`."""
    spark = (
        SparkSession.builder.appName("ledgermatch")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    defaults = dict(PREFERRED_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(spark: SparkSession, size: int) -> int:
    """Estimate the partition count needed to sort `size` bytes in memory and keep all cores busy.

    AQE sizes partitions by compressed bytes and never exceeds the shuffle partition count.
    """
    return max(
        min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
        math.ceil(size / TARGET_BYTES_PER_TASK),
    )


def get_num_buckets(spark: SparkSession) -> int:
    """Return the number of hash buckets for new state tables.

    Defaults to the shuffle partition count, capped at the default parallelism in local mode.
    """
    sc = spark.sparkContext
    default_buckets = get_shuffle_partitions(spark)
    if sc.master.partition("[")[0] == "local":
        default_buckets = min(default_buckets, sc.defaultParallelism)
    return int(spark.conf.get(NUM_BUCKETS_CONF_KEY, str(default_buckets)))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently, so that straggler tasks do not leave the cluster idle.

    Returns their results in order. All steps finish before any error is raised.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
