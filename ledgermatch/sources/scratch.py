"""Intermediate tables stored in the cluster's shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.sources.folders import TemporaryFolder

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

logger = logging.getLogger(__name__)

_application_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgermatch-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, purpose: str
) -> str:
    """Return `output_dir` if provided, otherwise a new path under the shared folder."""
    if output_dir:
        return str(output_dir).rstrip("/")
    path = f"{get_shared_folder(spark)}/ledgermatch-{purpose}-{uuid.uuid4().hex}"
    logger.info("No output folder was given, so the results go to %s", path)
    return path


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up with the enclosing `scratch_scope`, or otherwise on application exit."""
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _application_folders:
        _application_folders[shared_folder] = TemporaryFolder(spark, shared_folder).path
    return f"{_scope_folder.get() or _application_folders[shared_folder]}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit. Intended for long-running applications.

    DataFrames built inside the block must be written or collected before it exits.
    """
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.discard()


def materialize(df: DataFrame, read_with: SparkSession | None = None) -> DataFrame:
    """Write `df` to a scratch table and return it read back from storage.

    This truncates the lineage and prevents recomputation. Unlike a cached plan, the table also has an
    accurate size on disk, which Spark uses to decide whether to broadcast it. Pass `read_with` to
    read the table in a different session.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return (read_with or df.sparkSession).read.schema(df.schema).parquet(path)
