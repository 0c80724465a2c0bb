"""Helpers for running NumPy code in Spark tasks, on Arrow batch slices small enough to fit in the CPU cache."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgermatch.llm.ragged import run_start_mask, sizes_to_offsets

SLICE_BYTES = 2**18

Columns = Mapping[str, Any]
Slicer = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of bounded size, using cloudpickle to include the code of any classes from this package."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `size` bytes, measured by the texts or sizes in `column`.

    A row larger than `size` gets its own slice.
    """
    for batch in batches:
        yield from _slice_at_bounds(batch, column, np.arange(len(batch) + 1), size)


def with_batch_columns(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Columns],
    added_ddl: str,
    slicer: Slicer = slices,
) -> DataFrame:
    """Add the columns declared in `added_ddl` to `df`, computing them with `batch_fn` for each slice."""
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_fields = [
        field for field in df.schema if field.name not in added_schema.names
    ]

    def add_columns(batch: pa.RecordBatch) -> Columns:
        return {
            **{field.name: batch[field.name] for field in passthrough_fields},
            **batch_fn(batch),
        }

    return map_batches(
        df,
        lambda batches: map(add_columns, slicer(batches)),
        StructType(passthrough_fields + added_schema.fields),
    )


def flat_map_rows(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, Columns]],
    added_ddl: str,
    passthrough_cols: Sequence[str],
    slicer: Slicer = slices,
) -> DataFrame:
    """Map each row of `df` to zero or more rows with `passthrough_cols` and the columns declared in `added_ddl`.

    For each slice, `batch_fn` returns each output row's source index within the slice, and the new columns.
    """

    def expand_batch(batch: pa.RecordBatch) -> Columns:
        source_rows, columns = batch_fn(batch)
        return {
            **{name: batch[name].take(source_rows) for name in passthrough_cols},
            **columns,
        }

    schema = StructType(
        [df.schema[name] for name in passthrough_cols]
        + StructType.fromDDL(added_ddl).fields
    )
    return map_batches(df, lambda batches: map(expand_batch, slicer(batches)), schema)


def flat_map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_cols: Sequence[Column | str],
    size_col: str,
    batch_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, Columns]],
    added_ddl: str,
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Apply `flat_map_rows` to slices of complete groups, sorted by `sort_cols` and sized by `size_col`.

    `group_cols` must be numeric, and the caller must bound the group size. Unlike `applyInArrow`,
    this processes thousands of small groups in a single call.
    """

    def slice_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_group = []
        for batch in filter(len, batches):
            batch = pa.concat_batches([*pending_group, batch])
            starts = group_starts(batch, group_cols)
            yield from _slice_at_bounds(batch, size_col, starts, SLICE_BYTES)
            pending_group = [batch.slice(starts[-1])]
        yield from pending_group

    return flat_map_rows(
        df.repartition(*group_cols).sortWithinPartitions(*group_cols, *sort_cols),
        batch_fn,
        added_ddl,
        passthrough_cols,
        slice_by_group,
    )


def group_starts(batch: pa.RecordBatch, group_cols: Sequence[str]) -> np.ndarray:
    """Return the index of the first row in each run of equal keys."""
    return np.flatnonzero(
        run_start_mask(*(batch[key].to_numpy() for key in group_cols))
    )


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields columns by name, casting them to `schema`."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Python workers are reused across tasks, so release unused Arrow memory for later stages.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def _slice_at_bounds(
    batch: pa.RecordBatch, column: str, bounds: np.ndarray, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rows between the first and last of `bounds` as slices, splitting only at those boundaries."""
    sizes = batch[column]
    if not pa.types.is_integer(sizes.type):
        sizes = pc.binary_length(sizes.cast(pa.large_binary()))
    sizes = sizes_to_offsets(sizes.fill_null(0).to_numpy())[bounds]
    start = 0
    while start < len(bounds) - 1:
        end = max(start + 1, np.searchsorted(sizes, sizes[start] + size, "right") - 1)
        yield batch.slice(bounds[start], bounds[end] - bounds[start])
        start = end
