"""Skew-aware window functions: row numbers, running sums and lag/lead over groups of any size.

A Spark window function processes each group in a single task. `with_window_measures` does that only
for groups that fit in one task's share of the input. Larger groups and globally ordered tables are
range-partitioned into consecutive slices. Each slice is computed by its own task, then adjusted with
carryover values from the surrounding slices, which take only one or two rows per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgermatch.functions.money import coalesce_zero
from ledgermatch.operators.joins import lookup_join
from ledgermatch.operators.skew import hot_key_condition, get_small_group_rows
from ledgermatch.session import get_shuffle_partitions
from ledgermatch.sources.scratch import materialize

# Part file numbers have five digits; a sixth would break their lexicographic order.
MAX_RANGES = 100_000


@dataclass(frozen=True)
class Measure:
    """A window calculation over either preceding or following rows.

    `within` computes the value within one slice. The slice's boundary row supplies the carryover:
    its own result, or `handover` if set. If `additive`, carryovers are added to the local result;
    otherwise the nearest non-null carryover fills rows whose local result is null.
    """

    within: Callable[[WindowSpec], Column]
    additive: bool = False
    handover: Column | None = None
    looks_ahead: bool = False


def row_number() -> Measure:
    """Return a measure for the 1-based row number within the group."""
    return Measure(
        lambda window: F.row_number().over(window).cast("long"), additive=True
    )


def running_sum(value: Column | str) -> Measure:
    """Return a measure for the cumulative sum through the current row, treating null as 0."""
    return Measure(
        lambda window: F.sum(coalesce_zero(value)).over(_running_frame(window)),
        additive=True,
    )


def last_non_null(value: Column | str) -> Measure:
    """Return a measure for the last non-null value through the current row (forward fill)."""
    return Measure(
        lambda window: F.last(value, ignorenulls=True).over(_running_frame(window))
    )


def previous_row(*columns: Column | str) -> Measure:
    """Return a measure for the previous row's `columns` as a struct; null on the group's first row."""
    row = F.struct(*columns)
    return Measure(F.lag(row).over, handover=row)


def next_row(*columns: Column | str) -> Measure:
    """Return a measure for the next row's `columns` as a struct; null on the group's last row."""
    row = F.struct(*columns)
    return Measure(F.lead(row).over, handover=row, looks_ahead=True)


def with_window_measures(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    sized_like: DataFrame | None = None,
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure to `rows`, over a window partitioned on `by` and sorted on `order_by`.

    Ties in `order_by` are broken arbitrarily. Group sizes are counted in a separate pass; if `rows`
    is expensive to compute, pass a cheaper proxy with groups at least as large as `sized_like`.
    If `by` is empty, the whole table is one group, which is sliced unless `sized_like` shows that
    it is small.
    """
    window = Window.partitionBy(*by).orderBy(*order_by)
    window_cols = {name: measure.within(window) for name, measure in measures.items()}
    if not by:
        if sized_like is not None and sized_like.count() <= get_small_group_rows(
            rows.sparkSession
        ):
            return rows.withColumns(window_cols)
        return _compute_measures_in_slices(
            rows.withColumn("_table", F.lit(0)), ["_table"], order_by, measures
        ).drop("_table")
    is_hot = hot_key_condition(rows if sized_like is None else sized_like, by)
    if is_hot is None:
        return rows.withColumns(window_cols)
    small_groups = rows.filter(~is_hot).withColumns(window_cols)
    return small_groups.unionByName(
        _compute_measures_in_slices(rows.filter(is_hot), by, order_by, measures)
    )


def range_partition(
    rows: DataFrame, order_by: Sequence[Column | str], cut_ties: Column | bool = True
) -> DataFrame:
    """Range-partition `rows` so that partitions and their output files follow `order_by`.

    Tied rows that satisfy `cut_ties` may be split across partitions, so even heavily duplicated rows
    are distributed. The tiebreaker is the source partition ID, which unlike a random number is
    deterministic across task retries. Other tied rows stay in one partition and can be sorted further.
    """
    partition_args = (
        [MAX_RANGES] if get_shuffle_partitions(rows.sparkSession) > MAX_RANGES else []
    )
    with_tiebreaker = rows.withColumn(
        "_source", F.when(F.lit(cut_ties), F.spark_partition_id())
    )
    return with_tiebreaker.repartitionByRange(
        *partition_args, *order_by, "_source"
    ).drop("_source")


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _compute_measures_in_slices(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    sliced_df = (
        range_partition(rows, [*by, *order_by])
        .withColumn("_slice", F.spark_partition_id())
        .repartitionById(get_shuffle_partitions(rows.sparkSession), "_slice")
    )
    slice_window = Window.partitionBy("_slice", *by).orderBy(*order_by)
    window_cols = {
        name: measure.within(slice_window) for name, measure in measures.items()
    }
    window_cols["_opens"] = F.lag("_slice").over(slice_window).isNull()
    window_cols["_closes"] = F.lead("_slice").over(slice_window).isNull()
    # Range boundaries are sampled, so materialize to ensure both reads see the same slices.
    partial_df = materialize(sliced_df.withColumns(window_cols))

    final_cols = {}
    for name, measure in measures.items():
        local = F.col(name)
        carryover = F.col(f"_handed_{name}")
        combined = (
            local + coalesce_zero(carryover)
            if measure.additive
            else F.coalesce(local, carryover)
        )
        final_cols[name] = combined.cast(partial_df.schema[name].dataType)
    carryovers = F.broadcast(_compute_slice_carryovers(partial_df, by, measures))
    return (
        lookup_join(partial_df, carryovers, ["_slice", *by])
        .withColumns(final_cols)
        .select(*rows.columns, *measures)
    )


def _compute_slice_carryovers(
    partial_df: DataFrame, by: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Compute the carryover into each slice of a group from the group's other slices.

    Only the first and last groups in a slice can span a slice boundary, so the result has at most
    two rows per shuffle partition regardless of data size.
    """
    group_window = Window.partitionBy(*by)
    boundary_aggs, carryover_cols = [], []
    for name, measure in measures.items():
        boundary_col, direction = (
            ("_opens", F.desc) if measure.looks_ahead else ("_closes", F.asc)
        )
        value = F.col(name) if measure.handover is None else measure.handover
        boundary_aggs.append(
            F.first(F.when(F.col(boundary_col), value), ignorenulls=True).alias(name)
        )
        carryover_window = group_window.orderBy(direction("_slice")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carryover = F.sum(name) if measure.additive else F.last(name, ignorenulls=True)
        carryover_cols.append(carryover.over(carryover_window).alias(f"_handed_{name}"))
    return (
        partial_df.filter(F.col("_opens") | F.col("_closes"))
        .repartition(*by)
        .groupBy("_slice", *by)
        .agg(*boundary_aggs)
        .select(
            "_slice",
            *by,
            *carryover_cols,
            F.count("*").over(group_window).alias("_pieces"),
        )
        .filter(F.col("_pieces") > 1)
        .drop("_pieces")
    )
