"""Select the latest, earliest or top N rows per group, pruning other rows before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.operators.ordered import row_number, with_window_measures

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def latest_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the largest `order_by` value in each group. Nulls sort lowest."""
    return _one_per_group(df, group_by, order_by, F.max_by)


def earliest_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the smallest `order_by` value in each group. Nulls sort lowest."""
    return _one_per_group(df, group_by, order_by, F.min_by)


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Below the window group limit threshold, Spark keeps only `n` rows per group in each input partition
    before the shuffle. Otherwise, row numbers are computed over slices of each group.
    """
    if n < int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        ranked = df.withColumn(
            rank_col,
            F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
        )
    else:
        ranked = with_window_measures(
            df, group_by, order_by, **{rank_col: row_number()}
        )
    return ranked.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def global_top_n(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows overall, numbered from 1 in `rank_col`. Only those rows are ranked in a single task."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(
            rank_col, F.row_number().over(Window.orderBy(*order_by)).cast("long")
        )
    )


def _one_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_struct = F.struct(*(name for name in df.columns if name not in group_by))
    selected = df.groupBy(*group_by).agg(
        agg_func(non_key_struct, F.struct(*order_by)).alias("_chosen")
    )
    return selected.select(*group_by, "_chosen.*").select(*df.columns)
