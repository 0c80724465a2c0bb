"""Match strings within edit distance 1 without pairwise comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.session import get_shuffle_partitions

PATTERN_COLUMNS = ("before_gap", "after_gap")


def explode_edit_patterns(
    df: DataFrame, text_col: str, swaps: bool = False
) -> DataFrame:
    """Explode `text_col` into one row per single-wildcard pattern, keyed by `PATTERN_COLUMNS`.

    The wildcard either replaces one code point or sits between two. Two strings share a pattern if
    and only if they are equal or differ by one code point insertion, deletion or substitution, so all
    strings with the same pattern match. The alphabet size bounds the number of distinct strings per
    pattern. Patterns are stored as two 64-bit hashes, which keeps rows small regardless of string length.

    With `swaps`, strings that differ by a transposition of adjacent code points also share a pattern.
    """
    step = F.col("_step")
    num_widths = 3 if swaps else 2
    prefix_len = F.floor(step / num_widths).cast("int")
    gap_len = step % num_widths
    sorted_pair = F.when(
        gap_len == 2,
        F.sort_array(
            F.array(
                *(
                    F.substr(text_col, prefix_len + offset, F.lit(1))
                    for offset in (1, 2)
                )
            )
        ),
    )
    # Each row explodes into dozens, so balance partitions by row count rather than input size.
    repartitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *df.columns)
    return repartitioned.withColumn(
        "_step", F.explode(F.sequence(F.lit(0), F.length(text_col) * num_widths))
    ).select(
        *df.columns,
        F.xxhash64(F.left(text_col, prefix_len), sorted_pair).alias(PATTERN_COLUMNS[0]),
        F.xxhash64(F.substr(text_col, prefix_len + gap_len + 1)).alias(
            PATTERN_COLUMNS[1]
        ),
    )
