"""Reassemble multiline CSV records whose quoted values contain line breaks.

Each line either sets, preserves or toggles the quote state (whether it ends inside quotes). The state
can therefore be derived from the last line that set it and a running count of toggles, so no file
has to be read by a single task.

The lines are shuffled once, in chunks of bounded length, and most records are reassembled within
their chunk. Records at chunk boundaries are resolved across the whole file using a few metadata
rows that exclude the line text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.operators.joins import broadcast_if_small, lookup_join, union_by_name
from ledgermatch.operators.ordered import (
    Measure,
    last_non_null,
    running_sum,
    with_window_measures,
)
from ledgermatch.session import estimate_sort_partitions
from ledgermatch.sources.csv_rules import (
    UNCLOSED_QUOTE_PATTERN,
    WELL_FORMED_LINE_PATTERN,
)
from ledgermatch.sources.scratch import materialize

# A chunk (the `stretch` column) has at most 2 ** STRETCH_BITS lines.
STRETCH_BITS = 12

# Per-line sort overhead in bytes, excluding the text.
LINE_ROW_BYTES = 64

FILE_ORDER = ("file_block_start", "place")


def join_quoted_lines(lines: DataFrame) -> DataFrame:
    """Merge `read_text_lines` output into one row per record, adding `place` to order records within a block.

    Lines after a quote that is never properly closed are left separate and validated individually.
    The result is backed by scratch tables and is cheap to read again.
    """
    file_sizes = lines.groupBy("file_path").agg(
        F.sum(F.octet_length("line_text") + LINE_ROW_BYTES).alias("size")
    )
    files = materialize(
        file_sizes.withColumn("file_no", F.monotonically_increasing_id())
    )
    num_partitions = estimate_sort_partitions(
        lines.sparkSession, files.agg(F.sum("size")).first()[0] or 0
    )
    # A path is often longer than a line, so replace it with a numeric ID to reduce shuffle size.
    path_lookup = broadcast_if_small(files.drop("size"))
    numbered = lookup_join(
        lines.withColumn("place", F.monotonically_increasing_id()),
        path_lookup,
        ["file_path"],
    )
    runs = materialize(
        _group_lines_into_runs(numbered.drop("file_path"), num_partitions)
    )

    record_ends = materialize(
        _find_record_ends(runs.filter(~F.col("settled")).drop("texts"))
    )
    fragments = (
        lookup_join(runs, broadcast_if_small(record_ends), ["place"])
        .select(
            "file_no",
            *FILE_ORDER,
            "end",
            F.posexplode("texts").alias("offset", "line_text"),
        )
        .withColumn("place", F.col("place") + F.col("offset"))
        .drop("offset")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct(*FILE_ORDER, "line_text")))
    reassembled = (
        fragments.filter(F.isnotnull("end"))
        .groupBy("file_no", "end")
        .agg(
            *(sorted_lines[0][name].alias(name) for name in FILE_ORDER),
            _concat_record_lines(sorted_lines["line_text"]),
        )
    )
    return lookup_join(
        union_by_name(fragments.filter(F.isnull("end")), reassembled),
        path_lookup,
        ["file_no"],
    ).drop("file_no", "end")


def _group_lines_into_runs(lines: DataFrame, num_partitions: int) -> DataFrame:
    """Group lines into runs that either belong to one record or all stay separate, regardless of earlier chunks.

    A run is `settled` if it is known to start and end outside quotes, in which case its `texts` are final.
    `inside` is the quote state after the run, or null if it depends on the preceding state.
    `flip` marks a run that toggles that state.
    """
    line = F.col("line_text")
    position = F.col("place")
    in_quotes = F.col("inside")
    opens_quote = F.col("opens")
    stays_open = F.col("stays_open")
    chunk_keys = ["stretch", "file_no", "file_block_start"]
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(position)
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    with_quote_state = (
        lines.withColumn("stretch", F.shiftright(position, STRETCH_BITS))
        .repartition(num_partitions, "stretch")
        .withColumns(
            {
                "opens": line.rlike(UNCLOSED_QUOTE_PATTERN),
                "stays_open": _prepend_quote(line).rlike(UNCLOSED_QUOTE_PATTERN),
            }
        )
        .withColumn("flip", (opens_quote & ~stays_open).cast("int"))
        .withColumn("flips", running_sum("flip").within(chunk_window))
        .withColumn(
            "fixed",
            _last_known_quote_state(
                F.when(opens_quote == stays_open, opens_quote)
            ).within(chunk_window),
        )
        .withColumn("inside", (F.col("fixed") + F.col("flips")) % 2 == 1)
        .withColumn(
            "previous_end", F.max(F.when(~in_quotes, position)).over(preceding_window)
        )
    )
    # While the quote state is unknown, each line that toggles it forms its own run.
    unresolved_run_id = F.when(in_quotes.isNull(), 2 * F.col("flips") - F.col("flip"))
    runs = with_quote_state.groupBy(*chunk_keys, "previous_end", unresolved_run_id).agg(
        F.min(position).alias("place"),
        F.max("flip").alias("flip"),
        F.bool_and(in_quotes).alias("inside"),
        F.sort_array(F.collect_list(F.struct(position, line)))["line_text"].alias(
            "texts"
        ),
    )
    is_resolved = F.isnotnull("previous_end") & ~in_quotes
    closes_quote = F.regexp_replace(
        _prepend_quote(F.element_at("texts", -1)), r"\r\z", ""
    ).rlike(WELL_FORMED_LINE_PATTERN)
    texts = F.when(
        F.col("settled") & F.col("closes"),
        F.array(_concat_record_lines(F.col("texts"))),
    ).otherwise(F.col("texts"))
    return runs.withColumns({"settled": is_resolved, "closes": closes_quote}).select(
        "file_no",
        *FILE_ORDER,
        "flip",
        "inside",
        "settled",
        "closes",
        texts.alias("texts"),
    )


def _find_record_ends(runs: DataFrame) -> DataFrame:
    """Return the `place` of each run in a properly closed record, and that of the record's last run as `end`."""

    def with_file_measures(
        df: DataFrame, order_by: list[Column], **measures: Measure
    ) -> DataFrame:
        return with_window_measures(
            df, ["file_no"], order_by, sized_like=runs, **measures
        )

    ascending, descending = (
        list(map(direction, FILE_ORDER)) for direction in (F.asc, F.desc)
    )
    with_toggle_counts = with_file_measures(runs, ascending, flips=running_sum("flip"))
    with_quote_state = with_file_measures(
        with_toggle_counts, ascending, fixed=_last_known_quote_state(F.col("inside"))
    )
    ends_outside_quotes = (F.coalesce("fixed", F.lit(0)) + F.col("flips")) % 2 == 0
    record_end = F.when(ends_outside_quotes & F.col("closes"), F.col("place")).when(
        ends_outside_quotes, -1
    )
    return (
        with_file_measures(with_quote_state, descending, end=last_non_null(record_end))
        .filter(F.col("end") >= 0)
        .select("place", "end")
    )


def _last_known_quote_state(in_quotes: Column) -> Measure:
    """Return the last quote state that is independent of earlier lines, plus the `flips` count at that row."""
    return last_non_null(in_quotes.cast("int") + F.col("flips"))


def _prepend_quote(line: Column) -> Column:
    return F.concat(F.lit('"'), line)


def _concat_record_lines(texts: Column) -> Column:
    return F.array_join(texts, "\n").alias("line_text")
