"""Find every fixed-length window of bytes or words that occurs more than once in a corpus.

Enumerating all windows would multiply the data volume. Instead, each window gets a content-defined
anchor: of the suffixes that start in the window, the one whose stem (fixed-length prefix) has the
smallest hash (minimizers, Roberts et al., 2004). Equal windows have equal stems, and adjacent windows
usually share an anchor, so a text reduces to a short list of spans, each a run of windows with one anchor.

Only spans with a duplicate stem can contain a repeat. Fully duplicated spans are detected by their
fingerprint. Text is fetched only for the remaining spans, which lie at the edges of shared passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.hashing import sliding_uint64, reduce_windows, window_hashes
from ledgermatch.llm.ragged import RaggedArray, run_start_mask, ranges
from ledgermatch.llm.tables import ROW_KEY, join_on_row_key, dedup_priority
from ledgermatch.llm.tasks import (
    SLICE_BYTES,
    Columns,
    flat_map_groups,
    flat_map_rows,
    group_starts,
)
from ledgermatch.llm.words import Words
from ledgermatch.operators.joins import salted_join, union_by_name
from ledgermatch.sources.scratch import materialize

VARIANT_KEY = ("stem", "content")


@dataclass(frozen=True)
class WindowConfig:
    """Configuration for sliding windows of `length` bytes, or `length` words if `of_words` is set.

    A single task compares up to `most_variants` distinct spans per stem. Stems with more variants
    are distributed across the cluster.
    """

    length: int
    of_words: bool = False
    most_variants: int = 10_000

    @property
    def stem_length(self) -> int:
        """Stem length in symbols. Longer stems give fewer chance matches; shorter ones need fewer anchors."""
        return max(1, self.length // 3)

    @property
    def symbol_type(self) -> np.dtype:
        """NumPy dtype of a symbol (a byte or a word hash)."""
        return np.dtype(np.uint64 if self.of_words else np.uint8)

    def symbols(self, texts: pa.Array) -> RaggedArray:
        """Return the bytes or word hashes of each text."""
        return Words.of(texts).hashes if self.of_words else RaggedArray.of_bytes(texts)


def extract_anchored_spans(texts_df: DataFrame, config: WindowConfig) -> DataFrame:
    """Split `texts_df` (`ROW_KEY`, `text`) into spans, with each window in exactly one span.

    A span covers `count` windows beginning at `start`, and `content` is its fingerprint. `anchor` is
    the offset of its anchor suffix, and `stem` is the fingerprint of that suffix's stem. For byte
    windows, `head` is a sort key that preserves the order of the stem's first eight bytes.
    """

    def extract_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, Columns]:
        symbols = config.symbols(batch["text"])
        starts, counts, anchors, stems = map(
            np.concatenate, zip(*_iter_span_arrays(symbols, config))
        )
        bounds = zip(starts.tolist(), (starts + counts + config.length - 1).tolist())
        fingerprints = np.fromiter(
            (xxhash.xxh3_64_intdigest(symbols.values[a:b]) for a, b in bounds),
            np.uint64,
        )
        rows = symbols.row_at(starts)
        return rows, {
            "start": starts - symbols.offsets[rows],
            "count": counts,
            "anchor": anchors - symbols.offsets[rows],
            "head": (
                np.zeros_like(rows)
                if config.of_words
                else _prefix_sort_keys(symbols.values, anchors, config.stem_length)
            ),
            "stem": stems.view(np.int64),
            "content": fingerprints.view(np.int64),
        }

    return flat_map_rows(
        texts_df,
        extract_spans,
        "start int, count int, anchor int, head long, stem long, content long",
        ROW_KEY,
    )


def repeated_ranges(
    texts_df: DataFrame, spans_df: DataFrame, config: WindowConfig, keep_first: bool
) -> DataFrame:
    """Return (`ROW_KEY`, `ranges`) covering each text's repeated windows. Texts without repeats are omitted.

    `spans_df` is the materialized output of `extract_anchored_spans`, filtered to duplicate stems.
    With `keep_first`, the first occurrence of a window is not treated as a repeat.
    """
    first_occurrence = F.min(dedup_priority("start", "count")).alias("first")
    variants_df = materialize(
        spans_df.groupBy(*VARIANT_KEY).agg(
            first_occurrence, F.count("*").alias("copies")
        )
    )
    duplicates_df = salted_join(
        spans_df, variants_df.filter(F.col("copies") > 1), VARIANT_KEY, "inner"
    )
    if keep_first:
        duplicates_df = duplicates_df.filter(
            dedup_priority("start", "count") != F.col("first")
        )

    stems_df = (
        variants_df.groupBy("stem")
        .agg(F.count("*").alias("variants"))
        .filter(F.col("variants") > 1)
    )
    is_hot_stem = (F.col("variants") > config.most_variants).alias("crowded")
    candidates_df = materialize(
        salted_join(variants_df, stems_df, ["stem"], "inner").select(
            *VARIANT_KEY, "first.*", is_hot_stem
        )
    )
    repeat_dfs = [
        duplicates_df,
        _find_repeats_by_sorting(
            _attach_symbols(texts_df, candidates_df.filter(~F.col("crowded")), config),
            config,
            keep_first,
        ),
    ]
    if not candidates_df.filter("crowded").isEmpty():
        repeat_dfs.append(
            _find_repeats_by_digest(
                _attach_symbols(texts_df, candidates_df.filter("crowded"), config),
                config,
                keep_first,
            )
        )

    start = F.col("start").cast("long")
    covered_range = F.struct(
        start.alias("start"), (start + F.col("count") + config.length - 1).alias("end")
    )
    ranges_df = union_by_name(
        *(df.select(*ROW_KEY, covered_range.alias("range")) for df in repeat_dfs)
    )
    return (
        ranges_df.repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("range").alias("ranges"))
    )


def _iter_span_arrays(
    symbols: RaggedArray, config: WindowConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield span starts, window counts, anchors and stems. Long texts are processed in overlapping blocks."""
    stems_per_window = config.length - config.stem_length + 1
    text_starts = symbols.offsets[:-1]
    start_limits = symbols.offsets[1:] - config.length + 1
    for offset in range(0, max(len(symbols.values), 1), SLICE_BYTES):
        stems = window_hashes(
            symbols.values[offset : offset + SLICE_BYTES + config.length - 1],
            config.stem_length,
        )
        # Pack the position into the low bits so that ties resolve to the leftmost stem.
        packed_keys = stems >> 32 << 32 | np.arange(len(stems), dtype=np.uint64)
        anchors = reduce_windows(packed_keys, stems_per_window, np.minimum).astype(
            np.uint32
        )
        minimizers = stems[anchors]

        bounds = np.concatenate(
            [
                np.flatnonzero(run_start_mask(minimizers)),
                text_starts - offset,
                start_limits - offset,
                [len(minimizers)],
            ]
        )
        bounds = np.unique(bounds.clip(0, len(minimizers)))
        starts, ends = bounds[:-1], bounds[1:]
        within_text = offset + starts < start_limits[symbols.row_at(offset + starts)]
        starts, ends = starts[within_text], ends[within_text]

        # A run that contains its stem twice may repeat internally. Split it so the stem is detected as a duplicate.
        split_points = starts[anchors[starts] != anchors[ends - 1]] + 1
        starts, ends = (
            np.sort(np.append(positions, split_points)) for positions in (starts, ends)
        )

        # Periodic runs can be arbitrarily long, so also split them at the maximum length of a regular span.
        chunk_counts = -((starts - ends) // stems_per_window)
        starts = np.repeat(starts, chunk_counts) + stems_per_window * ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        counts = np.minimum(np.repeat(ends, chunk_counts) - starts, stems_per_window)
        yield offset + starts, counts, offset + anchors[starts].astype(
            np.int64
        ), minimizers[starts]


def _prefix_sort_keys(
    data: np.ndarray, anchors: np.ndarray, stem_length: int
) -> np.ndarray:
    excess_bits = 8 * max(0, 8 - stem_length)
    prefixes = (
        sliding_uint64(data, ">")[anchors].astype(np.uint64)
        >> excess_bits
        << excess_bits
    )
    return (prefixes ^ np.uint64(2**63)).view(np.int64)


def _attach_symbols(
    texts_df: DataFrame, spans_df: DataFrame, config: WindowConfig
) -> DataFrame:
    """Add a `symbols` column to `spans_df` containing the bytes or word hashes of each span."""
    fields = (*VARIANT_KEY, "start", "count")

    def extract_symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, Columns]:
        symbols = config.symbols(batch["text"])
        spans = batch["wanted"].flatten()
        rows = np.repeat(
            np.arange(len(batch)), batch["wanted"].value_lengths().to_numpy()
        )
        starts = symbols.offsets[rows] + spans.field("start").to_numpy()
        ends = starts + spans.field("count").to_numpy() + config.length - 1
        span_bytes = [
            symbols.values[start:end].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return rows, {
            **{name: spans.field(name) for name in fields},
            "symbols": span_bytes,
        }

    grouped_spans_df = (
        spans_df.repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(F.collect_list(F.struct(*fields)).alias("wanted"))
    )
    added_ddl = "stem long, content long, start int, count int, symbols binary"
    return flat_map_rows(
        join_on_row_key(texts_df, grouped_spans_df, "inner"),
        extract_symbols,
        added_ddl,
        ROW_KEY,
    )


def _find_repeats_by_sorting(
    spans_df: DataFrame, config: WindowConfig, keep_first: bool
) -> DataFrame:
    """Find runs of repeated windows among each stem's spans by sorting the window hashes."""

    def find_repeated_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, Columns]:
        rows = group_starts(batch, VARIANT_KEY)
        counts = batch["count"].to_numpy()[rows]
        span_bytes = RaggedArray.of_bytes(batch["symbols"])
        hashes = window_hashes(
            span_bytes.values.view(config.symbol_type), config.length
        )
        hashes = hashes[
            ranges(span_bytes.offsets[rows] // config.symbol_type.itemsize, counts)
        ]

        order = np.argsort(hashes)
        hash_starts = np.flatnonzero(run_start_mask(hashes[order]))
        is_unique = np.diff(hash_starts, append=len(order)) == 1
        is_repeated = np.ones(len(hashes), bool)
        is_repeated[
            (
                np.minimum.reduceat(order, hash_starts)
                if keep_first
                else order[hash_starts[is_unique]]
            )
        ] = False

        source_rows = np.repeat(rows, counts)
        positions = ranges(batch["start"].to_numpy()[rows], counts)
        run_starts = np.flatnonzero(run_start_mask(source_rows, is_repeated))
        lengths = np.diff(run_starts, append=len(is_repeated))[is_repeated[run_starts]]
        run_starts = run_starts[is_repeated[run_starts]]
        return source_rows[run_starts], {
            "start": positions[run_starts],
            "count": lengths,
        }

    sort_cols = [F.asc_nulls_last("doc_id"), "text_hash", "start"]
    return flat_map_groups(
        spans_df,
        ["stem"],
        sort_cols,
        "symbols",
        find_repeated_runs,
        "start int, count int",
        ROW_KEY,
    )


def _find_repeats_by_digest(
    spans_df: DataFrame, config: WindowConfig, keep_first: bool
) -> DataFrame:
    """Find repeated windows by grouping on their digests. Used for stems with too many spans for one task."""
    symbol_size = config.symbol_type.itemsize
    window = F.substring(
        "symbols", F.col("skipped") * symbol_size + 1, config.length * symbol_size
    )
    windows_df = materialize(
        spans_df.withColumn(
            "skipped", F.explode(F.sequence(F.lit(0), F.col("count") - 1))
        ).select(
            *ROW_KEY,
            (F.col("start") + F.col("skipped")).alias("start"),
            F.unhex(F.md5(window)).alias("window"),
        )
    )
    counts_df = windows_df.groupBy("window").agg(
        F.min(dedup_priority("start")).alias("first"), F.count("*").alias("copies")
    )
    repeats_df = salted_join(
        windows_df, counts_df.filter(F.col("copies") > 1), ["window"], "inner"
    ).withColumn("count", F.lit(1))
    return (
        repeats_df.filter(dedup_priority("start") != F.col("first"))
        if keep_first
        else repeats_df
    )
