"""Detection and removal of benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a hash index. Each task hashes every n-gram in its
documents and verifies the few candidate matches word by word to rule out hash collisions.
The corpus is scanned once, without a shuffle. A benchmark too large for one broadcast is split into
chunks, and the corpus is scanned once per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.hashing import window_hashes
from ledgermatch.llm.ragged import (
    SPANS_TYPE,
    RaggedArray,
    Spans,
    run_start_mask,
    ranges,
)
from ledgermatch.llm.tables import (
    ROW_KEY,
    select_keyed_texts,
    alias_passthrough_columns,
    restore_passthrough_columns,
    join_results,
)
from ledgermatch.llm.tasks import Columns, share, with_batch_columns
from ledgermatch.llm.words import ALPHANUMERIC_TRANSLATION, Words
from ledgermatch.operators.joins import union_by_name
from ledgermatch.sources.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# Size limit for the benchmark text in one broadcast. Its hash index is about ten times larger.
MAX_CHUNK_BYTES = 2**23

CONTAMINATION_COLUMNS = (
    "n_words",
    "n_hit",
    "hit_spans",
    "item_ids",
    "contaminated",
    "clean_text",
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
    part_bytes: int = MAX_CHUNK_BYTES,
) -> DataFrame:
    """Match `docs` against the `benchmark` items (`item_id`, `text`) and add `CONTAMINATION_COLUMNS`.

    Words are alphanumeric runs, compared ignoring ASCII case. Items are split into overlapping n-grams
    of `window_words` words; a shorter item is a single n-gram. `hit_spans` holds the matched word ranges,
    `n_hit` their total word count, and `item_ids` the matched items, sorted as strings. A document is
    `contaminated` if at least `percent`% of its words match. `clean_text` has the matched spans removed.

    Null and empty texts have no words in either input. Items with a null id can match but are omitted
    from `item_ids`, and duplicate items are listed once. Each row of `docs` is evaluated independently.
    """
    *earlier_chunks, last_chunk = _split_benchmark(benchmark, part_bytes)
    if earlier_chunks:
        scans = (
            _match_benchmark_chunk(
                select_keyed_texts(docs), chunk, window_words
            ).filter(F.col("n_hit") > 0)
            for chunk in earlier_chunks
        )
        hits = union_by_name(
            *(
                materialize(scan.select(*ROW_KEY, "hit_spans", "item_ids"))
                for scan in scans
            )
        )
        agg_exprs = (
            F.flatten(F.collect_set(name)).alias(name)
            for name in ("hit_spans", "item_ids")
        )
        rows = join_results(docs, hits.groupBy(*ROW_KEY).agg(*agg_exprs))
    else:
        rows = alias_passthrough_columns(docs)
    has_hits = F.col("n_hit") > 0
    result_columns = {
        "contaminated": has_hits & (100 * F.col("n_hit") >= percent * F.col("n_words")),
        "clean_text": F.when(has_hits, F.col("clean_text")).otherwise(F.col("text")),
    }
    return restore_passthrough_columns(
        _match_benchmark_chunk(rows, last_chunk, window_words).withColumns(
            result_columns
        ),
        docs,
        *CONTAMINATION_COLUMNS,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, leaving the remaining rows unchanged."""
    return restore_passthrough_columns(
        find_contamination(
            alias_passthrough_columns(docs), benchmark, **options
        ).filter(~F.col("contaminated")),
        docs,
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove every span matched by `find_contamination` from `text`, keeping all rows."""
    annotated_docs = find_contamination(
        alias_passthrough_columns(docs), benchmark, **options
    )
    return restore_passthrough_columns(
        annotated_docs.withColumn("text", F.col("clean_text")), docs
    )


@dataclass(frozen=True)
class _NgramIndex:
    """Index of distinct n-grams of one width: sorted hashes, start positions, item postings and a hash prefix filter.

    A prompt prefix shared by thousands of items is stored once, so each occurrence is verified only once.
    """

    width: int
    hashes: np.ndarray
    firsts: np.ndarray
    holders: RaggedArray
    occupied: np.ndarray
    shift: int

    @staticmethod
    def of(item_words: Words, width: int, positions: np.ndarray) -> _NgramIndex:
        hashes = window_hashes(item_words.hashes.values, width)[positions]
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        positions = positions[order]

        # Resolve hash collisions by comparing words. Identical n-grams get the id of their first occurrence.
        is_run_start = run_start_mask(hashes)
        ngram_ids = np.arange(len(hashes))
        seen = {}
        collisions = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        ngram_ids[collisions] = list(
            map(
                seen.setdefault,
                _iter_ngram_bytes(item_words, positions[collisions], width),
                collisions.tolist(),
            )
        )

        rows = item_words.starts.row_at(positions)
        order = np.argsort(ngram_ids, kind="stable")
        order = order[run_start_mask(ngram_ids[order], rows[order])]
        starts = np.flatnonzero(run_start_mask(ngram_ids[order]))
        postings = RaggedArray(rows[order], np.append(starts, len(order)))
        distinct = order[starts]
        prefix_bits = len(distinct).bit_length() + 4
        prefix_filter = np.zeros(2**prefix_bits, bool)
        prefix_filter[hashes >> (64 - prefix_bits)] = True
        return _NgramIndex(
            width,
            hashes[distinct],
            positions[distinct],
            postings,
            prefix_filter,
            64 - prefix_bits,
        )

    def hits(self, words: Words, item_words: Words) -> tuple[Spans, np.ndarray]:
        """Return the span and n-gram id of each verified match in `words`."""
        hashes = window_hashes(words.hashes.values, self.width)
        positions = np.flatnonzero(self.occupied[hashes >> self.shift])
        positions = positions[
            words.starts.row_at(positions)
            == words.starts.row_at(positions + self.width - 1)
        ]
        low, high = (
            np.searchsorted(self.hashes, hashes[positions], side)
            for side in ("left", "right")
        )
        positions, ngram_ids = np.repeat(positions, high - low), ranges(low, high - low)
        candidate_pairs = zip(
            _iter_ngram_bytes(words, positions, self.width),
            _iter_ngram_bytes(item_words, self.firsts[ngram_ids], self.width),
        )
        is_match = np.fromiter(
            (doc_ngram == item_ngram for doc_ngram, item_ngram in candidate_pairs), bool
        )
        positions = positions[is_match]
        return (
            Spans(words.starts.row_at(positions), positions, positions + self.width),
            ngram_ids[is_match],
        )

    def items_with(self, ngram_id: int) -> np.ndarray:
        """Return the row indices of the benchmark items that contain the n-gram."""
        return self.holders.values[
            self.holders.offsets[ngram_id] : self.holders.offsets[ngram_id + 1]
        ]


def _iter_ngram_bytes(
    words: Words, positions: np.ndarray, width: int
) -> Iterator[bytes]:
    bounds = zip(
        words.starts.values[positions].tolist(),
        words.ends[positions + width - 1].tolist(),
    )
    return (b" ".join(words.folded[start:end].split()) for start, end in bounds)


def _build_ngram_indexes(item_words: Words, window_words: int) -> list[_NgramIndex]:
    word_counts = item_words.starts.sizes
    widths = np.minimum(word_counts, window_words)
    return [
        _NgramIndex.of(
            item_words,
            width,
            ranges(
                item_words.starts.offsets[:-1],
                np.where(widths == width, word_counts - width + 1, 0),
            ),
        )
        for width in np.unique(widths[widths > 0]).tolist()
    ]


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Hash-partition distinct items into chunks of at most `part_bytes`, not counting each chunk's largest item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    num_chunks = 1
    while True:
        chunk_key = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_chunks))
        chunk_sizes = dict(
            items.groupBy(chunk_key)
            .agg(F.sum(item_bytes) - F.max(item_bytes))
            .collect()
        ) or {0: 0}
        max_chunk_size = max(chunk_sizes.values())
        if max_chunk_size <= part_bytes:
            return [items.filter(chunk_key == chunk_id) for chunk_id in chunk_sizes]
        num_chunks = num_chunks * max_chunk_size // part_bytes + 1


def _match_benchmark_chunk(
    rows: DataFrame, chunk: DataFrame, window_words: int
) -> DataFrame:
    """Match `rows` against one benchmark chunk, merging in any hits from earlier chunks."""
    table = chunk.toArrow()
    chunk_words = Words.of(table["text"].combine_chunks(), ALPHANUMERIC_TRANSLATION)
    lookup = (
        chunk_words,
        np.array(table["item_id"].to_pylist(), object),
        _build_ngram_indexes(chunk_words, window_words),
    )
    broadcast_lookup = share(rows.sparkSession, lookup)
    has_prior_hits = "hit_spans" in rows.columns

    def match_batch(batch: pa.RecordBatch) -> Columns:
        item_words, item_ids, ngram_indexes = broadcast_lookup.value
        words = Words.of(batch["text"], ALPHANUMERIC_TRANSLATION)
        if has_prior_hits:
            spans = Spans.of_lists(batch["hit_spans"], words.starts)
            matched_ids = [
                set(prior_ids or ()) for prior_ids in batch["item_ids"].to_pylist()
            ]
        else:
            spans, matched_ids = Spans(*np.zeros((3, 0), np.int64)), [
                set() for _ in range(len(batch))
            ]
        for ngram_index in ngram_indexes:
            hits, ngram_ids = ngram_index.hits(words, item_words)
            spans += hits
            for row, ngram_id in set(zip(hits.rows.tolist(), ngram_ids.tolist())):
                matched_ids[row].update(item_ids[ngram_index.items_with(ngram_id)])
        spans = spans.merged()
        return {
            "n_words": words.starts.sizes,
            "n_hit": spans.covered(len(batch)),
            "hit_spans": spans.to_lists(words.starts),
            "item_ids": [sorted(ids - {None}) for ids in matched_ids],
            "clean_text": words.texts_without(spans),
        }

    result_schema = f"n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>, clean_text string"
    return with_batch_columns(rows, match_batch, result_schema)
