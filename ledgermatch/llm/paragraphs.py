"""Passage-level deduplication that keeps only the first occurrence of each passage in a corpus.

Paragraphs (the lines of a text) are bucketed with MinHash LSH regardless of length. Candidate pairs are
verified by exact Jaccard similarity and clustered into connected components, where all but the first
paragraph are duplicates. A run of one or more duplicates is removed if it meets the minimum passage length.

Paragraph similarity misses passages that are embedded in a longer paragraph or have different
line breaks. Those are detected by exact word matching in `repeats.py`.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.minmax import LshBanding
from ledgermatch.llm.ragged import SPANS_TYPE, Spans
from ledgermatch.llm.repeats import (
    WindowConfig,
    extract_anchored_spans,
    repeated_ranges,
)
from ledgermatch.llm.similar_texts import SimilarityConfig, cluster_similar_texts
from ledgermatch.llm.tables import (
    ROW_KEY,
    materialize_in_workspace,
    select_keyed_texts,
    dedup_priority,
    alias_passthrough_columns,
    restore_passthrough_columns,
    join_results,
)
from ledgermatch.llm.tasks import Columns, with_batch_columns
from ledgermatch.llm.words import Words
from ledgermatch.operators.joins import salted_join, union_by_name
from ledgermatch.sources.scratch import materialize

MIN_PASSAGE_WORDS = 50

# Allow a 0.1% false negative rate for pairs exactly at the threshold. At 80% this needs 14 bands of 4 rows.
TARGET_RECALL = 0.999
SIGNATURE_LENGTH = 64

RESULT_COLUMNS = (
    "n_words",
    "n_removed_words",
    "n_removed_paragraphs",
    "removed",
    "clean_text",
)


def paragraph_similarity(
    shingle_words: int = 5,
    threshold_percent: int = 80,
    min_passage_words: int = MIN_PASSAGE_WORDS,
) -> SimilarityConfig:
    """Build the paragraph deduplication config from an inclusive Jaccard threshold and a minimum passage length."""
    return SimilarityConfig(
        shingle_words,
        threshold_percent,
        LshBanding.tuned(threshold_percent / 100, TARGET_RECALL, SIGNATURE_LENGTH),
        min_passage_words,
    )


def find_repeated_passages(
    docs: DataFrame, config: SimilarityConfig | None = None
) -> DataFrame:
    """Add `RESULT_COLUMNS` to `docs`: the `removed` word ranges, their counts, and the deduplicated `clean_text`.

    A passage has at least `config.fewest_words` words. It is removed if it consists of paragraphs that are
    not the first in their clusters, or if it exactly matches an earlier passage in the same document or
    one with a smaller id. Words are split on whitespace and compared ignoring ASCII case.
    Shorter duplicates, such as standalone headings and stock phrases, are kept.

    If nothing is removed, `clean_text` equals `text`, including for null and empty texts. Duplicate rows
    of the same document are not deduplicated against each other.
    """
    config = config or paragraph_similarity()
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    duplicate_paragraphs = materialize_in_workspace(
        spark, lambda: _find_duplicate_paragraphs(texts, config)
    )
    duplicate_passages = materialize_in_workspace(
        spark,
        lambda: _find_duplicate_passage_ranges(
            texts, WindowConfig(config.fewest_words, of_words=True)
        ),
    )
    first_non_null_exprs = (
        F.first(name, ignorenulls=True).alias(name) for name in ("lines", "ranges")
    )
    removals = (
        union_by_name(duplicate_paragraphs, duplicate_passages)
        .groupBy(*ROW_KEY)
        .agg(*first_non_null_exprs)
    )

    def apply_removals(batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        lines = batch["lines"]
        line_counts = lines.value_lengths().fill_null(0).to_numpy()
        duplicate_spans = words.line_spans(
            np.repeat(np.arange(len(batch)), line_counts), lines.flatten().to_numpy()
        )
        removed_paragraphs = _filter_long_runs(duplicate_spans, config.fewest_words)
        removed_spans = (
            removed_paragraphs + Spans.of_lists(batch["ranges"], words.starts)
        ).merged()
        return {
            "n_words": words.starts.sizes,
            "n_removed_words": removed_spans.covered(len(batch)),
            "n_removed_paragraphs": np.bincount(
                removed_paragraphs.rows, minlength=len(batch)
            ),
            "removed": removed_spans.to_lists(words.starts),
            "clean_text": words.texts_without(removed_spans),
        }

    result_schema = f"n_words long, n_removed_words long, n_removed_paragraphs long, removed {SPANS_TYPE}, clean_text string"
    results = with_batch_columns(
        join_results(docs, removals), apply_removals, result_schema
    )
    return restore_passthrough_columns(
        results.withColumn(
            "clean_text", F.when(F.isnotnull("text"), F.col("clean_text"))
        ),
        docs,
        *RESULT_COLUMNS,
    )


def remove_repeated_passages(
    docs: DataFrame, config: SimilarityConfig | None = None
) -> DataFrame:
    """Remove duplicate passages from `text` and drop rows that contained only duplicate passages."""
    results = find_repeated_passages(alias_passthrough_columns(docs), config)
    retained_docs = results.filter(
        (F.col("n_removed_words") == 0) | (F.col("n_removed_words") < F.col("n_words"))
    )
    return restore_passthrough_columns(
        retained_docs.withColumn("text", F.col("clean_text")), docs
    )


def _find_duplicate_paragraphs(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (`ROW_KEY`, `lines`) with the indices of lines that are not the first in their cluster."""
    lines = texts.select(
        *ROW_KEY, F.posexplode(F.split("text", "\n")).alias("line", "text")
    )
    clusters = cluster_similar_texts(
        lines.filter(F.col("text") != ""), ["line"], replace(config, fewest_words=1)
    )
    duplicates = clusters.filter(F.col("first") != dedup_priority("line"))
    return duplicates.groupBy(*ROW_KEY).agg(F.collect_set("line").alias("lines"))


def _filter_long_runs(paragraphs: Spans, min_words: int) -> Spans:
    """Return the paragraphs in consecutive runs of at least `min_words` words. Blank lines do not end a run."""
    runs = paragraphs.merged()
    run_lengths = (runs.ends - runs.starts)[
        np.searchsorted(runs.starts, paragraphs.starts, "right") - 1
    ]
    in_long_run = run_lengths >= min_words
    return Spans(
        paragraphs.rows[in_long_run],
        paragraphs.starts[in_long_run],
        paragraphs.ends[in_long_run],
    )


def _find_duplicate_passage_ranges(
    texts: DataFrame, window_config: WindowConfig
) -> DataFrame:
    spans = materialize(
        extract_anchored_spans(texts, window_config).drop("head", "anchor")
    )
    duplicate_stems = (
        spans.groupBy("stem")
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select("stem")
    )
    return repeated_ranges(
        texts,
        materialize(salted_join(spans, duplicate_stems, ["stem"], "inner")),
        window_config,
        keep_first=True,
    )
