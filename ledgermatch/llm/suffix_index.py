"""Exact deduplication of long byte strings using a log-structured set of suffix arrays.

Each batch of documents gets a sparse suffix array: the anchor suffixes from `repeats.py`, sorted by
their leading bytes and then by stem fingerprint. Suffixes with the same stem share an entry, so even
a passage found in a third of the corpus takes one row. The new array is merge-joined with each
existing level to find long matches, and levels of equal size are then compacted, as in a binary
counter (Bentley and Saxe, 1980). After n batches there are at most log2(n) + 1 levels, and each entry
has been rewritten at most that many times.

Each array is a bucketed, sorted Parquet table, so scans and merges need no shuffle.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.money import coalesce_zero
from ledgermatch.llm.ragged import SPANS_TYPE, RaggedArray, Spans
from ledgermatch.llm.repeats import (
    WindowConfig,
    extract_anchored_spans,
    repeated_ranges,
)
from ledgermatch.llm.tables import (
    ROW_KEY,
    materialize_in_workspace,
    select_keyed_texts,
    settings,
    restore_passthrough_columns,
    join_results,
)
from ledgermatch.llm.tasks import Columns, with_batch_columns
from ledgermatch.llm.words import Words
from ledgermatch.operators.joins import salted_join, union_by_name
from ledgermatch.session import get_num_buckets
from ledgermatch.sources.folders import Folder
from ledgermatch.sources.scratch import materialize, new_scratch_path

MIN_REPEAT_BYTES = 400

SUFFIX_KEY = ("head", "stem")
ENTRY_SCHEMA = "head BIGINT, stem BIGINT, doc_id BIGINT, anchor INT, occurrences BIGINT"
MAX_BUCKETS = 100_000

# Lets a sort-merge join use the existing order within buckets instead of sorting them again.
BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class SuffixIndex:
    """A suffix index at `path`, either new or resumed from an earlier run. Document ids must be integers.

    A batch is committed when its manifest is published, so an interrupted batch is safe to retry.
    Levels not listed in the latest manifest can be deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        config: WindowConfig = WindowConfig(MIN_REPEAT_BYTES),
    ) -> None:
        self.spark = spark
        self.windows = config
        self._folder = Folder(spark, path).qualified_path()
        self._manifests = Folder(spark, f"{self._folder}/manifests")
        num_buckets = min(get_num_buckets(spark), MAX_BUCKETS)
        self._state = {
            "length": config.length,
            "buckets": num_buckets,
            "batches": [],
            "levels": [],
        }
        for latest_manifest in self._manifests.names()[-1:]:
            self._state = json.loads(self._manifests.read_text(latest_manifest))
        if self._state["length"] != config.length:
            raise ValueError(
                f"{path} indexes repeats of {self._state['length']} bytes, not {config.length}"
            )

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [size for size, _ in self._state["levels"]]

    def add(self, docs_df: DataFrame) -> DataFrame:
        """Index a batch of documents and return its long matches.

        A match is a suffix (`doc_id`, `anchor`) whose stem also occurs at (`earlier_doc_id`,
        `earlier_anchor`) in an existing level or, if those columns are null, elsewhere in the same batch.
        """
        batch_id = f"batch-{len(self._state['batches']):08d}-{uuid.uuid4().hex}"
        levels = list(self._state["levels"])
        extract_anchored_spans(select_keyed_texts(docs_df), self.windows).write.parquet(
            f"{self._folder}/{batch_id}/spans"
        )
        with settings(self.spark, BUCKET_ORDERING_CONF), ExitStack() as stack:
            level_size, array_path = 1, f"{batch_id}/array"
            entries_df = _build_entries(self._read("spans", [batch_id]))
            self._store_array(
                entries_df.repartition(self._state["buckets"], *SUFFIX_KEY), array_path
            )
            new_df = stack.enter_context(self._array(array_path))
            level_dfs = [
                stack.enter_context(self._array(level_path)) for _, level_path in levels
            ]

            matches_df = union_by_name(
                new_df.filter(F.col("occurrences") > 1),
                *(_merge_join_level(new_df, df) for df in level_dfs),
            )
            matches_df.drop("occurrences").write.parquet(
                f"{self._folder}/{batch_id}/matches"
            )

            while levels and levels[-1][0] == level_size:
                level_size += levels.pop()[0]
                array_path = f"{batch_id}/level-{level_size}"
                self._store_array(_merge_entries(new_df, level_dfs.pop()), array_path)
                new_df = stack.enter_context(self._array(array_path))

        state = self._state | {
            "batches": [*self._state["batches"], batch_id],
            "levels": [*levels, (level_size, array_path)],
        }
        self._manifests.publish_text(
            f"{len(state['batches']):08d}.json", json.dumps(state)
        )
        self._state = state
        return self._matches([batch_id])

    def remove_repeats(self, docs_df: DataFrame) -> DataFrame:
        """Remove repeats as in `remove_repeated_bytes`. `docs_df` must be the union of all batches added so far."""
        return _remove_ranges(
            docs_df,
            materialize_in_workspace(self.spark, lambda: self.repeated_ranges(docs_df)),
        )

    def repeated_ranges(self, docs_df: DataFrame) -> DataFrame:
        """Extend the matches from all batches to the exact byte or word `ranges` that repeat in `docs_df`."""
        batch_ids = self._state["batches"]
        stems_df = self._matches(batch_ids).select("stem").distinct()
        spans_df = materialize(
            salted_join(
                self._read("spans", batch_ids).drop("head", "anchor"),
                stems_df,
                ["stem"],
                "inner",
            )
        )
        return repeated_ranges(
            select_keyed_texts(docs_df), spans_df, self.windows, keep_first=False
        )

    def _read(
        self, table: str, batches: list[str], schema: str | None = None
    ) -> DataFrame:
        return self.spark.read.load(
            [f"{self._folder}/{batch_id}/{table}" for batch_id in batches],
            "parquet",
            schema,
        )

    def _matches(self, batches: list[str]) -> DataFrame:
        schema = "stem long, doc_id long, anchor int, earlier_doc_id long, earlier_anchor int"
        return self._read("matches", batches, schema)

    def _store_array(self, entries_df: DataFrame, array_path: str) -> None:
        writer = entries_df.write.bucketBy(self._state["buckets"], *SUFFIX_KEY).sortBy(
            *SUFFIX_KEY
        )
        with self._table_name() as name:
            writer.saveAsTable(name, "parquet", path=f"{self._folder}/{array_path}")

    @contextmanager
    def _array(self, array_path: str) -> Iterator[DataFrame]:
        keys = ", ".join(SUFFIX_KEY)
        location = f"{self._folder}/{array_path}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({ENTRY_SCHEMA}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) "
                f"INTO {self._state['buckets']} BUCKETS LOCATION '{location}'"
            )
            yield self.spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark keeps bucketing metadata only in its catalog. Dropping an external table preserves its files.
        """
        name = f"suffix_array_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def remove_repeated_bytes(
    docs_df: DataFrame,
    config: WindowConfig = WindowConfig(MIN_REPEAT_BYTES),
    batches: int = 4,
    passage_words: int | None = None,
) -> DataFrame:
    """Return `docs_df` with `n_bytes`, the `removed` byte ranges, the `kept_bytes` and their decoded `clean_text`.

    A byte is removed if it lies in a substring of `config.length` bytes that also occurs elsewhere, in
    the same document or another. All occurrences are removed, and matches never cross document
    boundaries. Null, empty and short texts are unchanged, and duplicate rows count as repeats. Removal
    may split a multi-byte character, whose remaining bytes appear as U+FFFD in `clean_text`.

    Byte matching misses passages with short words or different line breaks. If `passage_words` is set,
    a second index finds every sequence of that many words that also occurs elsewhere, ignoring
    whitespace and ASCII case. The columns above are unchanged, and three more are added:
    `n_passage_words`, the byte ranges of these `passages`, and the `unique_bytes` left after both passes.

    `batches` sets how many batches the documents are indexed in; it does not affect the result.
    """
    byte_ranges_df = _find_ranges_with_index(docs_df, config, batches)
    if passage_words is None:
        return _remove_ranges(docs_df, byte_ranges_df)
    word_ranges_df = _find_ranges_with_index(
        docs_df, WindowConfig(passage_words, of_words=True), batches
    )
    all_ranges_df = union_by_name(
        byte_ranges_df, word_ranges_df.withColumnRenamed("ranges", "word_ranges")
    )
    agg_exprs = (
        F.first(name, ignorenulls=True).alias(name)
        for name in ("ranges", "word_ranges")
    )
    return _remove_ranges(docs_df, all_ranges_df.groupBy(*ROW_KEY).agg(*agg_exprs))


def _find_ranges_with_index(
    docs_df: DataFrame, config: WindowConfig, batches: int
) -> DataFrame:
    """Build a temporary index of `docs_df`, materialize its `repeated_ranges`, then delete the index files."""
    spark = docs_df.sparkSession

    def build_ranges() -> DataFrame:
        index = SuffixIndex(spark, new_scratch_path(spark), config)
        for batch_num in range(batches):
            index.add(
                docs_df.filter(
                    F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch_num
                )
            )
        return index.repeated_ranges(docs_df)

    return materialize_in_workspace(spark, build_ranges)


def _build_entries(spans_df: DataFrame) -> DataFrame:
    """Aggregate spans into one entry per distinct suffix, with one of its locations and its occurrence count."""
    return spans_df.groupBy(*SUFFIX_KEY).agg(
        F.min("doc_id").cast("long").alias("doc_id"),
        F.min_by("anchor", "doc_id").alias("anchor"),
        F.count("*").alias("occurrences"),
    )


def _merge_entries(newer_df: DataFrame, older_df: DataFrame) -> DataFrame:
    """Merge two suffix arrays, summing occurrence counts. A suffix present in both keeps its older location."""
    entry = F.struct("doc_id", "anchor", "occurrences")
    new_df = newer_df.select(*SUFFIX_KEY, entry.alias("new"))
    old_df = older_df.select(*SUFFIX_KEY, entry.alias("old"))
    merged_entry = F.coalesce("old", "new").withField(
        "occurrences",
        coalesce_zero("old.occurrences") + coalesce_zero("new.occurrences"),
    )
    return (
        new_df.join(old_df.hint("merge"), list(SUFFIX_KEY), "full")
        .withColumn("entry", merged_entry)
        .select(*SUFFIX_KEY, "entry.*")
    )


def _merge_join_level(new_df: DataFrame, level_df: DataFrame) -> DataFrame:
    earlier_df = level_df.select(
        *SUFFIX_KEY,
        F.col("doc_id").alias("earlier_doc_id"),
        F.col("anchor").alias("earlier_anchor"),
    )
    return new_df.join(earlier_df.hint("merge"), list(SUFFIX_KEY))


def _remove_ranges(docs_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    has_passages = "word_ranges" in ranges_df.columns

    def clean_batch(batch: pa.RecordBatch) -> Columns:
        texts = RaggedArray.of_bytes(batch["text"])
        removed_spans = Spans.of_lists(batch["ranges"], texts).merged()
        kept_bytes = texts.without(removed_spans)
        columns = {
            "n_bytes": texts.sizes,
            "removed": removed_spans.to_lists(texts),
            "kept_bytes": kept_bytes.to_binary(),
        }
        return (
            {**columns, **_remove_passages(batch, removed_spans)}
            if has_passages
            else columns
        )

    added_ddl = f"n_bytes long, removed {SPANS_TYPE}, kept_bytes binary"
    passage_cols = ()
    if has_passages:
        added_ddl += (
            f", n_passage_words long, passages {SPANS_TYPE}, unique_bytes binary"
        )
        passage_cols = ("n_passage_words", "passages", "unique_bytes")
    cleaned_df = with_batch_columns(
        join_results(docs_df, ranges_df), clean_batch, added_ddl
    )
    cleaned_df = cleaned_df.withColumn(
        "clean_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )
    return restore_passthrough_columns(
        cleaned_df,
        docs_df,
        "n_bytes",
        "removed",
        "kept_bytes",
        "clean_text",
        *passage_cols,
    )


def _remove_passages(batch: pa.RecordBatch, removed_spans: Spans) -> Columns:
    """Compute the passage columns. A passage extends from the start of its first word to the end of its last."""
    words = Words.of(batch["text"])
    word_spans = Spans.of_lists(batch["word_ranges"], words.starts).merged()
    passages = Spans(
        word_spans.rows,
        words.starts.values[word_spans.starts],
        words.ends[word_spans.ends - 1],
    )
    return {
        "n_passage_words": word_spans.covered(len(batch)),
        "passages": passages.to_lists(words.texts),
        "unique_bytes": words.texts.without(
            (removed_spans + passages).merged()
        ).to_binary(),
    }
