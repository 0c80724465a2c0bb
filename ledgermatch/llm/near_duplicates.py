"""Near-duplicate detection using LSH on min-max signatures, with candidates verified on full shingle sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.minmax import LshBanding
from ledgermatch.llm.similar_texts import SimilarityConfig, cluster_similar_texts
from ledgermatch.llm.tables import (
    ROW_KEY,
    materialize_in_workspace,
    select_keyed_texts,
    dedup_priority,
    restore_passthrough_columns,
    join_results,
)
from ledgermatch.operators.joins import union_by_name

# Allows a false negative rate of 1 in 100,000 exactly at the threshold. At 80%, this requires 38 bands of 6 rows.
TARGET_RECALL = 0.99999
SIGNATURE_LENGTH = 256


def document_similarity(shingle_words: int = 5, percent: int = 80) -> SimilarityConfig:
    """Build a config that matches documents whose shingle sets have a Jaccard similarity of at least `percent`%."""
    return SimilarityConfig(
        shingle_words,
        percent,
        LshBanding.tuned(percent / 100, TARGET_RECALL, SIGNATURE_LENGTH),
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig | None = None
) -> DataFrame:
    """Cluster near duplicates and return (`doc_id`, `n_shingles`, `component_id`, `kept`) for each row of `docs`.

    Words are split on whitespace and compared ignoring ASCII case. A text shorter than the shingle
    size is a single shingle; null, empty and blank texts have no shingles and never match.
    `component_id` is the smallest id in the connected component, and `kept` flags that document,
    including any duplicate rows of it. Other columns are ignored.
    """
    return _cluster_documents(docs, config).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig | None = None
) -> DataFrame:
    """Keep one row per cluster from `find_near_duplicate_groups`, preserving all columns of `docs`."""
    canonical_keys = (
        _cluster_documents(docs, config)
        .filter("kept")
        .groupBy(*ROW_KEY)
        .agg((F.count("*") > 1).alias("repeated"))
    )
    deduplicated = join_results(
        docs, canonical_keys.filter(~F.col("repeated")), "left_semi"
    )
    if not canonical_keys.filter("repeated").isEmpty():
        deduplicated = deduplicated.union(
            join_results(
                docs, canonical_keys.filter("repeated"), "left_semi"
            ).dropDuplicates(list(ROW_KEY))
        )
    return restore_passthrough_columns(deduplicated, docs)


def _cluster_documents(docs: DataFrame, config: SimilarityConfig | None) -> DataFrame:
    def build_clusters() -> DataFrame:
        texts = select_keyed_texts(docs)
        blank_texts = texts.filter(~F.coalesce("text", F.lit("")).rlike(r"\S"))
        singletons = blank_texts.select(
            *ROW_KEY,
            F.lit(0).cast("long").alias("n_shingles"),
            dedup_priority().alias("first"),
        )
        return union_by_name(
            cluster_similar_texts(texts, [], config or document_similarity()),
            singletons,
        ).select(
            *ROW_KEY,
            "n_shingles",
            F.col("first.doc_id").alias("component_id"),
            (F.col("first") == dedup_priority()).alias("kept"),
        )

    return materialize_in_workspace(docs.sparkSession, build_clusters)
