"""Cluster near-duplicate texts as connected components of a similarity graph over word shingle sets.

1. Texts with identical sets collapse into one node, so exact duplicates add no comparisons.
2. Nodes are bucketed by LSH banding. Buckets with the same minimum node are merged into one
   neighbourhood, which covers every candidate pair without enumerating the pairs.
3. A task compares the full sets within a neighbourhood and returns only a spanning forest.
4. A neighbourhood too large for one task is split into blocks. Components that remain disconnected
   are then compared across blocks, so no candidate pair is missed. The largest component is never
   compared with itself, which keeps the cost linear for a very large cluster of near-duplicates.

Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.minmax import LshBanding
from ledgermatch.llm.ragged import RaggedArray, sizes_to_offsets
from ledgermatch.llm.tables import ROW_KEY, dedup_priority
from ledgermatch.llm.tasks import Columns, flat_map_groups, flat_map_rows, group_starts
from ledgermatch.llm.words import Words
from ledgermatch.operators.components import find_connected_components
from ledgermatch.operators.joins import lookup_join, salted_join
from ledgermatch.operators.skew import hot_key_condition
from ledgermatch.sources.scratch import materialize

BLOCK_PAIR_KEY = ("pivot", "block", "other_block")

# Up to this many blocks, replicating texts to every block shuffles fewer bytes than pruning by shingle first.
BLOCK_COUNT_THRESHOLD = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Configuration for near-duplicate detection.

    Texts with at least `fewest_words` words match if the Jaccard similarity of their shingle sets is
    at least `percent` percent. Tasks compare blocks of about `block_shingles` shingles; the block
    size does not affect the results.
    """

    shingle_words: int
    percent: int
    banding: LshBanding
    fewest_words: int = 1
    block_shingles: int = 500_000


def cluster_similar_texts(
    texts_df: DataFrame, subkey_cols: Sequence[str], config: SimilarityConfig
) -> DataFrame:
    """Return each text's key, `n_shingles` and the `first` key of its cluster, skipping texts with too few words.

    A text's key is `ROW_KEY` plus `subkey_cols`; `first` is a `dedup_priority` struct.
    """
    key_cols = [*ROW_KEY, *subkey_cols]
    sketches_df = materialize(_build_sketches(texts_df, key_cols, config))
    distinct_sets_df = sketches_df.groupBy("digest", "n_shingles").agg(
        F.min(dedup_priority(*subkey_cols)).alias("first"),
        F.first("buckets").alias("buckets"),
    )
    # Sort before assigning ids so that they are deterministic across task retries.
    nodes_df = materialize(
        distinct_sets_df.sortWithinPartitions("digest").withColumn(
            "node", F.monotonically_increasing_id()
        )
    )

    members_df = materialize(_build_neighbourhoods(nodes_df))
    candidate_keys_df = nodes_df.join(
        members_df.select("node").distinct(), "node"
    ).select("node", "first.*")
    candidate_texts_df = lookup_join(
        texts_df,
        candidate_keys_df,
        key_cols,
        "inner",
        hot_key_condition(sketches_df, key_cols),
    )
    candidates_df = materialize(
        candidate_texts_df.select("node", "text").dropDuplicates(["node"])
    )
    roots_df = _find_components(members_df, candidates_df, config)

    labelled_df = materialize(
        _with_roots(nodes_df.select("node", "digest", "first"), roots_df)
    )
    representatives_df = labelled_df.groupBy("root").agg(F.min("first").alias("first"))
    clusters_df = salted_join(
        labelled_df.select("digest", "root"), representatives_df, ["root"]
    ).drop("root")
    return salted_join(sketches_df.drop("buckets"), clusters_df, ["digest"]).drop(
        "digest"
    )


def find_spanning_edges(
    sets: RaggedArray, labels: np.ndarray, threshold_pct: int
) -> Iterator[tuple[int, int]]:
    """Traverse the Jaccard similarity graph of `sets` and yield label pairs that form a spanning forest.

    Sets with the same label are treated as already connected, but similarity to other labels is
    still evaluated per set.
    """
    sizes, set_ids = sets.sizes, sets.owners()
    vocabulary, shingle_ids = np.unique(sets.values, return_inverse=True)
    sample_labels = np.empty(len(vocabulary), labels.dtype)
    sample_labels[shingle_ids] = labels[set_ids]
    is_cross_label = np.zeros(len(vocabulary), bool)
    is_cross_label[shingle_ids[sample_labels[shingle_ids] != labels[set_ids]]] = True
    shingle_ids, set_ids = (
        shingle_ids[is_cross_label[shingle_ids]],
        set_ids[is_cross_label[shingle_ids]],
    )
    shared_shingles = RaggedArray(
        shingle_ids, np.searchsorted(set_ids, np.arange(len(sets) + 1))
    )

    unvisited = 100 * shared_shingles.sizes >= threshold_pct * sizes
    in_current_set = np.zeros(len(vocabulary), bool)
    for seed in np.flatnonzero(unvisited):
        matched_labels, frontier = labels[[seed]], []
        while True:
            if len(matched_labels):
                discovered = unvisited & np.isin(labels, matched_labels)
                frontier.extend(np.flatnonzero(discovered))
                unvisited &= ~discovered
                if frontier:
                    shingle_ids = shingle_ids[unvisited[set_ids]]
                    set_ids = set_ids[unvisited[set_ids]]
            if not frontier or not len(set_ids):
                break
            current = frontier.pop()
            current_shingles = shared_shingles.values[
                shared_shingles.offsets[current] : shared_shingles.offsets[current + 1]
            ]
            in_current_set[current_shingles] = True
            overlaps = np.bincount(
                set_ids[in_current_set[shingle_ids]], minlength=len(sets)
            )
            in_current_set[current_shingles] = False
            matched_labels = np.unique(
                labels[
                    unvisited
                    & (
                        100 * overlaps
                        >= threshold_pct * (sizes + sizes[current] - overlaps)
                    )
                ]
            )
            yield from ((labels[seed], label) for label in matched_labels)


def _build_sketches(
    texts_df: DataFrame, key_cols: Sequence[str], config: SimilarityConfig
) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, Columns]:
        words = Words.of(batch["text"])
        sets, has_min_words = (
            words.shingle_sets(config.shingle_words),
            words.starts.sizes >= config.fewest_words,
        )
        sets = RaggedArray(
            sets.values[np.repeat(has_min_words, sets.sizes)],
            sizes_to_offsets(sets.sizes[has_min_words]),
        )
        buckets = config.banding.keys(sets)
        return np.flatnonzero(has_min_words), {
            "n_shingles": sets.sizes,
            "digest": [xxhash.xxh3_128_digest(row) for row in sets.rows()],
            "buckets": pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * buckets.shape[1], buckets.ravel()
            ),
        }

    return flat_map_rows(
        texts_df,
        sketch_batch,
        "n_shingles long, digest binary, buckets array<long>",
        key_cols,
    )


def _build_neighbourhoods(nodes_df: DataFrame) -> DataFrame:
    """Return (`pivot`, `node`, `n_shingles`), pairing each node with the minimum node of each LSH bucket it shares."""
    banded_df = nodes_df.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    buckets_df = banded_df.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("members")
    )
    shared_buckets_df = buckets_df.filter(F.col("members") > 1).drop("members")
    return (
        salted_join(banded_df, shared_buckets_df, ["bucket"], "inner")
        .drop("bucket")
        .distinct()
    )


def _find_components(
    members_df: DataFrame, candidates_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (`node`, `root`) for each node that is connected to a node with a smaller id."""
    block_counts_df = members_df.groupBy("pivot").agg(
        _block_count(F.lit(True), config).alias("blocks")
    )
    hot_pivots_df = materialize(block_counts_df.filter(F.col("blocks") > 1))
    block_id = _block_id(F.coalesce("blocks", F.lit(1)))
    block_pairs_df = salted_join(members_df, hot_pivots_df, ["pivot"]).withColumns(
        {"block": block_id, "other_block": block_id}
    )
    roots_df = find_connected_components(
        _find_verified_edges(
            block_pairs_df.withColumn("root", F.col("node")), candidates_df, config
        )
    )
    if hot_pivots_df.isEmpty():
        return roots_df

    hot_members_df = _with_roots(
        salted_join(members_df, hot_pivots_df, ["pivot"], "inner"), roots_df
    )
    if not hot_pivots_df.filter(F.col("blocks") > BLOCK_COUNT_THRESHOLD).isEmpty():
        hot_members_df = _prune_candidates(
            materialize(hot_members_df), candidates_df, config
        )
    new_edges_df = materialize(
        _find_verified_edges(
            _cross_component_block_pairs(materialize(hot_members_df), config),
            candidates_df,
            config,
        )
    )
    return (
        roots_df
        if new_edges_df.isEmpty()
        else find_connected_components(roots_df.union(new_edges_df))
    )


def _prune_candidates(
    members_df: DataFrame, candidates_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop members that share too few shingles with other components to form a new edge.

    Applies only to neighbourhoods with more than `BLOCK_COUNT_THRESHOLD` blocks. This filters out
    texts whose LSH collisions come only from boilerplate.
    """

    def explode_shingles(batch: pa.RecordBatch) -> tuple[np.ndarray, Columns]:
        sets = Words.of(batch["text"]).shingle_sets(config.shingle_words)
        return sets.owners(), {"shingle": sets.values.view(np.int64)}

    is_large = F.col("blocks") > BLOCK_COUNT_THRESHOLD
    texts_df = (
        members_df.filter(is_large)
        .select("node", "root", "n_shingles")
        .distinct()
        .join(candidates_df, "node")
    )
    shingles_df = materialize(
        flat_map_rows(
            texts_df, explode_shingles, "shingle long", ["node", "root", "n_shingles"]
        )
    )
    shared_shingles_df = (
        shingles_df.groupBy("shingle")
        .agg((F.min("root") < F.max("root")).alias("crosses"))
        .filter("crosses")
    )
    shared_counts_df = (
        salted_join(shingles_df, shared_shingles_df, ["shingle"], "inner")
        .groupBy("node", "n_shingles")
        .count()
    )
    eligible_df = shared_counts_df.filter(
        100 * F.col("count") >= config.percent * F.col("n_shingles")
    ).select("node")
    return members_df.filter(~is_large).unionByName(
        members_df.filter(is_large).join(eligible_df, "node", "left_semi")
    )


def _cross_component_block_pairs(
    members_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build block pairs that compare each member outside a neighbourhood's largest component with all other members."""
    component_sizes_df = members_df.groupBy("pivot", "root").count()
    largest_df = component_sizes_df.groupBy("pivot").agg(
        F.max(F.struct("count", "root"))["root"].alias("largest")
    )
    with_largest_df = salted_join(members_df, largest_df, ["pivot"])
    in_largest = F.col("root") == F.col("largest")
    block_counts_df = with_largest_df.groupBy("pivot").agg(
        _block_count(~in_largest, config).alias("outer"),
        _block_count(in_largest, config).alias("inner"),
    )
    outer_blocks = F.col("outer")
    inner_blocks = F.col("inner")
    block_id = F.when(in_largest, outer_blocks + _block_id(inner_blocks)).otherwise(
        _block_id(outer_blocks)
    )
    paired_block_ids = F.sequence(
        F.lit(0),
        F.when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1,
    )
    return (
        salted_join(
            with_largest_df,
            block_counts_df.filter(outer_blocks > 0),
            ["pivot"],
            "inner",
            sized_like=members_df,
        )
        .select(
            "pivot",
            "node",
            "root",
            block_id.alias("own"),
            F.explode(paired_block_ids).alias("partner"),
        )
        .withColumns(
            {
                "block": F.least("own", "partner"),
                "other_block": F.greatest("own", "partner"),
            }
        )
    )


def _find_verified_edges(
    block_pairs_df: DataFrame, candidates_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify the candidates within each block pair and return the spanning edges as pairs of roots."""

    def verify_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, Columns]:
        sets = Words.of(batch["text"]).shingle_sets(config.shingle_words)
        labels = batch["root"].to_numpy()
        bounds = [*group_starts(batch, BLOCK_PAIR_KEY), len(batch)]
        edges = []
        for start, end in zip(bounds, bounds[1:]):
            offsets = sets.offsets[start : end + 1]
            group_sets = RaggedArray(
                sets.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            edges.extend(
                find_spanning_edges(group_sets, labels[start:end], config.percent)
            )
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        return np.zeros_like(src), {"one": src, "other": dst}

    texts_df = block_pairs_df.select(*BLOCK_PAIR_KEY, "node", "root").join(
        candidates_df, "node"
    )
    return flat_map_groups(
        texts_df,
        BLOCK_PAIR_KEY,
        ["root"],
        "text",
        verify_batch,
        "one long, other long",
        [],
    )


def _block_count(condition: Column, config: SimilarityConfig) -> Column:
    """Count the blocks needed for members matching `condition`. A minimum weight bounds the sets per block."""
    weight = F.least(F.greatest("n_shingles", F.lit(200)), F.lit(config.block_shingles))
    return F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / config.block_shingles)


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node", "pivot"), num_blocks)


def _with_roots(nodes_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    return nodes_df.join(roots_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
