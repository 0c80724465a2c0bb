"""Score documents by masked pseudo-likelihood (Salazar et al., "Masked Language Model Scoring", 2020).

Each word is masked in turn and predicted from bidirectional context by a `WindowNetwork`. A document's
score is the sum of these log-probabilities. The network predicts a word's output class (cell). The most
frequent words have their own class; the rest share classes and split the probability by corpus frequency.
Frequent word counts are broadcast with the network, and rare word counts are joined to the documents.

The network is trained on every word in the corpus. In each step, every task trains a replica on a subset
of its documents, and the replicas are averaged in a shuffle, weighted by the number of words processed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.ragged import RaggedArray, run_start_mask
from ledgermatch.llm.tables import (
    ROW_KEY,
    materialize_in_workspace,
    select_keyed_texts,
    most_frequent_condition,
    restore_passthrough_columns,
    join_results,
)
from ledgermatch.llm.tasks import Columns, flat_map_rows, map_batches, share, slices
from ledgermatch.llm.window_network import TokenStream, WindowNetwork
from ledgermatch.llm.words import Words
from ledgermatch.operators.joins import salted_join, union_by_name
from ledgermatch.sources.scratch import materialize

# Limits the broadcast size. Counts of out-of-vocabulary words stay in a DataFrame.
VOCABULARY_SIZE = 2**18
AVERAGING_STEPS = 4
LEARNING_RATE = 0.01
BATCH_TOKENS = 2048
WORD_COUNT_BUFFER_SIZE = 4_000_000

SCORE_COLUMNS = (
    "n_words",
    "log_likelihood",
    "mean_log_likelihood",
    "pseudo_perplexity",
)


@dataclass(frozen=True)
class MaskedModel:
    """A trained network and its vocabulary.

    `words` holds the vocabulary's word hashes in descending order of `counts`. The `rare_counts` table
    holds (`word`, `occurrences`) for out-of-vocabulary words. `other_words` and `other_count` are their
    distinct and total counts, each including one occurrence reserved for an unseen word.

    The table is only valid while the application runs. To save a model, write the table and pickle `in_memory()`.
    """

    network: WindowNetwork
    words: np.ndarray
    counts: np.ndarray
    other_words: int
    other_count: int
    weights: np.ndarray | None = None
    rare_counts: DataFrame | None = None

    def in_memory(self) -> MaskedModel:
        """Return a bounded-size copy of the model without `rare_counts`."""
        return replace(self, rare_counts=None)

    def cell_counts(self) -> np.ndarray:
        """Return the total word count for each of the network's output classes."""
        return np.bincount(
            self._cells[:-1],
            np.append(self.counts, self.other_count),
            self.network.cells,
        )

    def batches(self, ranks: RaggedArray) -> Iterator[TokenStream]:
        """Concatenate texts into a padded stream and yield batches with overlapping context on each side."""
        context_radius = self.network.reach
        padding_id = len(self.words) + 1
        tokens, _ = ranks.spaced(context_radius, padding_id)
        stream = TokenStream(
            self._inputs[tokens], self._cells[tokens], tokens != padding_id
        )
        for start in range(0, len(stream) - 2 * context_radius, BATCH_TOKENS):
            yield stream[start : start + BATCH_TOKENS + 2 * context_radius]

    def ranks(self, hashes: RaggedArray) -> RaggedArray:
        """Map each word hash to its index in `words`, or to `len(words)` if it is out of vocabulary."""
        ranks = self._index.get_indexer(hashes.values.view(np.int64))
        return RaggedArray(np.where(ranks < 0, len(self.words), ranks), hashes.offsets)

    def log_probabilities(self, texts: pa.Array) -> RaggedArray:
        """Return the log-probability of each word in each text, given its context.

        Intended for small inputs on the driver. Use `score_texts` to score a DataFrame.
        """
        hashes = Words.of(texts).hashes
        ranks = self.ranks(hashes)
        scores = self.rank_log_probabilities(ranks)
        is_rare = ranks.values == len(self.words)
        if is_rare.any() and self.other_words > 1:
            rare_hashes = hashes.values.view(np.int64)[is_rare].tolist()
            counts = dict(
                self.rare_counts.where(F.col("word").isin(set(rare_hashes))).collect()
            )
            scores.values[is_rare] += np.log(
                [counts.get(word, 1) for word in rare_hashes]
            )
        return scores

    def rank_log_probabilities(self, ranks: RaggedArray) -> RaggedArray:
        """Compute log-probabilities from `ranks` alone, omitting the log-count term for rare words."""
        context_radius = self.network.reach
        class_log_probs = [
            self.network.log_probabilities(self.weights, batch)[
                batch.is_word[context_radius:-context_radius]
            ]
            for batch in self.batches(ranks)
        ]
        return RaggedArray(
            np.concatenate([[], *class_log_probs]) + self._log_shares[ranks.values],
            ranks.offsets,
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.words)

    @cached_property
    def _cells(self) -> np.ndarray:
        """Output class for each rank, followed by the out-of-vocabulary and padding classes."""
        return np.append(
            _map_ranks_to_slots(len(self.words), self.network.cells - 1),
            [self.network.cells - 1, 0],
        )

    @cached_property
    def _inputs(self) -> np.ndarray:
        """Embedding index for each rank, followed by the out-of-vocabulary and padding indices."""
        num_embeddings = self.network.embedded_words
        return np.append(
            np.minimum(np.arange(len(self.words)), num_embeddings - 2),
            [num_embeddings - 2, num_embeddings - 1],
        )

    @cached_property
    def _log_shares(self) -> np.ndarray:
        counts = np.append(self.counts, 1)
        return np.log(counts / self.cell_counts()[self._cells[:-1]])


def train_masked_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    epochs: int = 1,
    steps_per_epoch: int = AVERAGING_STEPS,
    vocabulary_words: int = VOCABULARY_SIZE,
) -> MaskedModel:
    """Build a vocabulary from `docs.text`, then train on every word for `epochs` epochs.

    Words are split on whitespace, ignoring ASCII case. Rows are not deduplicated. A corpus with no
    words produces an empty vocabulary, and the model assigns every word a probability of 1.
    """
    texts = docs.select(F.col("text").cast("string"))
    word_counts = materialize_in_workspace(
        docs.sparkSession, lambda: _count_words(texts)
    )
    in_vocabulary = most_frequent_condition(word_counts, vocabulary_words)
    vocabulary = (
        word_counts.where(in_vocabulary)
        .toArrow()
        .sort_by([("occurrences", "descending"), ("word", "ascending")])
    )
    num_rare_words, rare_occurrences = (
        word_counts.where(~in_vocabulary)
        .agg(F.count("*"), F.sum("occurrences"))
        .first()
    )
    words, occurrences = (column.to_numpy() for column in vocabulary.columns)
    model = MaskedModel(
        network, words, occurrences, num_rare_words + 1, (rare_occurrences or 0) + 1
    )

    weights = network.initial_weights(model.cell_counts())
    total_steps = epochs * steps_per_epoch
    for step in range(total_steps):
        shard = texts.where(
            F.pmod(F.xxhash64("text"), F.lit(steps_per_epoch)) == step % steps_per_epoch
        )
        weights = _train_and_average_weights(
            shard,
            replace(model, weights=weights),
            LEARNING_RATE * (1 - step / total_steps),
        )
    return replace(
        model, weights=weights, rare_counts=word_counts.where(~in_vocabulary)
    )


def score_texts(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add `SCORE_COLUMNS` to `docs`, computed over each full text using natural logarithms.

    Rows are scored independently, and unseen words are given a count of 1. A null, empty or
    blank text has no words, a `log_likelihood` of 0, and a null mean and perplexity.
    """
    mean_log_likelihood = F.try_divide("log_likelihood", "n_words")
    scored = join_results(
        docs,
        materialize_in_workspace(
            docs.sparkSession,
            lambda: _compute_log_likelihoods(select_keyed_texts(docs), model),
        ),
    )
    return restore_passthrough_columns(
        scored.withColumns(
            {
                "mean_log_likelihood": mean_log_likelihood,
                "pseudo_perplexity": F.exp(-mean_log_likelihood),
            }
        ),
        docs,
        *SCORE_COLUMNS,
    )


def _compute_log_likelihoods(texts: DataFrame, model: MaskedModel) -> DataFrame:
    """Return (`ROW_KEY`, `n_words`, `log_likelihood`), adding rare word log-counts to the broadcast model's scores."""
    broadcast_model = share(texts.sparkSession, model.in_memory())

    def score_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, Columns]:
        hashes = Words.of(batch["text"]).hashes
        ranks = broadcast_model.value.ranks(hashes)
        scores = broadcast_model.value.rank_log_probabilities(ranks)
        return np.arange(len(batch)), {
            "n_words": scores.sizes,
            "term": np.bincount(scores.owners(), scores.values, len(scores)),
            "rare": _count_words_per_text(
                hashes, np.flatnonzero(ranks.values == len(broadcast_model.value.words))
            ),
        }

    score_schema = (
        "n_words long, term double, rare array<struct<word:long, times:long>>"
    )
    scored = materialize(flat_map_rows(texts, score_batch, score_schema, ROW_KEY))
    # Skip words that occur once, since log(1) = 0.
    repeated_rare_counts = model.rare_counts.where(F.col("occurrences") > 1)
    joined = salted_join(
        scored.select(*ROW_KEY, F.inline("rare")),
        repeated_rare_counts,
        ["word"],
        "inner",
    )
    rare_terms = joined.select(
        *ROW_KEY, (F.col("times") * F.log("occurrences")).alias("term")
    )
    # Each duplicate row contributes all its terms and one non-null `n_words`, so divide by that count.
    log_likelihood = (F.sum("term") / F.count("n_words")).alias("log_likelihood")
    return (
        union_by_name(scored.drop("rare"), rare_terms)
        .groupBy(*ROW_KEY)
        .agg(F.max("n_words").alias("n_words"), log_likelihood)
    )


def _count_words_per_text(hashes: RaggedArray, positions: np.ndarray) -> pa.Array:
    """Count the words at `positions`, returning a list of (`word`, `times`) for each text."""
    rows = hashes.row_at(positions)
    words = hashes.values[positions].view(np.int64)
    words = words[np.lexsort((words, rows))]
    starts = np.flatnonzero(run_start_mask(rows, words))
    word_counts = pa.StructArray.from_arrays(
        [words[starts], np.diff(starts, append=len(words))], ["word", "times"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows[starts], np.arange(len(hashes) + 1)), word_counts
    )


def _map_ranks_to_slots(num_ranks: int, num_slots: int) -> np.ndarray:
    """Map ranks to slots. The first 75% of slots hold one rank each, and the rest are assigned round-robin."""
    ranks = np.arange(num_ranks)
    num_dedicated = 3 * num_slots // 4
    return np.where(
        ranks < num_dedicated,
        ranks,
        num_dedicated + (ranks - num_dedicated) % (num_slots - num_dedicated),
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_hashes(hashes: list[np.ndarray]) -> Columns:
        words, occurrences = np.unique(
            np.concatenate(hashes).view(np.int64), return_counts=True
        )
        return {"word": words, "occurrences": occurrences}

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in slices(batches):
            buffer.append(Words.of(batch["text"]).hashes.values)
            if sum(map(len, buffer)) >= WORD_COUNT_BUFFER_SIZE:
                yield count_hashes(buffer)
                buffer = []
        if buffer:
            yield count_hashes(buffer)

    partial_counts = map_batches(texts, count_partition, "word long, occurrences long")
    return partial_counts.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))


def _train_and_average_weights(
    texts: DataFrame, model: MaskedModel, learning_rate: float
) -> np.ndarray:
    """Train a replica of `model` in each task and average the resulting weights, weighted by word count."""
    broadcast_model = share(texts.sparkSession, model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        initial_model = broadcast_model.value
        rank_batches = (
            initial_model.ranks(Words.of(batch["text"]).hashes)
            for batch in slices(batches)
        )
        streams = (
            stream for ranks in rank_batches for stream in initial_model.batches(ranks)
        )
        weights, num_words = initial_model.network.train(
            initial_model.weights, streams, learning_rate
        )
        if num_words:
            yield {
                "place": np.arange(len(weights)),
                "weight": weights,
                "words": np.full(len(weights), num_words),
            }

    weighted_mean = F.sum(F.col("weight").cast("double") * F.col("words")) / F.sum(
        "words"
    )
    replica_weights = map_batches(
        texts, train_partition, "place int, weight float, words long"
    )
    averaged_weights = (
        replica_weights.groupBy("place").agg(weighted_mean.alias("mean")).toArrow()
    )
    broadcast_model.unpersist()
    weights = model.weights.copy()
    weights[averaged_weights["place"].to_numpy()] = averaged_weights["mean"].to_numpy()
    return weights
