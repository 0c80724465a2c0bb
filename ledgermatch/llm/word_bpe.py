"""Encode a corpus with a word-level BPE tokenizer using a lookup table of distinct words, and decode it.

The tokenizer drops whitespace and encodes each word independently, so the expensive merges only need
to run once per distinct word. Texts are split into words, which are deduplicated in a shuffle and
encoded. Their token ids are then joined back by position.

The join has two parts. The most frequent words go into a size-limited broadcast table, which also
prevents them from becoming hot keys. Occurrences of all other words are shuffle-joined to the word table
and then back to their documents. Documents enter that join as packed frequent-word indices instead of text.

Broadcast lookups run on whole Arrow columns inside each task, because creating a Spark row for every
word and token would cost many times more than the rest of the job.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgermatch.llm.ragged import RaggedArray, sizes_to_offsets
from ledgermatch.llm.tables import (
    ROW_KEY,
    join_on_row_key,
    most_frequent_condition,
    alias_passthrough_columns,
    restore_passthrough_columns,
    with_row_key,
    workspace,
)
from ledgermatch.llm.tasks import (
    Columns,
    flat_map_rows,
    map_batches,
    share,
    slices,
    with_batch_columns,
)
from ledgermatch.llm.vocabularies import resolve_vocabulary_file
from ledgermatch.operators.joins import salted_join
from ledgermatch.sources.scratch import materialize

# Size limits for the broadcast table.
MAX_FREQUENT_WORDS = 400_000
MAX_FREQUENT_WORD_BYTES = 64

# Use larger slices than elsewhere, because the join rebuilds its hash table for each slice.
_large_slices = partial(slices, size=2**22)

_OTHER, _SPACE, _LETTER, _STOP = range(4)
_CHAR_CLASSES = {
    **dict.fromkeys(string.whitespace, _SPACE),
    **dict.fromkeys(string.ascii_letters, _LETTER),
    **dict.fromkeys(".,", _STOP),
}
_BYTE_CLASS_TABLE = bytes(_CHAR_CLASSES.get(chr(byte), _OTHER) for byte in range(256))


def load_tokenizer(tokenizer_file: str | None = None) -> Tokenizer:
    """Load a tokenizer from a file and validate that it is compatible with a word lookup table."""
    tokenizer = Tokenizer.from_file(
        resolve_vocabulary_file(tokenizer_file, "word_bpe_49k.json")
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_ids, *per_word_ids = (
        _ids(tokenizer, text) for text in ("One, two\n3", "One", ",", "two", "3")
    )
    if text_ids != sum(per_word_ids, []) or tokenizer.decoder is not None:
        raise ValueError(
            "the tokenizer must encode each word alone, drop white space and have no decoder"
        )
    return tokenizer


def split_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and the offsets that delimit each text's words.

    Words are separated by ASCII whitespace. A period or comma after a letter starts a new pre-token,
    so splitting there avoids a separate table entry for each combination of word and punctuation mark.
    """
    texts = RaggedArray.of_bytes(column)
    byte_classes = np.frombuffer(
        texts.values.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
    )
    prev_classes = np.append(np.uint8(_SPACE), byte_classes)
    prev_classes[texts.offsets] = _SPACE
    in_word = byte_classes != _SPACE
    is_word_start = in_word & (
        (prev_classes[:-1] == _SPACE)
        | (prev_classes[:-1] == _LETTER) & (byte_classes == _STOP)
    )
    word_bytes = texts.values[in_word]
    words = RaggedArray(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words.to_binary(), np.searchsorted(
        np.flatnonzero(is_word_start), texts.offsets
    )


def build_word_table(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return (`word`, `occurrences`, `word_ids`) for each distinct word in `docs`."""
    broadcast_tokenizer = share(docs.sparkSession, tokenizer)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _large_slices(batches):
            counts = pc.value_counts(split_words(batch["text"])[0])
            yield {
                "word": counts.field("values"),
                "occurrences": counts.field("counts"),
            }

    def encode_words(batch: pa.RecordBatch) -> Columns:
        return {
            "word_ids": [
                _ids(broadcast_tokenizer.value, word)
                for word in batch["word"].to_pylist()
            ]
        }

    partial_counts = map_batches(
        docs.select(F.col("text").cast("string")),
        count_words,
        "word string, occurrences long",
    )
    word_counts = partial_counts.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return with_batch_columns(
        word_counts, encode_words, "word_ids array<int>", partial(slices, column="word")
    )


def encode_texts(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    frequent_words: int = MAX_FREQUENT_WORDS,
    round_trip: bool = False,
) -> DataFrame:
    """Replace `text` in `docs` with its token `ids`, without truncating or adding special tokens.

    Null, empty and blank texts produce no ids. Every row is encoded, including duplicates. `frequent_words`
    limits the broadcast size and does not affect the result. `round_trip` adds the same `decoded` column
    as `decode_ids`, without requiring a second Python worker per task.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(tokenizer_file)
    keyed_docs = with_row_key(alias_passthrough_columns(docs))
    with workspace(spark) as keep_result:
        word_table = materialize(build_word_table(docs, tokenizer))
        is_frequent = most_frequent_condition(word_table, frequent_words)
        is_broadcast = is_frequent & (F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
        frequent_table = (
            word_table.filter(is_broadcast)
            .toArrow()
            .sort_by([("occurrences", "descending")])
        )
        frequent_lookup = share(
            spark,
            [frequent_table[name].combine_chunks() for name in ("word", "word_ids")],
        )
        rare_ids_by_doc = keep_result(
            _lookup_rare_word_ids(
                keyed_docs.select(*ROW_KEY, "text"),
                frequent_lookup,
                word_table.filter(~is_broadcast),
                is_frequent,
            )
        )

    decode = _make_decoder(spark, tokenizer) if round_trip else None
    output_fields = (
        {"ids": "array<int>", "decoded": "string"}
        if round_trip
        else {"ids": "array<int>"}
    )

    def pack_word_indices(batch: pa.RecordBatch) -> Columns:
        words, offsets = split_words(batch["text"])
        return {
            "text": RaggedArray(
                _lookup_word_indices(frequent_lookup.value[0], words), offsets
            )
            .packed()
            .to_binary()
        }

    def resolve_token_ids(batch: pa.RecordBatch) -> Columns:
        frequent_ids = frequent_lookup.value[1]
        word_indices = RaggedArray.of_bytes(batch["text"]).unpacked()
        rare_ids = batch["ids"].flatten().cast(frequent_ids.type)
        lookup_indices = word_indices.values - 1
        lookup_indices[lookup_indices < 0] = len(frequent_ids) + np.arange(
            len(rare_ids)
        )
        word_ids = pa.concat_arrays([frequent_ids, rare_ids]).take(lookup_indices)
        ids = pa.ListArray.from_arrays(
            word_ids.offsets.take(word_indices.offsets), word_ids.values
        )
        return {"ids": ids, "decoded": decode(ids)} if decode else {"ids": ids}

    joined = join_on_row_key(
        with_batch_columns(keyed_docs, pack_word_indices, "text binary", _large_slices),
        rare_ids_by_doc,
        "left",
        sized_like=keyed_docs,
    )
    encoded = with_batch_columns(
        joined, resolve_token_ids, ", ".join(map(" ".join, output_fields.items()))
    )
    return restore_passthrough_columns(encoded, docs, *output_fields).drop("text")


def decode_ids(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Decode `ids` into a `decoded` column by joining their tokens with spaces, as the tokenizer does.

    Ids are looked up in the broadcast vocabulary. Null and unknown ids are skipped, and a null
    or empty list decodes to an empty string.
    """
    decode = _make_decoder(encoded.sparkSession, load_tokenizer(tokenizer_file))
    with_size = alias_passthrough_columns(encoded, ["ids"]).withColumn(
        "size", F.array_size("ids")
    )
    slice_by_token_count = partial(slices, column="size")
    decoded = with_batch_columns(
        with_size,
        lambda batch: {"decoded": decode(batch["ids"])},
        "decoded string",
        slice_by_token_count,
    )
    return restore_passthrough_columns(decoded, encoded, "decoded")


def _make_decoder(
    spark: SparkSession, tokenizer: Tokenizer
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that decodes a column of token id lists using the broadcast vocabulary."""
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    broadcast_vocab = share(
        spark,
        (pa.array(vocabulary.values()), pa.array(f" {token}" for token in vocabulary)),
    )

    def decode(id_lists: pa.Array) -> pa.Array:
        (vocab_ids, vocab_tokens), ids = broadcast_vocab.value, id_lists.flatten()
        tokens = RaggedArray.of_bytes(
            vocab_tokens.take(pc.index_in(ids, vocab_ids.cast(ids.type)))
        )
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pc.binary_replace_slice(
            RaggedArray(tokens.values, tokens.offsets[offsets]).to_binary(), 0, 1, b""
        )

    return decode


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _lookup_word_indices(known_words: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's one-based index in `known_words`, or 0 for a rare word that is not listed."""
    return pc.index_in(words, known_words.cast(words.type)).fill_null(-1).to_numpy() + 1


def _lookup_rare_word_ids(
    texts: DataFrame,
    frequent_lookup: Broadcast,
    rare_table: DataFrame,
    is_frequent: Column,
) -> DataFrame:
    """Return (`ROW_KEY`, `ids`) with the token ids of each text's non-broadcast words, ordered by position."""

    def extract_rare_words(batch: pa.RecordBatch) -> tuple[np.ndarray, Columns]:
        words, offsets = split_words(batch["text"])
        rare_indices = np.flatnonzero(
            _lookup_word_indices(frequent_lookup.value[0], words) == 0
        )
        row_indices = np.searchsorted(offsets, rare_indices, "right") - 1
        return row_indices, {
            "position": rare_indices - offsets[row_indices],
            "word": words.take(rare_indices),
        }

    occurrences = flat_map_rows(
        texts, extract_rare_words, "position int, word string", ROW_KEY, _large_slices
    )
    # Only a frequent word that is too long to broadcast can be a hot key here.
    if rare_table.filter(is_frequent).isEmpty():
        encoded = occurrences.join(rare_table, "word")
    else:
        encoded = salted_join(occurrences, rare_table, ["word"])
    ordered_ids = F.sort_array(F.collect_set(F.struct("position", "word_ids")))[
        "word_ids"
    ]
    return encoded.repartition(*ROW_KEY).groupBy(*ROW_KEY).agg(ordered_ids.alias("ids"))
