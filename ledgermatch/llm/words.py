"""Word tokenization and shingling for a batch of texts."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from ledgermatch.llm.hashing import GOLDEN_GAMMA, sliding_uint64, mix64, window_hashes
from ledgermatch.llm.ragged import (
    RaggedArray,
    Spans,
    run_start_mask,
    sizes_to_offsets,
    ranges,
)

SPACE = ord(" ")
LINE_FEED = ord("\n")


def _make_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases ASCII letters and maps each separator to a space."""
    separators = set(separators)
    return bytes(SPACE if byte in separators else byte for byte in range(256)).lower()


# Words are either delimited by ASCII whitespace, or are runs of ASCII alphanumerics and non-ASCII bytes.
WHITESPACE_TRANSLATION = _make_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC_TRANSLATION = _make_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word `i` is `folded[starts.values[i] : ends[i]]`, and `starts` has one row per text."""

    texts: RaggedArray
    folded: bytes
    starts: RaggedArray
    ends: np.ndarray

    @staticmethod
    def of(
        column: pa.Array, translation_table: bytes = WHITESPACE_TRANSLATION
    ) -> Words:
        """Split a text column into words. Null values produce no words."""
        texts = RaggedArray.of_bytes(column)
        folded = texts.values.tobytes().translate(translation_table)
        in_word = np.zeros(len(folded) + 2, bool)
        np.not_equal(np.frombuffer(folded, np.uint8), SPACE, out=in_word[1:-1])
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return Words(
            texts,
            folded,
            RaggedArray(starts, np.searchsorted(starts, texts.offsets)),
            ends,
        )

    @cached_property
    def hashes(self) -> RaggedArray:
        """A 64-bit hash of each word, computed by summing the hashes of its 8-byte blocks."""
        blocks = sliding_uint64(np.frombuffer(self.folded, np.uint8))

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            remaining = remaining.astype(np.uint64)
            return mix64(
                (blocks[starts] << (64 - 8 * np.minimum(remaining, 8)))
                + remaining * GOLDEN_GAMMA
            )

        starts = self.starts.values
        lengths = self.ends - self.starts.values
        hashes = hash_blocks(starts, lengths)
        long_word_indices = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, n_extra_blocks)
        block_offsets = 8 * ranges(np.ones_like(long_word_indices), n_extra_blocks)
        np.add.at(
            hashes,
            word_indices,
            hash_blocks(
                starts[word_indices] + block_offsets,
                lengths[word_indices] - block_offsets,
            ),
        )
        return RaggedArray(hashes, self.starts.offsets)

    def shingle_sets(self, width: int) -> RaggedArray:
        """Return sorted, distinct hashes of each text's `width`-word shingles. A shorter text forms one shingle."""
        padded_hashes, starts = self.hashes.spaced(width - 1, 0)
        counts = np.maximum(self.starts.sizes - width + 1, self.starts.sizes > 0)
        shingles = RaggedArray(
            window_hashes(padded_hashes, width)[ranges(starts, counts)],
            sizes_to_offsets(counts),
        )
        for row in shingles.rows():
            row.sort()
        distinct_indices = np.flatnonzero(
            run_start_mask(shingles.values, shingles.owners())
        )
        return RaggedArray(
            shingles.values[distinct_indices],
            np.searchsorted(distinct_indices, shingles.offsets),
        )

    def line_spans(self, rows: np.ndarray, line_numbers: np.ndarray) -> Spans:
        """Return the word span for each (row, line number) pair. Line numbers are zero-based within each text."""
        newline_offsets = np.flatnonzero(self.texts.values == LINE_FEED)
        word_line_ids = (
            np.searchsorted(newline_offsets, self.starts.values) + self.starts.owners()
        )
        target_line_ids = (
            np.searchsorted(newline_offsets, self.texts.offsets[rows])
            + rows
            + line_numbers
        )
        return Spans(
            rows,
            np.searchsorted(word_line_ids, target_line_ids),
            np.searchsorted(word_line_ids, target_line_ids, "right"),
        )

    def texts_without(self, spans: Spans) -> pa.Array:
        """Return the texts with the already merged word `spans` removed, each with the separators on one side.

        A span at the start of a line is removed with its trailing separators, and any other span with
        its leading separators, so that the surrounding lines are not joined.
        """
        rows = spans.rows
        span_starts = spans.starts
        span_ends = spans.ends
        word_starts = self.starts.values
        at_text_start = span_starts == self.starts.offsets[rows]
        at_text_end = span_ends == self.starts.offsets[rows + 1]
        at_line_start = at_text_start | (
            self.texts.values[word_starts[span_starts] - 1] == LINE_FEED
        )
        next_start = np.where(
            at_text_end,
            self.texts.offsets[rows + 1],
            word_starts.take(span_ends, mode="clip"),
        )
        byte_starts = np.where(
            at_line_start, word_starts[span_starts], self.ends[span_starts - 1]
        )
        byte_ends = np.where(at_line_start, next_start, self.ends[span_ends - 1])
        return self.texts.without(Spans(rows, byte_starts, byte_ends)).to_binary()
