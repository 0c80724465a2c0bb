"""Variable-length sequences stored in a flat NumPy array for vectorized processing of row batches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start:long, end:long>>"


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ranges of `counts[i]` consecutive integers starting at each `starts[i]`."""
    offsets = sizes_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first element and wherever any of `columns` changes value."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row `i` is `values[offsets[i] : offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of_bytes(texts: pa.Array) -> RaggedArray:
        """Build a ragged byte array from an Arrow string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return RaggedArray(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        bounds = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in `values`."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def spaced(self, pad_width: int, fill_value: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the values with `pad_width` fill values between rows and at both ends, and the new row start offsets."""
        starts = self.offsets[:-1] + pad_width * np.arange(1, len(self) + 1)
        padded = np.full(
            len(self.values) + pad_width * (len(self) + 1),
            fill_value,
            self.values.dtype,
        )
        padded[ranges(starts, self.sizes)] = self.values
        return padded, starts

    def without(self, spans: Spans) -> RaggedArray:
        """Return a copy with `spans` removed. The spans must already be merged."""
        bounds = np.concatenate(
            [
                [0],
                np.column_stack([spans.starts, spans.ends]).ravel(),
                [len(self.values)],
            ]
        )
        keep_mask = np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        return RaggedArray(
            self.values[keep_mask],
            sizes_to_offsets(self.sizes - spans.covered(len(self))),
        )

    def packed(self) -> RaggedArray:
        """Encode non-negative integers as varints (7 data bits per byte), so small values use less space."""
        sizes = 1 + np.searchsorted(128 ** np.arange(1, 9), self.values, "right")
        encoded = (
            np.repeat(self.values, sizes) >> 7 * ranges(np.zeros_like(sizes), sizes)
            & 127
        ).astype(np.uint8)
        bounds = sizes_to_offsets(sizes)
        encoded[bounds[1:] - 1] |= 128
        return RaggedArray(encoded, bounds[self.offsets])

    def unpacked(self) -> RaggedArray:
        """Decode the varints produced by `packed`."""
        bounds = np.append(0, np.flatnonzero(self.values >= 128) + 1)
        sizes = np.diff(bounds)
        shifted_digits = (self.values & 127).astype(np.int64) << 7 * ranges(
            np.zeros_like(sizes), sizes
        )
        return RaggedArray(
            np.diff(sizes_to_offsets(shifted_digits)[bounds]),
            np.searchsorted(bounds, self.offsets),
        )

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


@dataclass(frozen=True)
class Spans:
    """Half-open intervals `[start, end)` over the values of a `RaggedArray`, each within the row given by `rows`."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @staticmethod
    def of_lists(span_lists: pa.Array, ragged_array: RaggedArray) -> Spans:
        """Build spans from a `SPANS_TYPE` column of row-relative positions."""
        rows = np.repeat(
            np.arange(len(span_lists)),
            span_lists.value_lengths().fill_null(0).to_numpy(),
        )
        spans = span_lists.flatten()
        row_offsets = ragged_array.offsets[rows]
        return Spans(
            rows,
            row_offsets + spans.field("start").to_numpy(),
            row_offsets + spans.field("end").to_numpy(),
        )

    def __add__(self, other: Spans) -> Spans:
        return Spans(
            *(
                np.concatenate(pair)
                for pair in zip(vars(self).values(), vars(other).values())
            )
        )

    def merged(self) -> Spans:
        """Sort the spans and merge adjacent or overlapping ones within each row."""
        order = np.argsort(self.starts, kind="stable")
        rows = self.rows[order]
        starts = self.starts[order]
        running_max_end = np.maximum.accumulate(self.ends[order])
        is_span_start = run_start_mask(rows)
        is_span_start[1:] |= starts[1:] > running_max_end[:-1]
        return Spans(
            rows[is_span_start],
            starts[is_span_start],
            running_max_end[np.roll(is_span_start, -1)],
        )

    def covered(self, row_count: int) -> np.ndarray:
        """Count the values covered in each row. The spans must already be merged."""
        return np.bincount(self.rows, self.ends - self.starts, row_count).astype(
            np.int64
        )

    def to_lists(self, ragged_array: RaggedArray) -> pa.Array:
        """Convert merged spans to a `SPANS_TYPE` column of row-relative positions."""
        row_offsets = ragged_array.offsets[self.rows]
        spans = pa.StructArray.from_arrays(
            [self.starts - row_offsets, self.ends - row_offsets], ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(self.rows, np.arange(len(ragged_array) + 1)), spans
        )
