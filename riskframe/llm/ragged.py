"""Ragged arrays backed by one flat buffer, for vectorized processing of document batches."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Several times faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


@dataclass(frozen=True)
class Ragged:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; the rows cover all the values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: Sequence[np.ndarray], dtype: type) -> Self:
        """Build a ragged array from a possibly empty sequence of rows."""
        values = np.concatenate([np.empty(0, dtype), *rows])
        return cls(values, lengths_to_offsets([len(row) for row in rows]))

    @classmethod
    def stack(cls, arrays: Sequence[Self]) -> Self:
        """Concatenate the rows of one or more ragged arrays."""
        values = np.concatenate([array.values for array in arrays])
        return cls(
            values,
            lengths_to_offsets(np.concatenate([array.lengths for array in arrays])),
        )

    @classmethod
    def of_bytes(
        cls, array: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
    ) -> Self:
        """View a non-null Arrow string or binary array as rows of fixed-width numbers."""
        array = array.cast(pa.large_binary())
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets_buf, data_buf = array.buffers()
        offsets = np.frombuffer(offsets_buf, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data_buf or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.ChunkedArray) -> Self:
        """Build a ragged array from an Arrow column of numeric lists, which must have no nulls."""
        lists = column.combine_chunks()
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def nbytes(self) -> int:
        """The combined size of the values and offsets, in bytes."""
        return self.values.nbytes + self.offsets.nbytes

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> Self:
        """Select rows by index, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return type(self)(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum integer ``weights``, one per value, within each row."""
        return np.diff(lengths_to_offsets(weights)[self.offsets])

    def distinct(self) -> Self:
        """Return a copy with each row sorted and deduplicated."""
        return self.of([sorted_distinct(row) for row in self], self.values.dtype)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets_buf = pa.py_buffer(
            (self.offsets * self.values.itemsize).astype(np.int64)
        )
        data_buf = pa.py_buffer(np.ascontiguousarray(self.values))
        array = pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets_buf, data_buf]
        )
        return array.cast(pa.binary())

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
