"""Ragged arrays: variable-length rows stored in one flat array for vectorized batch processing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike, DTypeLike


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: ArrayLike) -> RaggedArray:
        """Split flat values into consecutive rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_lists(cls, rows: Sequence[Sequence], dtype: DTypeLike) -> RaggedArray:
        """Build a ragged array with one row per list."""
        values = np.fromiter(chain.from_iterable(rows), dtype)
        return cls.from_lengths(values, [len(row) for row in rows])

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> RaggedArray:
        """Build a ragged array from non-null Arrow lists of numbers, one row per list."""
        values = lists.flatten().to_numpy(zero_copy_only=False)
        return cls.from_lengths(values, lists.value_lengths().to_numpy())

    @classmethod
    def from_binary(cls, blobs: pa.Array, dtype: DTypeLike) -> RaggedArray:
        """Build one row per non-null binary or string value, reading its bytes as ``dtype``."""
        lengths = pc.binary_length(blobs).to_numpy() // np.dtype(dtype).itemsize
        buffer = pa.concat_arrays([blobs]).buffers()[2] or b""
        return cls.from_lengths(np.frombuffer(buffer, dtype, lengths.sum()), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self, rows: np.ndarray) -> RaggedArray:
        """Return the indices into ``values`` for each of the given rows."""
        starts = self.offsets[rows]
        lengths = self.offsets[1:][rows] - starts
        return RaggedArray.from_lengths(concat_ranges(starts, lengths), lengths)

    def take(self, rows: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        return self.places(rows).look_up(self.values)

    def look_up(self, table: np.ndarray) -> RaggedArray:
        """Replace each value with ``table[value]``."""
        return RaggedArray(table[self.values], self.offsets)

    def expand(self, table: RaggedArray) -> RaggedArray:
        """Replace each value with all values of the row ``table[value]``."""
        expanded = table.take(self.values)
        return RaggedArray(expanded.values, expanded.offsets[self.offsets])

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of rows."""
        return RaggedArray(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def followed_by(self, other: RaggedArray) -> RaggedArray:
        """Concatenate this array's rows with those of ``other``."""
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    def reduce(self, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row with ``ufunc`` (sum by default), returning zero for empty rows."""
        non_empty = self.lengths > 0
        reduced = ufunc.reduceat(self.values, self.offsets[:-1][non_empty])
        result = np.zeros((len(self), *reduced.shape[1:]), reduced.dtype)
        result[non_empty] = reduced
        return result

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's sorted distinct values and their counts. Values must be below 2**32."""
        keys, counts = np.unique(self.owners() << 32 | self.values, return_counts=True)
        offsets = np.searchsorted(keys, np.arange(len(self) + 1) << 32)
        return (
            RaggedArray((keys & 0xFFFFFFFF).astype(self.values.dtype), offsets),
            counts,
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bits(self, width: int) -> np.ndarray:
        """Encode each row as a packed bitmap of ``width`` bits, setting the bit at each value."""
        bits = np.zeros((len(self), -(-width // 8)), np.uint8)
        masks = (128 >> (self.values & 7)).astype(np.uint8)
        np.bitwise_or.at(bits, (self.owners(), self.values >> 3), masks)
        return bits

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array holding the raw bytes of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        buffer = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, buffer])
