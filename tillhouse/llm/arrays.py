"""Ragged arrays backed by flat numpy arrays, for vectorized processing of a batch of documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored contiguously: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray | list[int]) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        return cls.of_sizes(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.BinaryArray:
        """Return an Arrow binary array with the raw bytes of each row."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, offsets, pa.py_buffer(self.values)]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in ``values``."""
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def with_values(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.bounds)

    def take(self, rows: np.ndarray) -> RaggedArray:
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        return RaggedArray.of_sizes(
            self.values[concat_ranges(self.bounds[rows], sizes)], sizes
        )

    def followed_by(self, other: RaggedArray) -> RaggedArray:
        """Concatenate each row with the corresponding row of ``other``."""
        insert_positions = np.repeat(self.bounds[1:], other.sizes)
        return RaggedArray(
            np.insert(self.values, insert_positions, other.values),
            self.bounds + other.bounds,
        )

    def sums(self) -> np.ndarray:
        totals = np.zeros(len(self), self.values.dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(self.values, self.bounds[:-1][non_empty])
        return totals

    def distinct(self) -> RaggedArray:
        """Return the sorted distinct values of each row."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_run_start = run_start_mask(sorted_rows.values)
        is_run_start[self.bounds[:-1][self.sizes > 0]] = True
        positions = np.flatnonzero(is_run_start)
        return RaggedArray(
            sorted_rows.values[positions], np.searchsorted(positions, self.bounds)
        )


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def group_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, RaggedArray]:
    """Return the sorted distinct keys and a ragged array with one row of values per key."""
    unique_keys, sizes = np.unique(keys, return_counts=True)
    return unique_keys, RaggedArray.of_sizes(
        values[np.argsort(keys, kind="stable")], sizes
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
