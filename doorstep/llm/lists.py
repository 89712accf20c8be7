"""Ragged arrays backed by one flat NumPy array, for vectorized processing of whole batches."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass(frozen=True)
class RaggedArray:
    """Lists stored contiguously: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        sizes = pc.list_value_length(column).fill_null(0).to_numpy()
        return cls.of_sizes(pc.list_flatten(column).to_numpy(), sizes)

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum per-value weights by list. Each sum is independent of the neighbouring lists."""
        return np.bincount(self.owners(), weights, len(self)).astype(np.float64)

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values within each list by a boolean mask."""
        indexes = np.flatnonzero(mask)
        return type(self)(self.values[indexes], np.searchsorted(indexes, self.offsets))

    def take(self, indexes: np.ndarray) -> Self:
        """Return the lists at the given indexes."""
        starts = self.offsets[indexes]
        ends = self.offsets[indexes + 1]
        return self.of_sizes(self.values[concat_ranges(starts, ends)], ends - starts)


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, end)`` for each pair of bounds."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
