"""Bags of hashed features, such as character n-grams, for a chunk of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from liftlog.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    reduce_lists,
    utf8_bytes,
)

BUCKET_BITS = 18
NUM_BUCKETS = 1 << BUCKET_BITS
# Number of characters processed at a time when generating n-grams.
_SLICE = 1 << 18

# Row index and hash bucket of each feature occurrence.
Features = tuple[np.ndarray, np.ndarray]


def character_ngrams(texts: pa.Array, orders: range) -> Iterator[Features]:
    """Yield the hashed n-grams of each order at every character of the space-padded texts."""
    padding = orders[-1] - 1
    padded = pc.binary_join_element_wise(" ", texts, " " * padding, "")
    code_points = np.frombuffer(
        utf8_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    for slice_start in range(0, len(code_points), _SLICE):
        char_slice = code_points[slice_start : slice_start + _SLICE + padding]
        begin, end = np.clip(
            [offsets[:-1] - slice_start, offsets[1:] - padding - slice_start], 0, _SLICE
        )
        starts = concat_ranges(begin, end - begin)
        row_indices = np.repeat(np.arange(len(texts), dtype=np.uint32), end - begin)
        hashes = np.ones(len(char_slice) + 1, np.uint32)
        for order in range(1, orders[-1] + 1):
            hashes = (
                (hashes ^ (hashes >> 15))[:-1] + char_slice[order - 1 :]
            ) * 0x9E3779B1
            if order in orders:
                yield row_indices, hashes[starts] >> (32 - BUCKET_BITS)


class SparseFeatureMatrix:
    """A CSR matrix with one row per text, storing its distinct `buckets` and a value for each.

    Values are initialised to occurrence counts. A very long text always has its own chunk and is
    counted slice by slice into one dense row, so its features are never all in memory at once.
    """

    def __init__(self, features: Iterable[Features], num_rows: int) -> None:
        key_arrays = (
            (row << BUCKET_BITS | bucket).astype(np.uint32) for row, bucket in features
        )
        if num_rows == 1:
            counts = sum(
                np.bincount(keys, minlength=NUM_BUCKETS) for keys in key_arrays
            )
            keys, counts = np.flatnonzero(counts).astype(np.uint32), counts[counts > 0]
        else:
            keys, counts = np.unique(
                np.concatenate(list(key_arrays)), return_counts=True
            )
        self.values = counts.astype(np.float32)
        self.buckets = keys & (NUM_BUCKETS - 1)
        self.offsets = np.searchsorted(
            keys >> BUCKET_BITS, np.arange(num_rows + 1, dtype=np.uint32)
        )

    def normalise(self, power: int) -> None:
        """Scale each row in place to unit L1 norm (power 1) or unit L2 norm (power 2)."""
        norms = reduce_lists(
            np.add, self.values.astype(np.float64) ** power, self.offsets
        )
        self.values /= np.repeat(norms ** (1 / power), np.diff(self.offsets))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by each vector of per-bucket weights, returning one column per vector."""
        buckets = self.buckets.astype(np.intp)
        values = self.values.astype(np.float64)
        sums = [
            reduce_lists(np.add, values * vector[buckets], self.offsets)
            for vector in weights
        ]
        return np.column_stack(sums)

    def rows(self) -> list[tuple[np.ndarray, np.ndarray]]:
        split_indices = self.offsets[1:-1]
        return list(
            zip(
                np.split(self.buckets, split_indices),
                np.split(self.values, split_indices),
            )
        )
