"""Tokenize a chunk of texts and hash its words and word shingles to 64-bit fingerprints."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from liftlog.llm.batches import (
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    utf8_bytes,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def build_byte_table(word_char_pattern: str, fold_case: bool = True) -> bytes:
    """Build a translation table that maps non-word ASCII to spaces and optionally lowercases A-Z."""
    table = bytes(range(256)).lower() if fold_case else bytes(range(256))
    return bytes(
        b if b > 127 or re.match(word_char_pattern, chr(b)) else _SPACE for b in table
    )


NOT_SPACE = r"[^\x20\x09-\x0D]"
LOWERCASE_TABLE = build_byte_table(NOT_SPACE)
CASE_PRESERVING_TABLE = build_byte_table(NOT_SPACE, fold_case=False)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash on unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_multipliers(count: int, seed: int) -> np.ndarray:
    """Return seeded pseudorandom multipliers. Each is odd, so it permutes the 64-bit values."""
    return mix64(np.arange(count, dtype=np.uint64) + (seed << 32)) | 1


class Words:
    """Tokenized texts. Text i contains the words in the range `offsets[i]:offsets[i + 1]`."""

    def __init__(self, texts: pa.Array, byte_table: bytes = LOWERCASE_TABLE) -> None:
        raw, text_offsets = utf8_bytes(pc.binary_join_element_wise(texts, "", " "))
        # The padding lets the last word be read eight bytes at a time.
        self.data = raw.tobytes().translate(byte_table) + b" " * 8
        is_word_byte = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def passage(self, start: int, end: int) -> str:
        """Return the words from `start` to `end` (exclusive), separated by one or more spaces."""
        return self.data[self.starts[start] : self.ends[end - 1]].decode()

    def fingerprints(self) -> np.ndarray:
        """Return one fingerprint per word, computed from all of its bytes."""
        lengths = self.ends - self.starts
        hashes = self._block_prints(self.starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, extra_blocks)
        byte_offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
        tail_hashes = self._block_prints(
            self.starts[word_indices] + byte_offsets,
            lengths[word_indices] - byte_offsets,
        )
        hashes[long_indices] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(extra_blocks)[:-1]
        )
        return hashes

    def _block_prints(self, starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        content = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        return mix64(mix64(content) + bytes_left.astype(np.uint64))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the `width`-word shingle hashes in text order, and each text's offset into them.

        A shorter text of n words yields one shingle, with the same hash it would have at width n.
        """
        padding = (width - 1) * np.arange(len(self.offsets))
        padded_hashes = np.zeros(self.offsets[-1] + padding[-1] + width, np.uint64)
        padded_hashes[concat_ranges((self.offsets + padding)[:-1], self.counts)] = (
            self.fingerprints()
        )
        window_hashes = np.zeros(len(padded_hashes) - width, np.uint64)
        for position, multiplier in enumerate(hash_multipliers(width, seed=1)):
            window_hashes += (
                padded_hashes[position : position + len(window_hashes)] * multiplier
            )
        counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        return mix64(
            window_hashes[concat_ranges((self.offsets + padding)[:-1], counts)]
        ), lengths_to_offsets(counts)


def deduplicate_lists(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each list in place and return the deduplicated values with their new offsets."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    parent_indices = list_parent_indices(offsets)
    is_first = np.ones(len(values), bool)
    is_first[1:] = (values[1:] != values[:-1]) | (
        parent_indices[1:] != parent_indices[:-1]
    )
    return values[is_first], np.searchsorted(np.flatnonzero(is_first), offsets)
