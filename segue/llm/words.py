"""Vectorized word tokenization, hashing and content-defined anchor selection for text batches."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from segue.llm import arrays

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class SeedConfig:
    """Minimum repeat length (`min_words`) and seed length (`seed_words`) for repeat detection."""

    min_words: int
    seed_words: int

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words <= self.min_words:
            raise ValueError("A seed has at least one word and at most min_words")

    @property
    def reach(self) -> int:
        """Maximum number of words a `min_words` window can extend beyond a seed it contains."""
        return self.min_words - self.seed_words


class TokenizedBatch:
    """A batch of texts split on ASCII whitespace, with words indexed across the whole batch.

    `bounds` holds the word offsets of the texts; `starts` and `ends` hold the byte offsets of the
    words. Null texts have no words.
    """

    def __init__(self, texts: pa.Array):
        self.content, self.text_bounds = arrays.to_bytes(texts)
        self._in_word = (self.content != 0x20) & (
            (self.content < 0x09) | (self.content > 0x0D)
        )
        padded = np.pad(self._in_word, 1)
        is_boundary = padded[:-1] != padded[1:]
        is_boundary[self.text_bounds] = True
        self.starts = np.flatnonzero(is_boundary & padded[1:])
        self.ends = np.flatnonzero(is_boundary & padded[:-1])
        self.bounds = np.searchsorted(self.starts, self.text_bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.content), "<u8", np.pad(self.content, (0, 8)), strides=(1,)
        )
        lengths = self.ends - self.starts

        def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            chunk = (
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return arrays.mix64(arrays.mix64(chunk) + remaining_bytes.view(np.uint64))

        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, extra_chunks)
        offsets = 8 * arrays.concat_ranges(1, extra_chunks)
        np.add.at(
            hashes,
            indices,
            hash_chunks(self.starts[indices] + offsets, lengths[indices] - offsets),
        )
        return hashes

    def strings(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        offsets = arrays.offsets(self.ends - self.starts)
        return arrays.to_strings(self.content[self._in_word], offsets)

    def locate(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map batch-level word indices to text indices and positions within those texts."""
        text_indices = arrays.segment_indices(self.bounds, word_indices)
        return text_indices, (word_indices - self.bounds[text_indices]).astype(np.int32)

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every sliding window of `width` words within a single text."""
        return arrays.concat_ranges(self.bounds[:-1], self._window_counts(width))

    def first_occurrences(self, width: int) -> np.ndarray:
        """Return the start index of each window's first occurrence within the same text."""
        windows = self.windows(width)
        counts = self._window_counts(width)
        text_salts = np.repeat(
            arrays.mix64(np.arange(len(counts), dtype=np.uint64)), counts
        )
        keys = arrays.window_hashes(self.hashes, width)[windows] + text_salts
        sorted_keys = np.sort(keys)
        # Duplicates are rare, so only group windows whose top hash bits match a duplicate key.
        prefilter = np.zeros(1 << 20, bool)
        prefilter[sorted_keys[~arrays.run_starts(sorted_keys)] >> 44] = True
        candidates = np.flatnonzero(prefilter[keys >> 44])
        _, first_indices, inverse = np.unique(
            keys[candidates], return_index=True, return_inverse=True
        )
        windows[candidates] = windows[candidates[first_indices]][inverse]
        return windows

    def seeds(self, seeding: SeedConfig) -> np.ndarray:
        """Return the hash of the seed starting at each word."""
        return arrays.window_hashes(self.hashes, seeding.seed_words)

    def minimisers(self, seeding: SeedConfig) -> np.ndarray:
        """Return the index of the minimum seed hash in the window starting at each word."""
        return arrays.window_minima(self.seeds(seeding), seeding.reach + 1)

    def anchors(self, seeding: SeedConfig) -> np.ndarray:
        """Return minimisers of each text's distinct windows. Equal windows pick the same offset."""
        windows = self.windows(seeding.min_words)
        distinct_windows = windows[self.first_occurrences(seeding.min_words) == windows]
        anchor_indices = self.minimisers(seeding)[distinct_windows]
        return anchor_indices[arrays.run_starts(anchor_indices)]

    def _window_counts(self, width: int) -> np.ndarray:
        return np.maximum(np.diff(self.bounds) - width + 1, 0)
