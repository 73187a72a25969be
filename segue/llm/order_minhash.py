"""Order MinHash sketches (Marçais et al., 2019) and banded alignment to verify their matches."""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from segue.llm import arrays
from segue.llm.words import TokenizedBatch

_RANKS_AT_ONCE = 1 << 18
_STRIP_ROWS = 1024
_ROUNDING = 1e-9


@dataclass(frozen=True)
class OrderMinHash:
    """Sketch parameters and similarity threshold for near-duplicate detection.

    Two texts are near duplicates if an alignment of their shingles matches at least `similarity`
    of the longer one. At 0.8 their Jaccard similarity is at least 2/3, so with the defaults a pair
    exactly at the threshold shares a sketch with probability 0.999.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    sketches: int = 32
    sketch_shingles: int = 4

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("The similarity lies above 0 and is at most 1")
        if min(self.shingle_words, self.sketches, self.sketch_shingles) < 1:
            raise ValueError("Shingles and sketches cannot be empty")

    @property
    def share(self) -> float:
        """The similarity threshold minus an epsilon, so rounding error cannot reject exact ties."""
        return self.similarity - _ROUNDING

    def shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the shingle hashes of each lowercased text, in order.

        A text with fewer than `shingle_words` words produces a single shingle.
        """
        words = TokenizedBatch(pc.utf8_lower(texts))
        hashes = arrays.window_hashes(words.hashes, self.shingle_words)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= self.shingle_words:
                yield hashes[start : end - self.shingle_words + 1]
            else:
                yield arrays.window_hashes(
                    np.pad(words.hashes[start:end], (1, 0)), end - start + 1
                )

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """For each permutation, hash the lowest-ranked labelled shingles in text order."""
        labelled = _label_occurrences(shingles)
        keys = arrays.mix64(np.arange(1, self.sketches + 1, dtype=np.uint64))
        values = (labelled >> 32).astype(np.uint32)
        masks = (keys >> 32).astype(np.uint32)
        multipliers = (keys | 1).astype(np.uint32)
        selected_indices = np.empty(
            (min(self.sketch_shingles, len(shingles)), self.sketches), np.int64
        )
        chunk_size = max(_RANKS_AT_ONCE // len(shingles), 1)
        for start in range(0, self.sketches, chunk_size):
            chunk = slice(start, start + chunk_size)
            ranks = (values ^ masks[chunk, None]) * multipliers[chunk, None]
            for min_indices in selected_indices[:, chunk]:
                min_indices[:] = ranks.argmin(axis=1)
                ranks[np.arange(len(ranks)), min_indices] = 0xFFFFFFFF
        for selected_hashes in labelled[np.sort(selected_indices, axis=0)]:
            keys = (keys ^ (keys >> 29)) * 0x9E3779B97F4A7C15 + selected_hashes
        return keys

    def are_alike(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two shingle sequences are near duplicates."""
        min_matches = math.ceil(self.share * max(len(left), len(right)))
        return (
            min(len(left), len(right)) >= min_matches
            and count_banded_matches(left, right, min_matches) >= min_matches
        )


def count_banded_matches(
    rows: np.ndarray, columns: np.ndarray, min_matches: int
) -> int:
    """Return the longest common subsequence length; exact if it is at least `min_matches`.

    Such an alignment skips few symbols on either side, so it stays in a band around the diagonal.
    Each row of the band is a bit vector with one zero bit per match (Hyyrö, 2004), and the band
    advances after each strip of rows.
    """
    lower_bandwidth = len(rows) - min_matches
    upper_bandwidth = len(columns) - min_matches
    match_count = band_start = delta_bits = 0
    for strip_start in range(0, len(rows), _STRIP_ROWS):
        strip = rows[strip_start : strip_start + _STRIP_ROWS].tolist()
        shift = max(strip_start - lower_bandwidth, 0) - band_start
        match_count += (delta_bits & ((1 << shift) - 1)).bit_count()
        band_start = band_start + shift
        delta_bits = delta_bits >> shift
        band = columns[band_start : strip_start + len(strip) + upper_bandwidth].tolist()
        strip_symbols = set(strip)
        symbol_masks = defaultdict(int)
        for i, symbol in enumerate(band):
            if symbol in strip_symbols:
                symbol_masks[symbol] |= 1 << i
        band_mask = (1 << len(band)) - 1
        row = band_mask & ~delta_bits
        for symbol in strip:
            if match_bits := row & symbol_masks[symbol]:
                row = (row + match_bits) | (row - match_bits)
        delta_bits = band_mask & ~row
    return match_count + delta_bits.bit_count()


def _label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Mix each shingle's occurrence number into its hash to make repeated shingles distinct."""
    is_first = arrays.run_starts(np.sort(shingles))
    if is_first.all():
        return shingles
    indices = np.arange(len(shingles), dtype=np.uint64)
    occurrence = indices - np.maximum.accumulate(indices * is_first)
    labelled = shingles.copy()
    labelled[np.argsort(shingles, kind="stable")] += arrays.mix64(occurrence)
    return labelled
