"""Approximate passage matching with a q-gram filter.

By the q-gram lemma, a probe of n characters that matches with at most k edits shares at least
n + 1 - q(k + 1) q-grams with the text, on k + 1 adjacent diagonals. Shared q-grams are counted in
overlapping diagonal bands (Rasmussen, Stoye and Myers, 2006), and only candidate regions that reach
this threshold are aligned. The filter has no false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from segue.llm import arrays

_SPACE, _GAP = ord(" "), 0
_MAX_SLOT_BITS = 24
_HITS_AT_ONCE = 1 << 20
_ALIGNMENTS_AT_ONCE = 1 << 12


@dataclass(frozen=True)
class PassageRule:
    """Matching criteria for benchmark passages.

    Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space.
    Items are split into probes of `probe_chars` characters, with enough overlap to find any
    verbatim excerpt of that length. A probe matches with up to `edit_rate` edits per character.
    A shorter item forms a single probe, with edits capped so that one q-gram stays intact. Items
    shorter than `min_item_chars` are not distinctive enough and never match.
    """

    probe_chars: int = 80
    edit_rate: float = 0.1
    q: int = 8
    min_item_chars: int = 24

    def __post_init__(self) -> None:
        if not 1 <= self.q <= self.min_item_chars <= self.probe_chars:
            raise ValueError("Expected 1 <= q <= min_item_chars <= probe_chars")
        if not 0 <= self.edit_rate * self.q < 1:
            raise ValueError("The q-gram lemma needs an edit rate below 1 / q")

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance for a probe of the given length."""
        return np.minimum(
            np.floor(self.edit_rate * length + 1e-9), length // self.q - 1
        ).astype(int)


class Passage(NamedTuple):
    """The merged matches of one item's probes in one text. `text` and `item` are input indices."""

    text: int
    item: int
    start: int
    end: int
    edits: int
    coverage: float


class _NormalizedTexts:
    """Normalized texts in a single code point array, padded so that no match can span two texts."""

    def __init__(self, texts: Sequence[str], gap: int):
        raw = np.frombuffer(
            (" " * gap).join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        char_map = np.full(max(raw.max() + 1, 128), _SPACE, np.uint32)
        for char in map(chr, [*range(128), *np.unique(raw[raw > 127])]):
            if char.isalnum():
                char_map[ord(char)] = ord(char.lower()[0])
        codes = char_map.take(raw)
        self.raw_lengths = np.array([len(text) for text in texts], np.int64)
        gap_starts = arrays.offsets(self.raw_lengths + gap)
        codes[arrays.concat_ranges(gap_starts, np.full(len(gap_starts), gap))] = _GAP
        self.origin = np.flatnonzero((codes != _SPACE) | np.roll(codes > _SPACE, 1))
        self.codes = codes[self.origin]
        self.codes[(self.codes == _SPACE) & np.roll(self.codes == _GAP, -1)] = _GAP
        self.raw_starts = gap_starts[:-1] + gap
        self.starts = np.searchsorted(self.origin, self.raw_starts)


class QGramIndex:
    """An inverted index of q-gram positions in the probes of benchmark items."""

    def __init__(self, items: Sequence[str], rule: PassageRule):
        self.rule = rule
        self.max_edits = int(rule.budget(rule.probe_chars))
        self.step = max(2 * self.max_edits, 1)
        normalized = _NormalizedTexts(items, self.max_edits + 1)
        self.codes = normalized.codes
        char_offsets = arrays.offsets(self.codes != _GAP)
        self.item_chars = np.diff(
            char_offsets[normalized.starts], append=char_offsets[-1]
        )
        is_eligible = self.item_chars >= rule.min_item_chars

        max_offset = np.maximum(self.item_chars - rule.probe_chars, 0)
        n_probes = is_eligible * (-(-max_offset // self.step) + 1)
        self.item = np.repeat(np.arange(len(items)), n_probes)
        offsets = np.minimum(
            arrays.concat_ranges(0, n_probes) * self.step, max_offset[self.item]
        )
        self.start = normalized.starts[self.item] + offsets
        self.chars = (self.item_chars - max_offset)[self.item]
        self.last_gram = self.start + self.chars - rule.q
        self.needed = self.chars + 1 - rule.q * (rule.budget(self.chars) + 1)

        gram_pos = arrays.concat_ranges(
            normalized.starts, is_eligible * (self.item_chars - rule.q + 1)
        )
        self.slot_bits = min(len(gram_pos).bit_length() + 6, _MAX_SLOT_BITS)
        slots = self._slots(self.codes)[gram_pos]
        self.grams = gram_pos[np.argsort(slots)]
        counts = np.bincount(slots, minlength=1 << self.slot_bits)
        self.is_used = counts > 0
        self.slot_bounds = arrays.offsets(counts).astype(np.int32)

    def search(self, texts: Sequence[str]) -> Iterator[Passage]:
        """Yield a `Passage` for each matching pair of text and benchmark item."""
        normalized = _NormalizedTexts(texts, self.max_edits + 1)
        matches = [
            self._align(normalized.codes, *regions)
            for regions in self._regions(normalized.codes)
        ]
        probe, end, edits = np.concatenate(
            [np.empty((3, 0), np.int64), *matches], axis=1
        )
        text_idx = arrays.segment_indices(
            normalized.starts, end - self.chars[probe] // 2
        )
        pair_keys = text_idx << 32 | self.item[probe]
        order = np.argsort(pair_keys)
        for group in np.split(
            order, np.flatnonzero(arrays.run_starts(pair_keys[order]))
        )[1:]:
            row, item = divmod(int(pair_keys[group[0]]), 1 << 32)
            length = self.chars[probe[group[0]]]
            starts = np.unique(self.start[probe[group]])
            n_covered = length + np.minimum(np.diff(starts), length).sum()
            span = normalized.origin.take(
                [end[group].min() - length, end[group].max()], mode="clip"
            )
            span = np.clip(
                span - normalized.raw_starts[row], 0, normalized.raw_lengths[row]
            ).tolist()
            yield Passage(
                row, item, *span, edits[group].min(), n_covered / self.item_chars[item]
            )

    def _slots(self, codes: np.ndarray) -> np.ndarray:
        """Hash each q-gram to a slot. Collisions only inflate counts, so no match is missed."""
        return (arrays.window_hashes(codes, self.rule.q) * 0x9E3779B1) >> (
            32 - self.slot_bits
        )

    def _regions(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of candidate bands and probes that meet the q-gram threshold."""
        slots = self._slots(codes)
        positions = np.flatnonzero(self.is_used.take(slots))
        slot_starts = self.slot_bounds[slots[positions]]
        counts = self.slot_bounds[slots[positions] + 1] - slot_starts
        for start, end in arrays.bounded_slices(counts, _HITS_AT_ONCE):
            overlap_end = positions[end - 1] + self.rule.probe_chars + self.max_edits
            chunk = slice(start, np.searchsorted(positions, overlap_end))
            gram_pos = self.grams[
                arrays.concat_ranges(slot_starts[chunk], counts[chunk])
            ]
            diagonal = (
                np.repeat(positions[chunk], counts[chunk]) - gram_pos + len(self.codes)
            )
            band, probe = self._dense_bands(diagonal, gram_pos)
            for i in range(0, len(band), _ALIGNMENTS_AT_ONCE):
                yield band[i : i + _ALIGNMENTS_AT_ONCE], probe[
                    i : i + _ALIGNMENTS_AT_ONCE
                ]

    def _dense_bands(
        self, diagonal: np.ndarray, gram_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bands and probes with enough shared q-grams to be candidates.

        Each band covers `step` diagonals plus an overlap of `max_edits` with the next band.
        """
        band, band_offset = np.divmod(diagonal, self.step)
        hits = band << 32 | gram_pos
        hits = np.sort(
            np.concatenate([hits, hits[band_offset < self.max_edits] - (1 << 32)])
        )
        last_hit = hits[self.needed.min() - 1 :]
        first_hit = hits[: len(last_hit)]
        band, gram_pos = np.divmod(
            first_hit[last_hit - first_hit < self.rule.probe_chars], 1 << 32
        )
        first_probe = np.searchsorted(self.last_gram, gram_pos)
        n_probes = np.searchsorted(self.start, gram_pos, side="right") - first_probe
        regions = np.unique(
            np.repeat(band, n_probes) << 32
            | arrays.concat_ranges(first_probe, n_probes)
        )
        band, probe = np.divmod(regions, 1 << 32)
        n_shared = np.searchsorted(
            hits, band << 32 | self.last_gram[probe], side="right"
        )
        n_shared -= np.searchsorted(hits, band << 32 | self.start[probe])
        is_candidate = n_shared >= self.needed[probe]
        return band[is_candidate], probe[is_candidate]

    def _align(
        self, codes: np.ndarray, band: np.ndarray, probe: np.ndarray
    ) -> np.ndarray:
        """Run banded alignment and return `probe, end, edits` for probes within the edit budget."""
        start = self.start[probe]
        lengths = self.chars[probe]
        offsets = np.arange(self.step + self.max_edits, dtype=np.int32)[:, None]
        text_start = start + band * self.step - len(self.codes)
        text = codes.take(
            text_start + np.arange(lengths.max() + len(offsets))[:, None], mode="clip"
        )
        cost = np.zeros((len(offsets), len(probe)), np.int32)
        for row in range(lengths.max()):
            probe_char = self.codes.take(start + row, mode="clip")
            row_cost = cost + (text[row : row + len(offsets)] != probe_char)
            row_cost[:-1] = np.minimum(row_cost[:-1], cost[1:] + 1)
            cost = np.where(
                row < lengths, np.minimum.accumulate(row_cost - offsets) + offsets, cost
            )
        alignments = np.stack(
            [probe, text_start + lengths + cost.argmin(axis=0), cost.min(axis=0)]
        )
        return alignments[:, alignments[2] <= self.rule.budget(lengths)]
