"""Vectorized streaming Viterbi search over a batch of texts.

If no piece contains a pair of adjacent characters, all paths converge on the boundary between
them. Texts are split into chunks at these boundaries, and each distinct chunk is searched once.
Chunks up to the maximum piece length are processed in lockstep, one lane per chunk and one
character per step, and are committed at their end. Longer chunks fall back to the streaming search.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from segue.llm import arrays
from segue.llm.viterbi import StreamingViterbi

_SLOT_BITS = 21
_NO_ID = -1


class PairCache:
    """Fixed-size, direct-mapped cache for a function of two integers, with vectorized lookups."""

    def __init__(self, compute: Callable[[int, int], int]):
        self._compute = compute
        self._pairs = np.full(1 << _SLOT_BITS, -1, np.int64)
        self._results = np.zeros(1 << _SLOT_BITS, np.int32)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = _slots(left, right)
        results = self._results[slots]
        misses = np.flatnonzero(self._pairs[slots] != keys)
        new_keys, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        computed = np.array(
            [self._compute(*divmod(key, 1 << 32)) for key in new_keys.tolist()], "i4"
        )
        results[misses] = computed[inverse]
        target_slots, key_indices = np.unique(
            slots[misses[first_indices]], return_index=True
        )
        self._pairs[target_slots], self._results[target_slots] = (
            new_keys[key_indices],
            computed[key_indices],
        )
        return results


class VectorizedViterbi:
    """Batch encoder equivalent to `search`. String states are mapped to integers, with "" as 0."""

    def __init__(self, search: StreamingViterbi):
        self.search = search
        states = sorted(search.prefixes | set("".join(search.ids)))
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        self._ids = np.array(
            [search.ids.get(state, _NO_ID) for state in states], np.int32
        )
        self._lengths = np.array([len(state) or 1 for state in states])
        self._scores = np.array(
            [search.scores.get(state, search.unknown_score) for state in states]
        )
        self._longest = np.array(
            [state_ids[self._last_piece(state)] for state in states], np.int32
        )
        self._shorter = np.array(
            [state_ids[self._last_piece(state[1:])] for state in states], np.int32
        )
        self._steps = PairCache(
            lambda state_id, code: state_ids[
                search.unfinished(states[state_id] + chr(code))
            ]
        )
        self._neighbours = PairCache(
            lambda left, right: search.may_follow(states[left], states[right])
        )
        # Hash collisions are safe: they can cause a missed boundary but never a false one.
        self._in_a_piece = np.zeros(1 << _SLOT_BITS, bool)
        bigrams = _to_code_points(
            pa.array([state[-2:] for state in states if len(state) > 1], pa.string())
        )
        self._in_a_piece[_slots(bigrams[::2], bigrams[1::2])] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode normalised `texts`, returning flattened token ids and per-text offsets."""
        chunks, text_offsets = self._stretches(texts)
        dict_encoded = chunks.dictionary_encode()
        id_lists = self._id_lists(dict_encoded.dictionary).take(dict_encoded.indices)
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[text_offsets]

    def _last_piece(self, text: str) -> str:
        """Return the longest piece that is a suffix of `text`, or else its last character."""
        while len(text) > 1 and text not in self.search.ids:
            text = text[1:]
        return text

    def _stretches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        content, text_offsets = arrays.to_bytes(texts)
        code_points = _to_code_points(texts)
        char_starts = np.flatnonzero(content & 0xC0 != 0x80)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[char_starts[1:]] = ~self._in_a_piece[
            _slots(code_points[:-1], code_points[1:])
        ]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return arrays.to_strings(content, offsets), np.searchsorted(
            offsets, text_offsets
        )

    def _id_lists(self, chunks: pa.Array) -> pa.Array:
        """Encode each chunk, using the streaming search if it is long or has unknown characters."""
        vectorizable = pc.utf8_length(chunks).to_numpy() <= self.search.longest
        ids, offsets = self._side_by_side(pc.if_else(vectorizable, chunks, ""))
        vectorizable[arrays.segment_indices(offsets, np.flatnonzero(ids == _NO_ID))] = (
            False
        )
        fallback_ids = [
            list(self.search.encode(text))
            for text in chunks.filter(~vectorizable).to_pylist()
        ]
        batch_ids = pa.ListArray.from_arrays(offsets, ids)
        indices = np.where(
            vectorizable,
            np.arange(len(vectorizable)),
            len(vectorizable) + np.cumsum(~vectorizable) - 1,
        )
        return pa.concat_arrays(
            [batch_ids, pa.array(fallback_ids, batch_ids.type)]
        ).take(indices)

    def _side_by_side(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode chunks in lockstep into ids and offsets. A lane of length n has n + 1 positions."""
        code_points = _to_code_points(chunks)
        lengths = pc.utf8_length(chunks).to_numpy()
        lane_offsets = arrays.offsets(lengths + 1)
        backpointers = np.zeros(lane_offsets[-1], np.int32)
        path_scores = np.full(lane_offsets[-1], -np.inf)
        path_scores[lane_offsets[:-1]] = 0
        lanes = np.arange(len(lengths))
        states = np.zeros(len(lengths), np.int32)
        for step in range(lengths.max(initial=0)):
            is_active = lengths[lanes] > step
            lanes = lanes[is_active]
            positions = lane_offsets[lanes] + step
            states = self._steps(states[is_active], code_points[positions - lanes])
            self._point_back(
                positions + 1, self._longest[states], backpointers, path_scores
            )

        on_path = np.zeros(len(backpointers), bool)
        lanes = np.flatnonzero(lengths)
        ends = lane_offsets[lanes] + lengths[lanes]
        while len(lanes):
            on_path[ends] = True
            ends -= self._lengths[backpointers[ends]]
            is_active = ends > lane_offsets[lanes]
            lanes, ends = lanes[is_active], ends[is_active]
        return self._ids[backpointers[on_path]], arrays.offsets(on_path)[lane_offsets]

    def _point_back(
        self,
        ends: np.ndarray,
        pieces: np.ndarray,
        backpointers: np.ndarray,
        path_scores: np.ndarray,
    ) -> None:
        """Set the backpointer at each end position, trying candidate pieces longest first."""
        while len(ends):
            starts = ends - self._lengths[pieces]
            shorter_pieces = self._shorter[pieces]
            is_active = shorter_pieces > 0
            if self.search.is_bpe:
                backpointers[ends] = pieces
                is_active &= self._neighbours(backpointers[starts], pieces) == 0
            else:
                scores = path_scores[starts] + self._scores[pieces]
                improved = scores > path_scores[ends]
                backpointers[ends[improved]], path_scores[ends[improved]] = (
                    pieces[improved],
                    scores[improved],
                )
            ends = ends[is_active]
            pieces = shorter_pieces[is_active]


def _to_code_points(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(
        str(arrays.to_bytes(texts)[0], "utf-8").encode("utf-32-le"), np.int32
    )


def _slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    hashes = (left.view(np.uint32) * 0x85EBCA6B + right.view(np.uint32)) * 0x9E3779B1
    return hashes >> (32 - _SLOT_BITS)
