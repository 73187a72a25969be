"""Streaming Viterbi segmentation that emits token ids once later input cannot change them.

Each position stores a backpointer: the last piece of the best segmentation ending there. Only
positions where an incomplete piece could start remain active, and they lie within one maximum
piece length. Once their paths converge on a boundary, everything before it is committed.

For a unigram model, the best path has the highest total score. BPE scores are merge ranks and are
not additive. However, the BPE segmentation is the only one in which every adjacent pair of pieces
re-encodes to the same pair, so the same search finds it by disallowing all other transitions.
"""

import math
from collections.abc import Callable, Hashable, Iterable, Iterator
from typing import Any

from segue.llm.piece_model import BYTE, NORMAL, UNKNOWN, PieceModel

_MEMO_ENTRIES = 300_000


class BoundedCache(dict):
    """Memoisation cache that evicts all entries when it reaches its size limit."""

    def __init__(self, compute: Callable[[Any], Any]):
        self.compute = compute

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= _MEMO_ENTRIES:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class StreamingViterbi:
    """Segments normalised text exactly as the model's own tokenizer does."""

    def __init__(self, model: PieceModel):
        self.ids = model.ids(NORMAL)
        self.byte_ids = {
            int(piece[3:5], 16): piece_id for piece, piece_id in model.ids(BYTE).items()
        }
        self.unknown = model.types.index(UNKNOWN)
        self.is_bpe = model.is_bpe
        self.scores = {
            piece: model.scores[piece_id] for piece, piece_id in self.ids.items()
        }
        self.unknown_score = min(self.scores.values()) - 10
        self.longest = max(map(len, self.ids))
        self.prefixes = {
            piece[:end] for piece in self.ids for end in range(len(piece) + 1)
        }
        self._steps, self._neighbours = BoundedCache(self._step), BoundedCache(
            lambda pair: self.may_follow(*pair)
        )

    def encode(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield token ids for a character stream, with byte fallback for unknown characters."""
        for piece in self.segment(characters):
            if piece in self.ids:
                yield self.ids[piece]
            elif self.byte_ids:
                yield from (self.byte_ids[byte] for byte in piece.encode())
            else:
                yield self.unknown

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of a stream, checking for convergence once per maximum piece length."""
        transitions = self._steps
        is_valid_pair = self._neighbours
        is_bpe = self.is_bpe
        backpointers = [""]
        path_scores = [0.0]
        prefix = ""
        next_check = self.longest
        for character in characters:
            prefix, candidates = transitions[prefix + character]
            if is_bpe:
                for piece, start in candidates:
                    if is_valid_pair[backpointers[start], piece]:
                        break
            else:
                best_score, piece = self._best_ending(candidates, path_scores)
                path_scores.append(best_score)
            backpointers.append(piece)
            if len(backpointers) > next_check:
                boundary = _find_convergence_point(backpointers, len(prefix))
                yield from _path(backpointers, boundary)
                del backpointers[:boundary], path_scores[:boundary]
                next_check = len(backpointers) + self.longest
        yield from _path(backpointers, len(backpointers) - 1)

    def unfinished(self, text: str) -> str:
        """Return the longest suffix of `text` that is a prefix of a vocabulary piece."""
        while text not in self.prefixes:
            text = text[1:]
        return text

    def may_follow(self, left: str, right: str) -> bool:
        """Check whether applying BPE merges to `left + right` in rank order gives the same pair."""
        symbols = list(left + right)
        while len(symbols) > 1:
            merge_scores = [
                self.scores.get(a + b, -math.inf) for a, b in zip(symbols, symbols[1:])
            ]
            if (best_score := max(merge_scores)) == -math.inf:
                break
            index = merge_scores.index(best_score)
            symbols[index] += symbols.pop(index + 1)
        return symbols == [piece for piece in (left, right) if piece]

    def _step(self, text: str) -> tuple[str, list[tuple[str, int]]]:
        """Return the active prefix and the pieces that end `text`, with relative start offsets."""
        suffixes = [text[start:] for start in range(len(text))]
        candidates = [
            (suffix, -len(suffix))
            for suffix in suffixes
            if suffix in self.ids or len(suffix) == 1
        ]
        return self.unfinished(text), candidates

    def _best_ending(
        self, candidates: list[tuple[str, int]], path_scores: list[float]
    ) -> tuple:
        scores = self.scores
        unknown_score = self.unknown_score
        scored = [
            (path_scores[start] + scores.get(piece, unknown_score), piece)
            for piece, start in candidates
        ]
        return max(scored, key=lambda candidate: candidate[0])


def _find_convergence_point(backpointers: list[str], prefix_length: int) -> int:
    """Return the last boundary shared by the paths of all active positions."""
    active = set(range(len(backpointers) - 1 - prefix_length, len(backpointers)))
    while len(active) > 1:
        active.remove(position := max(active))
        active.add(position - len(backpointers[position]))
    return active.pop()


def _path(backpointers: list[str], position: int) -> list[str]:
    pieces = []
    while position:
        pieces.append(backpointers[position])
        position -= len(backpointers[position])
    return pieces[::-1]
