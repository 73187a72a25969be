"""Compute the exact ranks of target (`sought`) tracks without building full recommendation lists.

A track's rank is one plus the number of candidates ranked ahead of it, which can only increase as
the catalog is scanned. A target is therefore pruned once `top_k` candidates outrank it, and a query
terminates early once all of its targets are pruned. The remaining queries scan the full catalog.

The softmax denominators of a hybrid query depend on every track. Hybrid queries are first pruned
using bounds on them, and exact values are computed only if a target may still be in the top k.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from segue.defaults import HYBRID, TIE_DECIMALS
from segue.models.catalog_block import (
    BELOW_TIES,
    RATING,
    SIGNALS,
    SIMILARITY,
    CatalogBlock,
    Cells,
    SignalColumns,
    round_scores,
    round_mantissa,
    get_scoring_vectors,
)
from segue.models.sweeps import Sweep

# Scores are computed in tiles of this many queries and tracks, sized to fit the CPU cache.
_TILE_QUERIES = 128
_TILE_TRACKS = 512
# Finished queries are dropped after each chunk of tracks. Chunk sizes double between these limits.
_INITIAL_SCAN_SIZE = 64
_MAX_SCAN_SIZE = 8192
# If more than this fraction of a tile needs hybrid scores, it is faster to score the whole tile.
_DENSITY_THRESHOLD = 0.25
# Combined scores below this are too imprecise to use for pruning.
_EPSILON = 1e-300


class TargetRankSweep(Sweep):
    """A sweep that emits only the `track_uri` and `rank` of the targets in each query's top k."""

    def _rank(
        self, queries: pa.RecordBatch, block_ids: range
    ) -> Iterator[pa.RecordBatch]:
        load = lru_cache(self._load) if len(block_ids) == 1 else self._load
        models = queries["model_type"]
        by_model = {
            m: queries.filter(pc.equal(models, m))
            for m in pc.unique(models).to_pylist()
        }
        if HYBRID in by_model:
            pruner = RankBoundPruner(by_model[HYBRID])
            _place([pruner], load, block_ids, block_ids[:1])
            by_model[HYBRID] = pruner.open_asks()
        rankers = [TargetRanks(batch) for batch in by_model.values() if len(batch)]
        if rankers:
            _place(rankers, load, block_ids, block_ids)
        for ranker in filter(None, rankers):
            yield ranker.rows(self.carried)


class TargetRanks:
    """Running ranks of the targets that may still be in the top k, for one model's queries.

    Targets are kept in rank order. Call `score_sought` on every block, then `line_up`, then
    `count_rivals` on every block.
    """

    def __init__(self, queries: pa.RecordBatch):
        signals = SIGNALS[queries["model_type"][0].as_py()]
        self._asks = queries
        self._is_blend = len(signals) > 1
        self._vectors = {
            signal: get_scoring_vectors(queries, signal) for signal in signals
        }
        self._totals = {signal: np.full(len(queries), -np.inf) for signal in signals}
        weight = queries["content_weight"].to_numpy(zero_copy_only=False)
        self._shares = {SIMILARITY: weight, RATING: 1 - weight}
        if RATING in signals:
            self._reach = np.linalg.norm(self._vectors[RATING], axis=1) / BELOW_TIES
        self._scored = []
        self._sought = None
        self._seen = 0
        self._own_cells: dict[int, Cells] = {}

    def __len__(self) -> int:
        return len(self._sought) if self._sought else 0

    def score_sought(self, block_id: int, block: CatalogBlock) -> None:
        """Score the block's eligible targets and accumulate the softmax denominators."""
        existing = block.cells(self._asks["held"])
        targets = block.cells(self._asks["sought"])
        self._own_cells[block_id] = Cells(*map(np.concatenate, zip(existing, targets)))
        ids, existing_ids = (
            np.sort(c.asks * len(block) + c.tracks) for c in (targets, existing)
        )
        ids = ids[(np.diff(ids, prepend=-1) > 0) & ~_isin_sorted(ids, existing_ids)]
        cells = Cells(ids % len(block), ids // len(block))
        columns = {
            "ask": cells.asks,
            "track_uri": block.uris(cells.tracks),
            "track": cells.tracks,
        }
        columns["block"] = np.full(len(cells.asks), block_id)
        for signal, vectors in self._vectors.items():
            columns[signal.raw] = block.raw_scores(cells, signal, vectors)
            if self._is_blend:
                log_sums = self._log_sums(block, signal, existing)
                self._totals[signal] = np.logaddexp(self._totals[signal], log_sums)
        self._scored.append(pa.record_batch(columns))

    def line_up(self) -> None:
        """Initialize ranks by ordering each query's targets relative to each other."""
        if not any(self._scored):
            return
        (targets,) = pa.Table.from_batches(self._scored).combine_chunks().to_batches()
        raw = {signal: targets[signal.raw].to_numpy() for signal in self._vectors}
        keys = self._rounded(self._sought_scores(raw, targets["ask"].to_numpy()))
        targets = _with_column(
            targets.select(["ask", "track_uri", "block", "track"]), "key", keys
        )
        order = [
            ("ask", "ascending"),
            ("key", "descending"),
            ("track_uri", "ascending"),
        ]
        targets = targets.filter(~np.isnan(keys)).sort_by(order)
        self._keep_listed(targets, self._first_ranks(targets["ask"].to_numpy()))

    def count_rivals(self, block_id: int, block: CatalogBlock) -> None:
        """Increase each target's rank by the block's non-target candidates that outrank it."""
        if not self:
            return
        # Scan factors with the largest norms first: they give the highest ratings and prune most.
        order = (
            block.longest_first if RATING in self._vectors else np.arange(len(block))
        )
        n_queries = len(self._asks)
        excluded = self._own_cells.pop(block_id)
        excluded_ids = np.sort(
            np.argsort(order)[excluded.tracks] * n_queries + excluded.asks
        )
        uri_pos = self._sought["track"].to_numpy().copy()
        in_other_block = self._sought["block"].to_numpy() != block_id
        if in_other_block.any():
            uri_pos[in_other_block] = block.count_before(
                self._sought["track_uri"].filter(in_other_block)
            )
        self._sought = _with_column(self._sought, "before", uri_pos)
        start = 0
        while self and start < len(block):
            tracks = order[start:][
                : min(max(self._seen, _INITIAL_SCAN_SIZE), _MAX_SCAN_SIZE)
            ]
            lo, hi = np.searchsorted(
                excluded_ids, [start * n_queries, (start + len(tracks)) * n_queries]
            )
            self._meet(
                block,
                tracks,
                Cells(*np.divmod(excluded_ids[lo:hi] - start * n_queries, n_queries)),
            )
            start, self._seen = start + len(tracks), self._seen + len(tracks)

    def rows(self, passthrough_columns: list[str]) -> pa.RecordBatch:
        """Return the query's `passthrough_columns`, `track_uri` and `rank` per top-k target."""
        data = {
            name: self._asks[name].take(self._sought["ask"])
            for name in passthrough_columns
        }
        return pa.record_batch(
            data | {name: self._sought[name] for name in ("track_uri", "rank")}
        )

    def _log_sums(
        self, block: CatalogBlock, signal: SignalColumns, existing: Cells
    ) -> np.ndarray:
        return block.log_sums(signal, self._vectors[signal], existing)

    def _sought_scores(
        self, raw: dict[SignalColumns, np.ndarray], query_ids: np.ndarray
    ) -> np.ndarray:
        """Finalize the softmax denominators and return the targets' ranking scores."""
        self._totals = {
            s: np.nan_to_num(total, neginf=0) for s, total in self._totals.items()
        }
        return self._deciding(raw, query_ids)

    def _first_ranks(self, query_ids: np.ndarray) -> np.ndarray:
        return np.arange(1, len(query_ids) + 1) - np.searchsorted(query_ids, query_ids)

    def _meet(self, block: CatalogBlock, tracks: np.ndarray, excluded: Cells) -> None:
        """Update target ranks against a chunk of `tracks`. `excluded` indexes into that chunk."""
        query_ids, keys, uri_pos = (
            self._sought[name].to_numpy() for name in ("ask", "key", "before")
        )
        rank = self._sought["rank"].to_numpy().copy()
        last_rows = np.flatnonzero(np.diff(query_ids, append=-1))
        matrices = {signal: block.vectors(signal, tracks) for signal in self._vectors}
        min_score, min_raw, reachable = self._thresholds(
            query_ids[last_rows], keys[last_rows], matrices
        )
        last_rows = last_rows[reachable]
        min_score = min_score[reachable]
        min_raw = min_raw[reachable]
        excluded_ids = np.sort(excluded.asks * len(tracks) + excluded.tracks)
        for start in range(0, len(last_rows), _TILE_QUERIES):
            tile = slice(start, start + _TILE_QUERIES)
            tile_queries = query_ids[last_rows[tile]]
            cells, scores = self._contenders(
                matrices, tile_queries, min_score[tile], min_raw[tile]
            )
            span = slice(
                *excluded_ids.searchsorted(
                    (tile_queries[[0, -1]] + [0, 1]) * len(tracks)
                )
            )
            valid = ~_isin_sorted(
                cells.asks * len(tracks) + cells.tracks, excluded_ids[span]
            )
            candidates = (
                cells.asks[valid],
                self._rounded(scores[valid]),
                tracks[cells.tracks[valid]],
            )
            rows = slice(
                np.searchsorted(query_ids, tile_queries[0]), last_rows[tile][-1] + 1
            )
            rank[rows] += _count_ranked_ahead(
                (query_ids[rows], keys[rows], uri_pos[rows]), candidates, len(block)
            )
        self._keep_listed(self._sought, rank)

    def _thresholds(
        self,
        query_ids: np.ndarray,
        cutoff: np.ndarray,
        matrices: dict[SignalColumns, np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the per-query thresholds a candidate must meet to tie with `cutoff`.

        Returns the minimum ranking score, the minimum raw score of the first signal, and a mask
        of the queries for which a track could reach them.
        """
        min_score = cutoff - 2 * 10.0**-TIE_DECIMALS * np.maximum(np.abs(cutoff), 1)
        if RATING not in matrices:
            return min_score, min_score, np.full(len(query_ids), True)
        max_rating = (
            self._reach[query_ids] * np.linalg.norm(matrices[RATING], axis=1).max()
        )
        if not self._is_blend:
            return min_score, min_score, ~(max_rating < min_score)
        min_score = cutoff * BELOW_TIES - _EPSILON
        max_collab_score = np.exp(
            np.minimum(max_rating - self._totals[RATING][query_ids], 0)
        )
        gap = min_score - self._shares[RATING][query_ids] * max_collab_score
        with np.errstate(divide="ignore", invalid="ignore"):
            min_raw = np.log(gap) - np.log(self._shares[SIMILARITY][query_ids])
        min_raw = np.where(
            gap > _EPSILON, min_raw + self._totals[SIMILARITY][query_ids], -2
        )
        return min_score, min_raw, min_raw * BELOW_TIES <= 1

    def _contenders(
        self,
        matrices: dict[SignalColumns, np.ndarray],
        query_ids: np.ndarray,
        min_score: np.ndarray,
        min_raw: np.ndarray,
    ) -> tuple[Cells, np.ndarray]:
        """Return the cells that meet their query's `min_score`, with their ranking scores."""
        vectors = {
            signal: matrix[query_ids].T for signal, matrix in self._vectors.items()
        }
        primary, ids, values = next(iter(vectors)), [], []
        for start in range(0, len(matrices[primary]), _TILE_TRACKS):
            scores = matrices[primary][start : start + _TILE_TRACKS] @ vectors[primary]
            mask = scores >= min_raw
            rows = np.flatnonzero(mask.any(axis=1))
            raw, mask = {primary: scores[rows]}, mask[rows]
            if self._is_blend:
                raw[RATING] = matrices[RATING][start + rows] @ vectors[RATING]
                if np.count_nonzero(mask) > mask.size * _DENSITY_THRESHOLD:
                    mask = self._deciding(raw, query_ids) >= min_score
            flat_idx = np.flatnonzero(mask)
            row_idx, col_idx = np.divmod(flat_idx, len(query_ids))
            scores = self._deciding(
                {s: raw[s].take(flat_idx) for s in raw}, query_ids[col_idx]
            )
            selected = scores >= min_score[col_idx]
            ids.append((start + rows[row_idx[selected]], query_ids[col_idx[selected]]))
            values.append(scores[selected])
        return Cells(*map(np.concatenate, zip(*ids))), np.concatenate(values)

    def _deciding(
        self, raw: dict[SignalColumns, np.ndarray], query_ids: np.ndarray
    ) -> np.ndarray:
        """Compute ranking scores from `raw` scores whose last axis is aligned with `query_ids`."""
        if not self._is_blend:
            return next(iter(raw.values()))
        return sum(
            self._shares[s][query_ids] * np.exp(raw[s] - self._totals[s][query_ids])
            for s in raw
        )

    def _rounded(self, scores: np.ndarray) -> np.ndarray:
        return round_mantissa(scores) if self._is_blend else round_scores(scores)

    def _keep_listed(self, sought: pa.RecordBatch, rank: np.ndarray) -> None:
        top_k = self._asks["top_k"].to_numpy()[sought["ask"].to_numpy()]
        self._sought = _with_column(sought, "rank", rank).filter(rank <= top_k)


class RankBoundPruner(TargetRanks):
    """Prunes hybrid queries without exact softmax denominators. Each `rank` is a lower bound.

    Targets are scored at their upper bound and competing candidates at their lower bound.
    """

    def open_asks(self) -> pa.RecordBatch:
        """Return the queries that may still have a target in their top k."""
        return (
            self._asks.take(pc.unique(self._sought["ask"])) if self else self._asks[:0]
        )

    def _log_sums(
        self, block: CatalogBlock, signal: SignalColumns, existing: Cells
    ) -> np.ndarray:
        return block.log_sum_bounds(signal, self._vectors[signal], existing)

    def _sought_scores(
        self, raw: dict[SignalColumns, np.ndarray], query_ids: np.ndarray
    ) -> np.ndarray:
        log_probs = {
            s: np.fmin(raw[s] - lower[query_ids], 0)
            for s, (lower, _) in self._totals.items()
        }
        self._totals = {
            s: np.nan_to_num(bounds[1], neginf=0) for s, bounds in self._totals.items()
        }
        return sum(self._shares[s][query_ids] * np.exp(log_probs[s]) for s in raw)

    def _first_ranks(self, query_ids: np.ndarray) -> np.ndarray:
        return np.ones_like(query_ids)


def _place(
    rankers: list[TargetRanks],
    load: Callable[[int], CatalogBlock | None],
    block_ids: range,
    candidate_block_ids: range,
) -> None:
    """Score the targets in `block_ids`, then rank them against `candidate_block_ids`."""
    for block_id in block_ids:
        if block := load(block_id):
            for ranker in rankers:
                ranker.score_sought(block_id, block)
            del block
    for ranker in rankers:
        ranker.line_up()
    for block_id in candidate_block_ids:
        if any(rankers) and (block := load(block_id)):
            for ranker in rankers:
                ranker.count_rivals(block_id, block)
            del block


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Equivalent of `np.isin` for non-negative `values` and ascending `sorted_values`."""
    return np.append(sorted_values, -1)[sorted_values.searchsorted(values)] == values


def _with_column(
    batch: pa.RecordBatch, name: str, values: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        dict(zip(batch.column_names, batch.columns)) | {name: values}
    )


def _count_ranked_ahead(
    sought: tuple[np.ndarray, ...], candidates: tuple[np.ndarray, ...], n_tracks: int
) -> np.ndarray:
    """Count the `candidates` ahead of each target in `sought`, sorted by query and rank.

    Both tuples hold query indices, rounded scores and URI positions. A URI position is the number
    of the block's `n_tracks` tracks that have a smaller URI.
    """
    (query_ids, keys, uri_pos), (cand_query_ids, cand_keys, cand_uri_pos) = (
        sought,
        candidates,
    )
    # Complex numbers sort by their real part first, so they serve as composite sort keys.
    sort_keys = query_ids - 1j * keys
    cand_sort_keys = cand_query_ids - 1j * cand_keys
    insert_pos = np.searchsorted(sort_keys, cand_sort_keys)
    tied = sort_keys.take(insert_pos, mode="clip") == cand_sort_keys
    tie_keys = np.searchsorted(sort_keys, sort_keys) * (n_tracks + 1) + uri_pos
    insert_pos[tied] = tie_keys.searchsorted(
        insert_pos[tied] * (n_tracks + 1) + cand_uri_pos[tied], "right"
    )
    insert_pos = insert_pos[np.append(query_ids, -1)[insert_pos] == cand_query_ids]
    cumulative_counts = np.bincount(
        insert_pos + 1, minlength=len(query_ids) + 1
    ).cumsum()
    return (
        cumulative_counts[1:] - cumulative_counts[np.searchsorted(query_ids, query_ids)]
    )
