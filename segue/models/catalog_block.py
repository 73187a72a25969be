"""Per-task scoring of one catalog block: matrix multiplication followed by top-k selection.

Score matrices have one row per track and one column per query. They are computed in slabs (row
slices that fit in the CPU cache) and written to preallocated buffers. Nearest-neighbor queries with
a small k are prefiltered in single precision, and only the remaining candidates are scored in full
precision. The same applies to hybrid queries whose softmax denominators are known.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from segue.defaults import COLLABORATIVE, CONTENT, HYBRID, TIE_DECIMALS
from segue.functions.matrices import to_matrix, normalize_rows
from segue.models.denominators import NormShells

_CHUNK_ASKS = 64
_CHUNK_RESULTS = 250_000
_SLAB_TRACKS = 768
_GROUP_TRACKS = 32
_SAFE_EXPONENT = 300
_TINY = 1e-300
# Prefiltering is worthwhile up to these values of k, in blocks larger than `_SCREEN_TRACKS`.
_MAX_SCREENED_LIST = 64
_MAX_SCREENED_BLEND = 512
_SCREEN_TRACKS = 2048
# A combined score below this fraction of another cannot tie with it after rounding.
BELOW_TIES = 1 - 4 * 10.0**-TIE_DECIMALS
# Safety margins for denominator bounds: rounding error, and padding of the score range.
_BOUND_NOISE = 1e-9
_BOUND_PADDING = 0.01
_WIDEST_BOUNDS = 0.1


class SignalColumns(NamedTuple):
    """The column names used by one model (content or collaborative)."""

    vector: str
    raw: str
    probability: str
    log_total: str


SIMILARITY = SignalColumns("embedding", "cosine", "content_score", "content_log_total")
RATING = SignalColumns("factors", "raw_rating", "collab_score", "collab_log_total")
SIGNALS = {CONTENT: [SIMILARITY], COLLABORATIVE: [RATING], HYBRID: [SIMILARITY, RATING]}

LOG_PART = "_log_part"
# Optional query column: the number of tracks to return per block. Overrides `top_k`.
QUOTA = "_quota"
# Optional query column: tracks scoring below it can be skipped. Implies exact denominators.
FLOOR = "_floor"


class Cells(NamedTuple):
    """Row (track) and column (query) indices into a score matrix."""

    tracks: np.ndarray
    asks: np.ndarray


class _QueryChunk(NamedTuple):
    """A small batch of queries of one model type, with their vectors and playlist tracks."""

    asks: pa.RecordBatch
    vectors: dict[SignalColumns, np.ndarray]
    held: Cells


class _NormSortedTracks(NamedTuple):
    """Tracks sorted by descending factor norm (`lengths`); `places` is the inverse permutation."""

    tracks: np.ndarray
    places: np.ndarray
    lengths: np.ndarray
    rough_embeddings: np.ndarray


class CatalogBlock:
    """One block of track vectors as matrices, sorted by URI, which is also the tie-break order."""

    def __init__(self, tracks: pa.Table):
        order = pc.sort_indices(tracks["track_uri"]).to_numpy()
        signals = [
            signal for signal in SIGNALS[HYBRID] if signal.vector in tracks.column_names
        ]
        self._uris = tracks["track_uri"].combine_chunks().take(order)
        self._matrices = {
            signal: _gather_vectors(tracks, signal, order) for signal in signals
        }
        self._longest = {
            signal: np.sqrt(np.einsum("ij,ij->i", matrix, matrix).max())
            for signal, matrix in self._matrices.items()
        }
        self._height = len(order) + -len(order) % _GROUP_TRACKS
        self._buffers = {
            signal: np.empty(self._height * _CHUNK_ASKS) for signal in signals
        }
        self._slabs = _make_slices(len(order), _SLAB_TRACKS)

    def __len__(self) -> int:
        return len(self._uris)

    @cached_property
    def longest_first(self) -> np.ndarray:
        """Track indices sorted by descending factor norm."""
        return np.argsort(-np.linalg.norm(self._matrices[RATING], axis=1))

    def uris(self, tracks: np.ndarray) -> pa.Array:
        """Return the URIs at the given track indices."""
        return self._uris.take(tracks)

    def vectors(self, signal: SignalColumns, tracks: np.ndarray) -> np.ndarray:
        """Return one model's vectors at the given track indices, one row per track."""
        return self._matrices[signal][tracks]

    def cells(self, uri_lists: pa.ListArray) -> Cells:
        """Map each query's list of URIs to score matrix cells, skipping URIs not in this block."""
        tracks = pc.index_in(uri_lists.flatten(), self._uris)
        query_indices = uri_lists.value_parent_indices().filter(tracks.is_valid())
        return Cells(
            *(
                indices.to_numpy().astype(np.intp)
                for indices in (tracks.drop_null(), query_indices)
            )
        )

    def count_before(self, uris: pa.Array) -> np.ndarray:
        """Count the URIs in this block that sort before each of `uris`."""
        ranks = pc.rank(
            pa.concat_arrays([self._uris, uris]), tiebreaker="min"
        ).to_numpy()
        return np.searchsorted(ranks[: len(self)], ranks[len(self) :])

    def raw_scores(
        self, cells: Cells, signal: SignalColumns, vectors: np.ndarray
    ) -> np.ndarray:
        """Compute one model's raw scores at `cells`, given the query `vectors`."""
        matrix = self._matrices[signal]
        raw = np.empty(len(cells.tracks))
        for batch in _make_slices(len(raw), _SLAB_TRACKS):
            raw[batch] = np.einsum(
                "ij,ij->i", matrix[cells.tracks[batch]], vectors[cells.asks[batch]]
            )
        return raw

    def log_sums(
        self, signal: SignalColumns, vectors: np.ndarray, held: Cells
    ) -> np.ndarray:
        """Compute this block's partial softmax denominators for one model, in log space."""
        # Deduplicate: queries that differ only in weight or limit have the same vector and sum.
        unique_vectors, inverse = np.unique(vectors, axis=0, return_inverse=True)
        matrix, shift, total = self._matrices[signal], *np.zeros(
            (2, len(unique_vectors))
        )
        for batch in _make_slices(len(unique_vectors), _CHUNK_ASKS):
            shift[batch], query_matrix = (
                self._shift(signal, unique_vectors[batch]),
                unique_vectors[batch].T,
            )
            is_shifted = shift[batch].any()
            exp_scores = np.empty((_SLAB_TRACKS, query_matrix.shape[1]))
            for slab in self._slabs:
                raw = np.matmul(
                    matrix[slab], query_matrix, out=exp_scores[: slab.stop - slab.start]
                )
                np.exp(raw - shift[batch] if is_shifted else raw, out=raw)
                total[batch] += np.ones(len(raw)) @ raw
        return self._without_held(
            shift[inverse.ravel()], total[inverse.ravel()], signal, vectors, held
        )

    def log_sum_bounds(
        self, signal: SignalColumns, vectors: np.ndarray, held: Cells
    ) -> np.ndarray:
        """Return lower and upper bounds on `log_sums` (two rows) from the score mean and variance.

        exp(x) = 1 + x + x^2 * g(x) for an increasing g, so the score range bounds the last term.
        Ratings whose range is too wide to give useful bounds fall back to the exact sum.
        """
        matrix = self._matrices[signal]
        centroid = matrix.mean(axis=0)
        scatter_matrix = sum(
            (matrix[slab] - centroid).T @ (matrix[slab] - centroid)
            for slab in self._slabs
        )
        mean = vectors @ centroid
        sum_squares = np.einsum("ij,ij->i", vectors @ scatter_matrix, vectors)
        score_bound = (
            np.linalg.norm(vectors, axis=1) * self._longest[signal] + _BOUND_PADDING
        )
        endpoints = np.array([-score_bound - mean, score_bound - mean])
        signs = np.array([[-1], [1]])
        sum_squares = (
            sum_squares + signs * _BOUND_NOISE * len(self) * score_bound**2
        ).clip(min=0)
        with np.errstate(over="ignore"):
            total = len(self) + sum_squares * (
                (np.expm1(endpoints) - endpoints) / endpoints**2
            )
            total *= 1 + signs * _BOUND_NOISE
        bounds = self._without_held(mean, total, signal, vectors, held)
        if signal == RATING:
            is_too_wide = bounds[1] - bounds[0] > _WIDEST_BOUNDS
            exact = self.log_sums(signal, vectors[is_too_wide], held)
            bounds[:, is_too_wide] = exact + signs * _BOUND_NOISE * (
                1 + score_bound[is_too_wide]
            )
        return bounds

    def log_totals(
        self, queries: pa.RecordBatch, passthrough_cols: list[str]
    ) -> Iterator[pa.RecordBatch]:
        """Yield this block's partial softmax denominators for each query, in log space."""
        for chunk in self._chunks(queries):
            columns = {
                s.log_total: pa.nulls(len(chunk.asks), pa.float64())
                for s in SIGNALS[HYBRID]
            }
            for signal in chunk.vectors:
                columns[signal.log_total] = self._fill_and_sum(
                    signal, chunk, keep_powers=False
                )[0]
            yield pa.record_batch(
                {name: chunk.asks[name] for name in passthrough_cols} | columns
            )

    def estimated_log_totals(
        self, queries: pa.RecordBatch, passthrough_cols: list[str]
    ) -> Iterator[pa.RecordBatch]:
        """Approximate `log_totals` for hybrid queries, to within `denominators.TOLERANCE`."""
        for chunk in self._chunks(queries):
            exp_scores = np.exp(
                self.raw_scores(chunk.held, SIMILARITY, chunk.vectors[SIMILARITY])
            )
            playlist_sums = np.bincount(chunk.held.asks, exp_scores, len(chunk.asks))
            columns = {
                s.log_total: self._shells[s].log_sums(
                    vectors, playlist_sums * (s == SIMILARITY)
                )
                for s, vectors in chunk.vectors.items()
            }
            yield pa.record_batch(
                {name: chunk.asks[name] for name in passthrough_cols} | columns
            )

    def best_tracks(
        self,
        queries: pa.RecordBatch,
        passthrough_cols: list[str],
        keep_held: bool,
        probabilities: bool,
        with_partials: bool = False,
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's `top_k` tracks from this block, in rank order, with their scores.

        Softmax denominators are computed over this block unless the queries supply them.
        `with_partials` adds one metadata row per single-model query: its `LOG_PART` is this block's
        partial denominator, and its `track_uri` identifies the block rather than a result.
        """
        for chunk in self._chunks(queries):
            is_hybrid = len(chunk.vectors) > 1
            excluded = (
                Cells(*(indices[:0] for indices in chunk.held))
                if keep_held
                else chunk.held
            )
            if (
                is_hybrid
                and FLOOR in chunk.asks.column_names
                and self._can_screen(chunk)
            ):
                log_totals = _get_precomputed_log_totals(chunk)
                top_cells, rank, ranked_by, combined = self._best_blended(
                    chunk, excluded
                )
            elif RATING not in chunk.vectors and self._can_screen(chunk):
                maxima, log_totals = self._scan_cosines(chunk, excluded, probabilities)
                top_cells, rank, ranked_by = self._nearest(chunk, excluded, maxima)
            else:
                scores, log_totals = (
                    self._blend(chunk)
                    if is_hybrid
                    else self._single(chunk, probabilities)
                )
                scores[len(self._uris) :] = scores[excluded] = -np.inf
                top_cells, rank, ranked_by = _top_cells(
                    scores, chunk.asks["limit"].to_numpy(), is_hybrid
                )
                combined = scores[top_cells]

            nulls, shape = pa.nulls(len(rank), pa.float64()), (
                self._height,
                len(chunk.asks),
            )
            top_cell_ids, playlist_cell_ids = (
                np.ravel_multi_index(c, shape) for c in (top_cells, chunk.held)
            )
            columns = {
                name: chunk.asks[name].take(top_cells.asks) for name in passthrough_cols
            } | {
                "track_uri": self._uris.take(top_cells.tracks),
                "rank": rank,
                "ranked_by": ranked_by,
                "in_playlist": np.isin(
                    top_cell_ids, playlist_cell_ids if keep_held else []
                ),
                "combined_score": combined if is_hybrid else nulls,
            }
            for signal in SIGNALS[HYBRID]:
                columns[signal.raw] = columns[signal.probability] = nulls
                if signal in chunk.vectors:
                    columns[signal.raw] = self.raw_scores(
                        top_cells, signal, chunk.vectors[signal]
                    )
                if signal in log_totals:
                    log_total = log_totals[signal][top_cells.asks]
                    columns[signal.probability] = np.exp(
                        columns[signal.raw] - log_total
                    )
            results = pa.record_batch(columns | {LOG_PART: nulls})
            yield results
            if with_partials:
                yield self._parts(
                    chunk.asks.select(passthrough_cols),
                    *log_totals.values(),
                    results.schema,
                )

    def _parts(
        self, queries: pa.RecordBatch, log_totals: np.ndarray, schema: pa.Schema
    ) -> pa.RecordBatch:
        null_columns = {
            field.name: pa.nulls(len(queries), field.type) for field in schema
        }
        partial_columns = {
            "track_uri": pa.repeat(self._uris[0], len(queries)),
            LOG_PART: log_totals,
        }
        return pa.record_batch(
            null_columns
            | dict(zip(queries.column_names, queries.columns))
            | partial_columns
        )

    @cached_property
    def _shells(self) -> dict[SignalColumns, NormShells]:
        return {signal: NormShells(matrix) for signal, matrix in self._matrices.items()}

    @cached_property
    def _rough_embeddings(self) -> np.ndarray:
        return self._matrices[SIMILARITY].astype(np.float32)

    @cached_property
    def _by_length(self) -> _NormSortedTracks:
        norms = np.linalg.norm(self._matrices[RATING], axis=1)
        order = np.argsort(-norms)
        return _NormSortedTracks(
            order, np.argsort(order), norms[order], self._rough_embeddings[order]
        )

    def _chunks(self, queries: pa.RecordBatch) -> Iterator[_QueryChunk]:
        """Split the queries into chunks with the same model type and similar limits."""
        limit_col = QUOTA if QUOTA in queries.column_names else "top_k"
        top_k = queries[limit_col].to_numpy()
        playlist_tracks = queries["held"]
        limit = np.where(top_k < 0, len(self._uris), np.minimum(top_k, len(self._uris)))
        track_indices = pa.ListArray.from_arrays(
            pc.subtract(playlist_tracks.offsets, playlist_tracks.offsets[0]),
            pc.index_in(playlist_tracks.flatten(), self._uris),
        )
        queries = queries.drop_columns("held").append_column("slots", track_indices)
        queries = queries.append_column("limit", pa.array(limit)).sort_by("limit")
        for model_type in pc.unique(queries["model_type"]).to_pylist():
            remaining = queries.filter(pc.equal(queries["model_type"], model_type))
            while len(remaining):
                max_limit = pc.max(remaining["limit"][:_CHUNK_ASKS]).as_py()
                size = min(max(_CHUNK_RESULTS // max_limit, 1), _CHUNK_ASKS)
                batch, remaining = remaining[:size], remaining[size:]
                tracks = batch["slots"].flatten()
                query_indices = (
                    batch["slots"].value_parent_indices().filter(tracks.is_valid())
                )
                vectors = {
                    signal: get_scoring_vectors(batch, signal)
                    for signal in SIGNALS[model_type]
                }
                yield _QueryChunk(
                    batch,
                    vectors,
                    Cells(tracks.drop_null().to_numpy(), query_indices.to_numpy()),
                )

    def _can_screen(self, chunk: _QueryChunk) -> bool:
        max_limit = (
            _MAX_SCREENED_BLEND if RATING in chunk.vectors else _MAX_SCREENED_LIST
        )
        return (
            len(self._uris) > _SCREEN_TRACKS
            and pc.max(chunk.asks["limit"]).as_py() <= max_limit
            and all(
                np.isfinite(vectors.sum() + self._longest[s])
                for s, vectors in chunk.vectors.items()
            )
        )

    def _scan_cosines(
        self, chunk: _QueryChunk, excluded: Cells, probabilities: bool
    ) -> tuple[np.ndarray, dict]:
        """Return the cosine `_group_maxima`, and the log denominators if supplied or requested."""
        vectors = chunk.vectors[SIMILARITY]
        log_totals = _get_precomputed_log_totals(chunk)
        if log_totals or not probabilities:
            return _group_maxima(self._rough_embeddings, vectors, excluded), log_totals
        shift, total = np.zeros((2, len(vectors)))
        maxima = _group_maxima(self._matrices[SIMILARITY], vectors, excluded, total)
        # Either all playlist tracks are excluded, and so already omitted from the total, or none.
        cells_to_subtract = Cells(
            *(indices[len(excluded.asks) :] for indices in chunk.held)
        )
        return maxima, {
            SIMILARITY: self._without_held(
                shift, total, SIMILARITY, vectors, cells_to_subtract
            )
        }

    def _nearest(
        self, chunk: _QueryChunk, excluded: Cells, maxima: np.ndarray
    ) -> tuple[Cells, np.ndarray, np.ndarray]:
        """Return the `_top_cells` of the non-excluded cosines, given their `_group_maxima`."""
        vectors = chunk.vectors[SIMILARITY]
        limit = chunk.asks["limit"].to_numpy()
        k = int(limit.max())
        min_score = _floor(chunk)
        embeddings_f32 = self._rough_embeddings
        tracks = _select_top_group_rows(
            maxima, k, min_score, _rounding_margin(vectors.T)
        )
        tracks = tracks[tracks < len(self)]
        tracks = tracks[
            _contenders(
                embeddings_f32[tracks],
                vectors,
                k,
                _restrict_cells(tracks, excluded),
                min_score,
            )
        ]
        scores = self._buffer(SIMILARITY, chunk)[
            : len(tracks) + -len(tracks) % _GROUP_TRACKS
        ]
        for slab in _make_slices(len(tracks), _SLAB_TRACKS):
            np.matmul(
                self._matrices[SIMILARITY][tracks[slab]], vectors.T, out=scores[slab]
            )
        scores[len(tracks) :] = scores[_restrict_cells(tracks, excluded)] = -np.inf
        top_cells, rank, ranked_by = _top_cells(scores, limit, relative=False)
        return Cells(tracks[top_cells.tracks], top_cells.asks), rank, ranked_by

    def _best_blended(
        self, chunk: _QueryChunk, excluded: Cells
    ) -> tuple[Cells | np.ndarray, ...]:
        """Return the `_top_cells` and combined scores for hybrid queries with exact denominators.

        A track's factor norm bounds its rating, which determines the minimum cosine it needs to
        reach the top k. Only tracks that may meet that minimum are scored in full precision.
        """
        by_norm = self._by_length
        limit = chunk.asks["limit"].to_numpy()
        content_weight = chunk.asks["content_weight"].to_numpy()
        k = int(limit.max())
        num_queries = len(limit)
        weights = {SIMILARITY: content_weight, RATING: 1 - content_weight}
        log_totals = {
            s: np.nan_to_num(log_total, neginf=0)
            for s, log_total in _get_precomputed_log_totals(chunk).items()
        }
        padded_norms = np.linalg.norm(chunk.vectors[RATING], axis=1) / BELOW_TIES
        query_matrix = np.ascontiguousarray(chunk.vectors[SIMILARITY].T, np.float32)
        excluded_ids = np.sort(
            by_norm.places[excluded.tracks] * num_queries + excluded.asks
        )
        top_scores = np.repeat(_floor(chunk)[:, None], k, axis=1)
        candidate_tracks = []
        candidate_scores = []
        for slab in _make_slices(len(self._uris), _SCREEN_TRACKS):
            cosines = by_norm.rough_embeddings[slab] @ query_matrix
            offset = slab.start * num_queries
            start, end = np.searchsorted(excluded_ids, [offset, offset + cosines.size])
            cosines.put(excluded_ids[start:end] - offset, -np.inf)
            max_collab_score = np.exp(
                np.minimum(
                    padded_norms * by_norm.lengths[slab.start] - log_totals[RATING], 0
                )
            )
            score_gap = (
                top_scores[:, 0] * BELOW_TIES - weights[RATING] * max_collab_score
            )
            with np.errstate(divide="ignore", invalid="ignore"):
                min_cosine = (
                    np.log(score_gap) - np.log(content_weight) + log_totals[SIMILARITY]
                )
            min_cosine = np.where(score_gap > _TINY, min_cosine, -2).clip(
                -2, 2
            ) - _rounding_margin(query_matrix)
            rows = np.unique(
                np.flatnonzero(cosines >= min_cosine.astype(np.float32)) // num_queries
            )
            if len(rows):
                tracks = by_norm.tracks[slab][rows]
                scores = sum(
                    weights[s]
                    * np.exp(self._matrices[s][tracks] @ vectors.T - log_totals[s])
                    for s, vectors in chunk.vectors.items()
                )
                scores[cosines[rows] == -np.inf] = -np.inf
                top_scores = np.partition(
                    np.hstack([top_scores, scores.T]), -k, axis=1
                )[:, -k:]
                is_candidate = (scores >= top_scores[:, 0] * BELOW_TIES).any(axis=1)
                candidate_tracks.append(tracks[is_candidate])
                candidate_scores.append(scores[is_candidate])

        tracks = np.sort(np.concatenate([np.arange(0), *candidate_tracks]))
        num_rows = max(len(tracks), k)
        scores = self._buffer(SIMILARITY, chunk)[: num_rows + -num_rows % _GROUP_TRACKS]
        scores[len(tracks) :] = -np.inf
        for slab_tracks, slab_scores in zip(candidate_tracks, candidate_scores):
            scores[np.searchsorted(tracks, slab_tracks)] = slab_scores
        cells, rank, ranked_by = _top_cells(scores, limit, relative=True)
        return Cells(tracks[cells.tracks], cells.asks), rank, ranked_by, scores[cells]

    def _single(
        self, chunk: _QueryChunk, probabilities: bool
    ) -> tuple[np.ndarray, dict]:
        """Return one model's raw scores, and its log denominators if supplied or requested."""
        ((signal, vectors),) = chunk.vectors.items()
        scores = self._buffer(signal, chunk)
        log_totals = _get_precomputed_log_totals(chunk)
        if probabilities and not log_totals:
            return scores, {
                signal: self._fill_and_sum(signal, chunk, keep_powers=False)[0]
            }
        for slab in self._slabs:
            np.matmul(self._matrices[signal][slab], vectors.T, out=scores[slab])
        return scores, log_totals

    def _blend(self, chunk: _QueryChunk) -> tuple[np.ndarray, dict]:
        """Return the combined scores and both models' log denominators."""
        content_weight = chunk.asks["content_weight"].to_numpy()
        log_totals = _get_precomputed_log_totals(chunk)
        scales = {}
        for signal, weight in [
            (SIMILARITY, content_weight),
            (RATING, 1 - content_weight),
        ]:
            block_log_total, shift = self._fill_and_sum(signal, chunk, keep_powers=True)
            # A supplied denominator may be an estimate, so clamp it to at least this block's sum.
            log_totals[signal] = np.maximum(
                log_totals.get(signal, block_log_total), block_log_total
            )
            scales[signal] = weight * np.exp(
                shift - np.nan_to_num(log_totals[signal], neginf=0)
            )
        scores = self._buffer(SIMILARITY, chunk)
        collab_scores = self._buffer(RATING, chunk)
        for slab in self._slabs:
            scores[slab] *= scales[SIMILARITY]
            scores[slab] += collab_scores[slab] * scales[RATING]
        return scores, log_totals

    def _fill_and_sum(
        self, signal: SignalColumns, chunk: _QueryChunk, keep_powers: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fill the signal's buffer with raw scores, or with `exp(raw - shift)` if `keep_powers`.

        Returns the log of each query's softmax denominator, and its shift. Playlist tracks are
        excluded from the content model's denominator but included in the collaborative model's.
        """
        matrix = self._matrices[signal]
        vectors = chunk.vectors[signal]
        scores = self._buffer(signal, chunk)
        shift = self._shift(signal, vectors)
        total = np.zeros(len(vectors))
        for slab in self._slabs:
            raw = np.matmul(matrix[slab], vectors.T, out=scores[slab])
            exp_scores = np.exp(
                raw - shift if shift.any() else raw, out=raw if keep_powers else None
            )
            total += np.ones(len(exp_scores)) @ exp_scores
        if signal == SIMILARITY:
            exp_scores = (
                scores[chunk.held] if keep_powers else np.exp(scores[chunk.held])
            )
            total -= np.bincount(chunk.held.asks, exp_scores, len(total))
        with np.errstate(divide="ignore"):
            return shift + np.log(total.clip(min=0)), shift

    def _shift(self, signal: SignalColumns, vectors: np.ndarray) -> np.ndarray:
        """Return the offset to subtract from each query's raw scores to avoid overflow in `exp`."""
        shift = np.zeros(len(vectors))
        may_overflow = (
            np.linalg.norm(vectors, axis=1) * self._longest[signal] > _SAFE_EXPONENT
        )
        shift[may_overflow] = (self._matrices[signal] @ vectors[may_overflow].T).max(
            axis=0
        )
        return shift

    def _without_held(
        self,
        shift: np.ndarray,
        total: np.ndarray,
        signal: SignalColumns,
        vectors: np.ndarray,
        held: Cells,
    ) -> np.ndarray:
        """Return log denominators from `total`, the sum of `exp(raw - shift)` over all tracks.

        For the content model, the playlist tracks in `held` are subtracted first.
        """
        if signal == SIMILARITY:
            exp_scores = np.exp(
                self.raw_scores(held, signal, vectors) - shift[held.asks]
            )
            total = total - np.bincount(held.asks, exp_scores, len(vectors))
        with np.errstate(divide="ignore"):
            return shift + np.log(total.clip(min=0))

    def _buffer(self, signal: SignalColumns, chunk: _QueryChunk) -> np.ndarray:
        return self._buffers[signal][: self._height * len(chunk.asks)].reshape(
            self._height, -1
        )


def _make_slices(length: int, size: int) -> list[slice]:
    return [slice(start, min(start + size, length)) for start in range(0, length, size)]


def get_scoring_vectors(
    rows: pa.Table | pa.RecordBatch, signal: SignalColumns
) -> np.ndarray:
    """Return one model's vectors, scaled so that their inner products are its raw scores."""
    matrix = to_matrix(rows[signal.vector])
    return normalize_rows(matrix) if signal == SIMILARITY else matrix


def _gather_vectors(
    tracks: pa.Table, signal: SignalColumns, order: np.ndarray
) -> np.ndarray:
    """Return the track vectors in `order`, copying in slabs to avoid allocating a second matrix."""
    first_row = get_scoring_vectors(tracks[:1], signal)
    inverse_order = np.argsort(order)
    matrix = np.empty((len(order), first_row.shape[1]), first_row.dtype)
    for slab in _make_slices(len(order), _SLAB_TRACKS):
        matrix[inverse_order[slab]] = get_scoring_vectors(tracks[slab], signal)
    return matrix


def _get_precomputed_log_totals(chunk: _QueryChunk) -> dict[SignalColumns, np.ndarray]:
    signals = [
        signal
        for signal in chunk.vectors
        if signal.log_total in chunk.asks.column_names
    ]
    return {signal: chunk.asks[signal.log_total].to_numpy() for signal in signals}


def _floor(chunk: _QueryChunk) -> np.ndarray:
    if FLOOR in chunk.asks.column_names:
        return chunk.asks[FLOOR].to_numpy()
    return np.full(len(chunk.asks), -np.inf)


def _rounding_margin(query_matrix: np.ndarray) -> np.float32:
    """Bound the rounding error of two float32 dot products, given that no norm exceeds 1."""
    return (len(query_matrix) + 8) * np.finfo(np.float32).eps


def _restrict_cells(tracks: np.ndarray, cells: Cells) -> Cells:
    """Filter `cells` to `tracks` (sorted ascending) and reindex them by position in that array."""
    positions = np.searchsorted(tracks, cells.tracks).clip(max=len(tracks) - 1)
    is_match = tracks[positions] == cells.tracks
    return Cells(positions[is_match], cells.asks[is_match])


def _group_maxima(
    matrix: np.ndarray,
    vectors: np.ndarray,
    excluded: Cells,
    total: np.ndarray | None = None,
) -> np.ndarray:
    """Return each query's maximum score per slab and row group, ignoring `excluded` cells.

    A slab's rows are assigned to groups round-robin, so the reduction runs over long contiguous
    arrays. If `total` is given, the exponentials of the same scores are added to it in place.
    """
    query_matrix = np.ascontiguousarray(vectors.T, matrix.dtype)
    num_queries = len(vectors)
    slabs = _make_slices(len(matrix), _SLAB_TRACKS)
    scores = np.empty((_SLAB_TRACKS, num_queries), query_matrix.dtype)
    grouped = scores.reshape(_GROUP_TRACKS, -1)
    maxima = np.empty((len(slabs), grouped.shape[1]), query_matrix.dtype)
    excluded_ids = np.sort(
        excluded.tracks.astype(np.intp) * num_queries + excluded.asks
    )
    boundaries = np.searchsorted(
        excluded_ids, np.arange(len(slabs) + 1) * scores.size
    ).tolist()
    excluded_ids %= scores.size
    for slab, slab_maxima, start, end in zip(slabs, maxima, boundaries, boundaries[1:]):
        np.matmul(matrix[slab], query_matrix, out=scores[: slab.stop - slab.start])
        scores[slab.stop - slab.start :] = -np.inf
        scores.put(excluded_ids[start:end], -np.inf)
        np.maximum.reduce(grouped, out=slab_maxima)
        if total is not None:
            total += np.ones(len(scores)) @ np.exp(scores, out=scores)
    return maxima.reshape(len(slabs), -1, num_queries)


def _select_top_group_rows(
    maxima: np.ndarray, k: int, min_score: np.ndarray, margin: float
) -> np.ndarray:
    """Return the rows of each query's top `k` groups, including ties, down to `min_score`.

    The first `k` rows are always included.
    """
    candidate_maxima = (
        maxima.max(axis=1)
        if len(maxima) >= 4 * k
        else maxima.reshape(-1, len(min_score))
    )
    if len(candidate_maxima) >= k:
        min_score = np.maximum(
            min_score, np.partition(candidate_maxima, -k, axis=0)[-k]
        )
    group_mask = (maxima >= (min_score - margin).astype(maxima.dtype)).any(axis=2)
    row_mask = np.tile(group_mask, _GROUP_TRACKS).ravel()
    row_mask[:k] = True
    return np.flatnonzero(row_mask)


def _contenders(
    embeddings_f32: np.ndarray,
    vectors: np.ndarray,
    k: int,
    excluded: Cells,
    min_score: np.ndarray,
) -> np.ndarray:
    """Return at least `k` candidate row indices, sorted ascending.

    They cover each query's `k` nearest neighbors, including ties, down to `min_score`.
    """
    query_matrix = np.ascontiguousarray(vectors.T, np.float32)
    margin = _rounding_margin(query_matrix)
    top_scores = np.repeat(min_score[:, None].astype(np.float32), k, axis=1)
    candidates = [np.arange(k)]
    excluded_ids = np.sort(
        excluded.tracks.astype(np.intp) * len(vectors) + excluded.asks
    )
    for slab in _make_slices(len(embeddings_f32), _SCREEN_TRACKS):
        scores = embeddings_f32[slab] @ query_matrix
        offset = slab.start * len(vectors)
        start, end = np.searchsorted(excluded_ids, [offset, offset + scores.size])
        scores.put(excluded_ids[start:end] - offset, -np.inf)
        rows = np.unique(
            np.flatnonzero(scores >= top_scores[:, 0] - margin) // len(vectors)
        )
        top_scores = np.partition(np.hstack([top_scores, scores[rows].T]), -k, axis=1)[
            :, -k:
        ]
        candidates.append(
            slab.start + rows[(scores[rows] >= top_scores[:, 0] - margin).any(axis=1)]
        )
    return np.unique(np.concatenate(candidates))


def _top_cells(
    scores: np.ndarray, limit: np.ndarray, relative: bool
) -> tuple[Cells, np.ndarray, np.ndarray]:
    """Return each query's top `limit` finite cells, with their ranks and rounded scores.

    Adjacent tracks are split into small groups. The top k cells must lie in the top k groups, so
    only those groups are rescanned, regardless of how many scores tie.
    """
    k = int(limit.max())
    round_fn = round_mantissa if relative else round_scores
    group_size = _GROUP_TRACKS
    while group_size > 1 and 8 * k * group_size > len(scores):
        group_size //= 2
    grouped = scores.reshape(-1, group_size, scores.shape[1])
    maxima = np.ascontiguousarray(grouped.max(axis=1).T)
    threshold = np.partition(maxima, -k, axis=1)[:, [-k]].clip(min=-1e300)
    threshold -= 2 * 10.0**-TIE_DECIMALS * (np.abs(threshold) if relative else 1)

    query_indices, groups = np.nonzero(maxima >= threshold)
    selected = np.sort(
        _top_k_per_query(query_indices, round_fn(maxima[query_indices, groups]), limit)[
            0
        ]
    )
    query_indices = query_indices[selected]
    groups = groups[selected]
    values = grouped[groups, :, query_indices]
    matches, offsets = np.nonzero(values >= threshold[query_indices])
    query_indices = query_indices[matches]
    tracks = groups[matches] * group_size + offsets
    keys = round_fn(values[matches, offsets])
    top_indices, rank = _top_k_per_query(query_indices, keys, limit)
    return (
        Cells(tracks[top_indices], query_indices[top_indices]),
        rank,
        keys[top_indices],
    )


def _top_k_per_query(
    query_indices: np.ndarray, keys: np.ndarray, limit: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the positions and ranks of each query's `limit` highest keys.

    `query_indices` must be sorted ascending. Ties are broken by input order.
    """
    rank = (
        np.arange(1, len(query_indices) + 1)
        - np.searchsorted(query_indices, np.arange(len(limit)))[query_indices]
    )
    within_limit = rank <= limit[query_indices]
    return np.lexsort((-keys, query_indices))[within_limit], rank[within_limit]


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Round raw scores so that floating-point error does not break ties."""
    return scores.round(TIE_DECIMALS) + 0.0


def round_mantissa(probabilities: np.ndarray) -> np.ndarray:
    """Round the mantissa to `TIE_DECIMALS` decimals, even for subnormal doubles."""
    scaled = np.maximum(probabilities * 1e100, 1e-300)
    exponent = np.floor(np.log10(scaled))
    exponent += round_scores(scaled / 10.0**exponent) >= 10
    return round_scores(scaled / 10.0**exponent) * 10.0**exponent / 1e100
