"""Task-local top-k ranking that scans the catalog one block at a time.

Per-block results are never shuffled or stored: each ranking is truncated to `top_k` after every
block. Hybrid queries scan the blocks twice, first to compute their softmax denominators.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from segue.defaults import HYBRID
from segue.functions.matrices import group_indices_by_value
from segue.models.catalog_block import FLOOR, LOG_PART, SIGNALS, CatalogBlock
from segue.plans.blocks import StoredBlocks, group_by_block

_ROW = "_row"
_ORDER = [(_ROW, "ascending"), ("ranked_by", "descending"), ("track_uri", "ascending")]

# Approximate memory limits for one sweep: bytes of query data and number of result rows.
_ASK_BYTES = 32 << 20
_LIST_ROWS = 250_000


@dataclass(frozen=True)
class Sweep:
    """Ranks each query against `blocks` consecutive stored blocks, starting at its block ID."""

    catalog: StoredBlocks
    blocks: int
    carried: list[str]
    keep_held: bool
    probabilities: bool

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the final rankings. Queries must be sorted by block and have a positive `top_k`."""
        for first_block, variant_batches in group_by_block(batches):
            for queries in _rebatch_queries(variant_batches):
                yield from self._rank(
                    queries, range(first_block, first_block + self.blocks)
                )

    def _rank(self, queries: pa.RecordBatch, names: range) -> Iterator[pa.RecordBatch]:
        is_hybrid = pc.equal(queries["model_type"], HYBRID)
        hybrid = _TopKAccumulator(queries.filter(is_hybrid))
        single_model = _TopKAccumulator(queries.filter(pc.invert(is_hybrid)))
        needs_totals = not _has_log_totals(queries)
        if hybrid and needs_totals:
            hybrid.sum_denominators(filter(None, map(self._load, names)))
        for block in filter(None, map(self._load, names)):
            hybrid.meet(block, self.keep_held, self.probabilities, False)
            emit_partials = self.probabilities and needs_totals
            single_model.meet(block, self.keep_held, self.probabilities, emit_partials)
            del block
        for accumulator in (hybrid, single_model):
            yield from accumulator.rows(self.carried)

    def _load(self, name: int) -> CatalogBlock | None:
        pa.default_memory_pool().release_unused()
        stored = self.catalog.read(name)
        return CatalogBlock(stored) if stored else None


class _TopKAccumulator:
    """Running top-k tracks per query, with the minimum score needed to enter each full top-k."""

    def __init__(self, queries: pa.RecordBatch):
        self._asks = queries.append_column(_ROW, pa.array(np.arange(len(queries))))
        self._floor = np.full(len(queries), -np.inf)
        self._found = self._log_total = None
        self._is_estimated = _has_log_totals(queries)

    def __len__(self) -> int:
        return len(self._asks)

    def sum_denominators(self, blocks: Iterator[CatalogBlock]) -> None:
        """Sum the softmax denominators over all `blocks` and attach them to the hybrid queries."""
        log_totals = {
            signal.log_total: np.full(len(self), -np.inf) for signal in SIGNALS[HYBRID]
        }
        for block in blocks:
            for partials in block.log_totals(self._asks, [_ROW]):
                for name, log_total in log_totals.items():
                    np.logaddexp.at(
                        log_total, partials[_ROW].to_numpy(), partials[name].to_numpy()
                    )
            del block
        for name, log_total in log_totals.items():
            self._asks = self._asks.append_column(name, pa.array(log_total))

    def meet(
        self,
        block: CatalogBlock,
        keep_held: bool,
        probabilities: bool,
        emit_partials: bool,
    ) -> None:
        """Merge the block's `best_tracks` into the running top-k."""
        if not self:
            return
        queries = self._asks
        if not self._is_estimated:
            queries = queries.append_column(FLOOR, pa.array(self._floor))
        batches = block.best_tracks(
            queries, [_ROW], keep_held, probabilities, emit_partials
        )
        candidates = pa.Table.from_batches(batches).combine_chunks()
        if emit_partials:
            if self._log_total is None:
                self._log_total = np.full(len(self), -np.inf)
            partials = candidates.select([_ROW, LOG_PART]).drop_null()
            np.logaddexp.at(
                self._log_total, *(column.to_numpy() for column in partials.columns)
            )
        candidates = candidates.filter(
            pc.greater_equal(
                candidates["ranked_by"], self._floor[candidates[_ROW].to_numpy()]
            )
        )
        self._cut(
            candidates
            if self._found is None
            else pa.concat_tables([self._found, candidates])
        )

    def rows(self, passthrough_cols: list[str]) -> Iterator[pa.RecordBatch]:
        """Yield batches of ranked rows, each row prefixed with its query's `passthrough_cols`."""
        for batch in self._found.to_batches(10_000) if self._found else ():
            columns = {
                name: self._asks[name].take(batch[_ROW]) for name in passthrough_cols
            }
            columns |= {
                name: batch[name] for name in batch.column_names if name != _ROW
            }
            if self._log_total is not None:
                log_total = self._log_total[batch[_ROW].to_numpy()]
                for signal in SIGNALS[HYBRID]:
                    columns[signal.probability] = pc.exp(
                        pc.subtract(batch[signal.raw], log_total)
                    )
            yield pa.record_batch(columns)

    def _cut(self, candidates: pa.Table) -> None:
        order = pc.sort_indices(candidates, _ORDER).to_numpy()
        query_indices = candidates[_ROW].to_numpy()[order]
        rank = np.arange(1, len(query_indices) + 1) - np.searchsorted(
            query_indices, query_indices
        )
        top_k = self._asks["top_k"].to_numpy()[query_indices]
        in_top_k, is_kth = rank <= top_k, rank == top_k
        self._floor[query_indices[is_kth]] = candidates["ranked_by"].to_numpy()[
            order[is_kth]
        ]
        rank_index = candidates.column_names.index("rank")
        self._found = candidates.take(order[in_top_k]).set_column(
            rank_index, "rank", pa.array(rank[in_top_k])
        )


def _has_log_totals(queries: pa.RecordBatch) -> bool:
    return SIGNALS[HYBRID][0].log_total in queries.column_names


def _rebatch_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine and split query batches to fit the memory limits of one sweep."""
    for first_batch in batches:
        buffered = [first_batch]
        buffered_bytes = first_batch.nbytes
        while (
            buffered_bytes < _ASK_BYTES and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
            buffered_bytes += batch.nbytes
        queries = pa.Table.from_batches(buffered)
        end_offsets = queries["top_k"].to_numpy().cumsum(dtype=np.int64)
        num_sweeps = -(-end_offsets[-1] // _LIST_ROWS)
        for _, indices in group_indices_by_value(
            (end_offsets - 1) * num_sweeps // end_offsets[-1]
        ):
            yield from queries.slice(
                indices[0], len(indices)
            ).combine_chunks().to_batches()
