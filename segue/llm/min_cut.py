"""Minimum-cost binary labelling of a small graph via max-flow/min-cut (Greig et al., 1989)."""

from collections import defaultdict
from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the source side of a minimum cut, choosing the smallest such side on ties.

    A positive terminal capacity connects a node to the source and a negative one to the sink. An
    edge `(u, v, capacity)` adds to the cost if it crosses the cut. Each iteration builds a BFS
    forest and pushes flow along its shortest augmenting paths, until no sink is reachable.
    """
    excess = list(terminal_capacities)
    residual = [defaultdict(int) for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] += capacity
        residual[v][u] += capacity
    while True:
        queue = [node for node, capacity in enumerate(excess) if capacity > 0]
        parents = dict.fromkeys(queue)
        for node in queue:
            for neighbour, capacity in residual[node].items():
                if capacity and excess[node] >= 0 and neighbour not in parents:
                    parents[neighbour] = node
                    queue.append(neighbour)
        sinks = [node for node in queue if excess[node] < 0]
        if not sinks:
            return [node in parents for node in range(len(excess))]
        for sink in sinks:
            path, root = [], sink
            while parents[root] is not None:
                path.append((parents[root], root))
                root = parents[root]
            flow = min(
                excess[root],
                -excess[sink],
                *(residual[tail][head] for tail, head in path)
            )
            excess[root] -= flow
            excess[sink] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
