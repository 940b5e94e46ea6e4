"""Minimum-cost binary labelling of a graph via a minimum s-t cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the min cut with the smallest source side.

    Flow is pushed along shortest augmenting paths, from one node at a time. When a breadth-first
    search cannot reach the sink, the nodes it visited never can, so later searches skip them.

    Args:
        terminal_capacities: Per node, the capacity from the source or, if negative, to the sink.
        edges: Undirected edges as ``(node, node, capacity)`` tuples.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    is_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not is_source_side[start]:
            predecessors, queue = {start: start}, [start]
            for node in queue:
                if excess[node] < 0:
                    _augment_path(node, predecessors, excess, residual)
                    break
                for neighbour, residual_capacity in residual[node].items():
                    if (
                        residual_capacity
                        and neighbour not in predecessors
                        and not is_source_side[neighbour]
                    ):
                        predecessors[neighbour] = node
                        queue.append(neighbour)
            else:
                for node in queue:
                    is_source_side[node] = True
    return is_source_side


def _augment_path(
    end: int,
    predecessors: dict[int, int],
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    path, start = [], end
    while predecessors[start] != start:
        path.append((predecessors[start], start))
        start = predecessors[start]
    flow = min(
        excess[start], -excess[end], *(residual[tail][head] for tail, head in path)
    )
    excess[start] -= flow
    excess[end] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
