"""Brute-force reference implementations used to verify the distributed graph algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping

import numpy as np

from tests.helpers import read_table_rows


class ReferenceGraph:
    def __init__(self, rows: Iterable[tuple[str | None, str | None]]) -> None:
        rows = [
            tuple(None if endpoint == "0" else endpoint for endpoint in row)
            for row in rows
        ]
        self.edges = [
            (src, dst) for src, dst in rows if src is not None and dst is not None
        ]
        targets = {dst for _, dst in rows if dst is not None}
        self.vertices = sorted({src for src, _ in self.edges} | targets)
        self.targets: dict[str, set[str]] = defaultdict(set)
        self.sources: dict[str, set[str]] = defaultdict(set)
        for src, dst in self.edges:
            self.targets[src].add(dst)
            self.sources[dst].add(src)

    @classmethod
    def of_crawl(cls, data_dir: str) -> ReferenceGraph:
        return cls(read_table_rows(data_dir, "link_edges", "src", "dst"))

    def weak_components(self) -> dict[str, tuple[str, int]]:
        neighbours = {v: self.targets[v] | self.sources[v] for v in self.vertices}
        components: dict[str, tuple[str, int]] = {}
        for vertex in self.vertices:
            if vertex not in components:
                members = compute_shortest_distances(vertex, neighbours)
                components |= dict.fromkeys(members, (vertex, len(members)))
        return components

    def strong_components(self) -> dict[str, tuple[str, int, bool]]:
        components: dict[str, tuple[str, int, bool]] = {}
        for vertex in self.vertices:
            if vertex not in components:
                reachable = compute_shortest_distances(vertex, self.targets).keys()
                members = (
                    reachable & compute_shortest_distances(vertex, self.sources).keys()
                )
                is_spider_trap = bool(self.targets[vertex]) and members == reachable
                components |= dict.fromkeys(
                    members, (vertex, len(members), is_spider_trap)
                )
        return components

    def nearest(
        self, roots: Iterable[str | None]
    ) -> dict[str, tuple[int | None, str | None]]:
        distances_by_root = {
            root: compute_shortest_distances(root, self.targets)
            for root in set(roots) & set(self.vertices)
        }
        return {
            v: min(
                (
                    (distances[v], r)
                    for r, distances in distances_by_root.items()
                    if v in distances
                ),
                default=(None, None),
            )
            for v in self.vertices
        }

    def peeled(self) -> dict[str, tuple[int | None, int]]:
        remaining, removal_rounds, round_number = set(self.vertices), {}, 0
        while dangling_nodes := {
            v for v in remaining if not self.targets[v] & remaining
        }:
            round_number += 1
            removal_rounds |= dict.fromkeys(dangling_nodes, round_number)
            remaining -= dangling_nodes
        remaining_out_degrees = Counter(
            src for src, dst in self.edges if dst in remaining
        )
        return {
            v: (removal_rounds.get(v), remaining_out_degrees[v]) for v in self.vertices
        }

    def supporters(self, vertex: str, hops: int) -> int:
        visited = {vertex}
        for _ in range(hops):
            visited = visited.union(*(self.sources[member] for member in visited))
        return len(visited)

    def settled_ranks(self, teleport: Mapping[str, float]) -> dict[str, float]:
        """Compute the fixed point of ``rank = teleport + 0.85 * inflow`` by power iteration."""
        vertex_index = {vertex: i for i, vertex in enumerate(self.vertices)}
        src, dst = (
            np.array([vertex_index[edge[endpoint]] for edge in self.edges])
            for endpoint in (0, 1)
        )
        transition_probs = 1 / np.bincount(src)[src]
        ranks = base_ranks = np.array(
            [teleport.get(vertex, 0.0) for vertex in self.vertices]
        )
        for _ in range(120):
            ranks = base_ranks + 0.85 * np.bincount(
                dst, ranks[src] * transition_probs, len(base_ranks)
            )
        return dict(zip(self.vertices, ranks))


def compute_shortest_distances(
    start: str, neighbours: Mapping[str, set[str]]
) -> dict[str, int]:
    distances, queue = {start: 0}, [start]
    for vertex in queue:
        for neighbour in neighbours[vertex]:
            if neighbour not in distances:
                distances[neighbour] = distances[vertex] + 1
                queue.append(neighbour)
    return distances
