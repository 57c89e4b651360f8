"""Small test graphs and a set-based reference implementation of the link scores."""

import math
import random
from collections import Counter, defaultdict

SIMPLE_GRAPH = [
    tuple(pair) for pair in ("ab", "ac", "bc", "bd", "cd", "ce", "de", "ef")
]

# Covers a reciprocal edge, a duplicate edge, a self-loop, and IDs that sort differently as strings.
MULTIGRAPH = [("1", "2"), ("2", "1"), ("2", "10"), ("2", "10"), ("3", "3"), ("3", "2")]

# IDs that must remain distinct. The last two sort differently by code point than in UTF-16.
EDGE_CASE_IDS = ["", " 7", "07", "Ann", "ann", 'a, "b"', "é", "é", "ｚ", "\U0001f600"]


def generate_hub_graph(seed: int, size: int = 150) -> list[tuple]:
    """Generate a dirty edge list with three overlapping hubs. Many vertices link only to hubs."""
    rng = random.Random(seed)
    vertices = [*map(str, range(size)), *EDGE_CASE_IDS]
    hub_probs = {"hub": 0.85, "5000": 0.6, "Hub": 0.45}
    edges = [
        (src, hub)
        for hub, prob in hub_probs.items()
        for src in vertices
        if rng.random() < prob
    ]
    sampled_vertices = rng.sample(vertices, len(vertices) // 2)
    for i, src in enumerate(sampled_vertices):
        candidates = sampled_vertices[i + 1 : i + 6]
        edges += [(src, dst) for dst in candidates if rng.random() < 0.5]
    edges += [("popular", dst) for dst in sorted(vertices)[:25]]
    edges += [(f"chain{step}", f"chain{step + 1}") for step in range(5)]
    edges += [
        ("hub", "5000"),
        ("hub", "hub"),
        ("3", "3"),
        ("chain0", "1"),
        ("loop", "loop"),
    ]
    edges += [
        ("isle1", "isle2"),
        ("isle2", "isle3"),
        ("1", None),
        (None, "half"),
        (None, None),
    ]
    edges = [edge if rng.random() < 0.7 else edge[::-1] for edge in edges]
    return (
        edges + rng.sample(edges, 40) + [edge[::-1] for edge in rng.sample(edges, 40)]
    )


class ReferenceGraph:
    """In-memory graph that computes neighbors, degrees and scores directly from their definitions."""

    def __init__(self, edges):
        self.degree = Counter()
        neighbors = defaultdict(set)
        for src, dst in edges:
            if src is not None and dst is not None:
                self.degree.update([src, dst])
                neighbors[src].add(dst)
                neighbors[dst].add(src)
        self.neighbors = dict(neighbors)

    def of(self, vertex) -> set:
        return self.neighbors.get(vertex, set())

    def scores(self, u, v) -> dict:
        common = self.of(u) & self.of(v)
        union = self.of(u) | self.of(v)
        degree_sum = sum(self.degree[vertex] for vertex in common)
        neighbor_counts = [len(self.of(vertex)) for vertex in common]
        return {
            "cn": len(common),
            "jc": len(common) / (len(common) + len(union)) if union else None,
            "ra": 1 / degree_sum if common else None,
            "adamic_adar_score": 1 / math.log10(degree_sum) if degree_sum > 1 else None,
            "jaccard": len(common) / len(union) if union else None,
            "resource_allocation": math.fsum(1 / n for n in neighbor_counts),
            "adamic_adar": math.fsum(1 / math.log(n) for n in neighbor_counts if n > 1),
        }

    def candidates(self, vertex) -> set:
        return set().union(*map(self.of, self.of(vertex))) - self.of(vertex) - {vertex}

    def best(self, vertex, measure: str, limit: int, excluded=()) -> list[tuple]:
        """Return ``(vertex, candidate, score, rank)`` rows for the top ``limit`` candidates."""
        candidates = self.candidates(vertex) - set(excluded)
        scored = [
            (candidate, self.scores(vertex, candidate)[measure])
            for candidate in candidates
        ]
        scored.sort(key=lambda pair: (-round(pair[1], 9), pair[0]))
        return [
            (vertex, *pair, rank) for rank, pair in enumerate(scored[:limit], start=1)
        ]
