"""Brute-force reference implementations of the graph algorithms in pure Python."""

import math
from collections import Counter, defaultdict
from fractions import Fraction

from tests.support import read_rows


def build_adjacency(edges, undirected=True):
    """Build an adjacency map from ``(src, dst, cost)`` edges, keeping the minimum cost at ``[src][dst]``."""
    adjacency = defaultdict(dict)
    for src, dst, cost in edges:
        for u, v in [(src, dst), (dst, src)][: 1 + undirected]:
            adjacency[u][v] = min(cost, adjacency[u].get(v, math.inf))
    return adjacency


def enumerate_simple_paths(adjacency, source, max_hops):
    """Map each reachable vertex to its simple paths from ``source``, as sorted ``(total_cost, hops, path)`` tuples."""
    paths_by_vertex = defaultdict(list)
    stack = [(0.0, [source])]
    while stack:
        total_cost, path = stack.pop()
        paths_by_vertex[path[-1]].append((total_cost, len(path) - 1, path))
        if len(path) <= max_hops:
            stack += [
                (total_cost + cost, [*path, dst])
                for dst, cost in adjacency[path[-1]].items()
                if dst not in path
            ]
    return {vertex: sorted(paths) for vertex, paths in paths_by_vertex.items()}


def filter_shortest_paths(paths):
    """Return the paths with the fewest hops from one vertex's ``enumerate_simple_paths`` result."""
    min_hops = min(hops for _, hops, _ in paths)
    return [entry for entry in paths if entry[1] == min_hops]


def compute_min_costs(adjacency, source, max_hops):
    min_costs = {source: 0.0}
    for _ in range(max_hops):
        for src, total_cost in list(min_costs.items()):
            for dst, cost in adjacency[src].items():
                min_costs[dst] = min(min_costs.get(dst, math.inf), total_cost + cost)
    return min_costs


def compute_hop_distances(adjacency, source):
    distances = {source: 0}
    queue = [source]
    for src in queue:
        for dst in adjacency[src]:
            if dst not in distances:
                distances[dst] = distances[src] + 1
                queue.append(dst)
    return distances


def compute_betweenness(adjacency, source, targets, max_hops):
    """Compute single-source betweenness by enumerating all shortest paths.

    A vertex's score is the fraction of shortest paths on which it is an intermediate vertex, summed over ``targets``.
    """
    distances = compute_hop_distances(adjacency, source)
    paths = {source: [[source]]}
    for vertex, hops in distances.items():
        if 0 < hops <= max_hops:
            paths[vertex] = [
                [*path, vertex]
                for src in adjacency[vertex]
                if distances[src] < hops
                for path in paths[src]
            ]
    betweenness = Counter()
    for target in targets:
        for path in paths.get(target, []):
            for vertex in path[1:-1]:
                betweenness[vertex] += 1 / len(paths[target])
    return betweenness


def label_components(ids, edges):
    adjacency = build_adjacency(edges)
    labels = {}
    for vertex in sorted(ids):
        if vertex not in labels:
            labels |= dict.fromkeys(compute_hop_distances(adjacency, vertex), vertex)
    return labels


def compute_modularity(adjacency, labels):
    volumes = Counter(labels[src] for src in adjacency for _ in adjacency[src])
    internal_degree = sum(
        labels[src] == labels[dst] for src in adjacency for dst in adjacency[src]
    )
    return Fraction(
        internal_degree * volumes.total()
        - sum(volume**2 for volume in volumes.values()),
        volumes.total() ** 2,
    )


class ReferenceNetwork:
    """The valid edges and vertex roles of an input directory, loaded into memory."""

    def __init__(self, data_dir):
        vertices = read_rows(data_dir, "net_vertices")
        self.types = {row[0]: row[2] for row in vertices}
        self.staff = [row[0] for row in vertices if row[2] == "STAFF"]
        self.customers = [row[0] for row in vertices if row[2] == "CUSTOMER"]
        self.key_customers = [
            row[0] for row in vertices if row[2:4] == ("CUSTOMER", "KEY")
        ]
        self.rows = [
            (src, dst, strength, confirmed_on)
            for src, dst, _, strength, confirmed_on, _ in read_rows(
                data_dir, "net_edges"
            )
            if src != dst
            and src in self.types
            and dst in self.types
            and 1 <= strength <= 5
        ]
        self.arcs = build_adjacency(row[:3] for row in self.rows)

    def warmest_totals(self, adjacency):
        """Return the minimum path cost within six hops for each reachable (staff, key customer) pair."""
        min_costs = {
            customer: compute_min_costs(adjacency, customer, 6)
            for customer in self.key_customers
        }
        return {
            (s, customer): costs[s]
            for customer, costs in min_costs.items()
            for s in self.staff
            if s in costs
        }
