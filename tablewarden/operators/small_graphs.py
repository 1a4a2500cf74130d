"""In-memory algorithms for a graph that fits in one task. Edges must be distinct (source, target) pairs."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from heapq import heappop, heappush

Edges = Iterable[tuple[int, int]]
AdjacencyList = dict[int, list[int]]


def sink_reach(
    edges: Edges, part: int = 0, parts: int = 1
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (sink, in-degree, ancestor count, depth) for each node with no outgoing edges.

    Nodes with out-degree 1 are contracted once into the sink or branch node (out-degree > 1) they lead to.
    Only branch nodes are searched, and sinks with the same branch nodes at the same relative distances share
    a cached search. The sinks are split into ``parts`` subsets, and only subset ``part`` is reported.
    """
    outgoing, incoming = _build_adjacency_lists(edges)

    @cache
    def contract_chains(root: int) -> tuple[int, int, dict[int, int]]:
        """Return the size and depth of the chains into ``root``, and the distance of each branch node feeding them."""
        size, depth, branches, level = 0, 0, {}, [root]
        while True:
            predecessors = [
                source for node in level for source in incoming.get(node, ())
            ]
            for branch in (node for node in predecessors if len(outgoing[node]) > 1):
                branches.setdefault(branch, depth + 1)
            if not (
                level := [node for node in predecessors if len(outgoing[node]) == 1]
            ):
                return size, depth, branches
            size, depth = size + len(level), depth + 1

    @cache
    def search_upstream(seeds: tuple[tuple[int, int], ...]) -> tuple[int, int]:
        """Run Dijkstra from sorted (distance, branch node) pairs; return the node count and maximum distance."""
        total = 0
        max_dist = 0
        visited = set()
        queue = list(seeds)
        while queue:
            dist, branch = heappop(queue)
            if branch not in visited:
                visited.add(branch)
                size, depth, upstream_branches = contract_chains(branch)
                total = total + 1 + size
                max_dist = max(max_dist, dist + depth)
                for neighbour, length in upstream_branches.items():
                    heappush(queue, (dist + length, neighbour))
        return total, max_dist

    for sink in sorted(incoming.keys() - outgoing.keys())[part::parts]:
        size, depth, branches = contract_chains(sink)
        min_dist = min(branches.values(), default=0)
        total, max_dist = search_upstream(
            tuple(
                sorted((dist - min_dist, branch) for branch, dist in branches.items())
            )
        )
        yield sink, len(incoming[sink]), size + total, max(depth, min_dist + max_dist)


def cycle_members(edges: Edges) -> Iterator[tuple[int, int, int]]:
    """Yield (node, component ID, component size) for each node on a cycle.

    Uses Kosaraju's algorithm. Each strongly connected component is identified by its minimum node ID.
    """
    outgoing, incoming = _build_adjacency_lists(edges)
    assigned: set[int] = set()
    for start in reversed(_dfs_postorder(outgoing)):
        if start not in assigned:
            members = [
                node for level in _levels(start, incoming, assigned) for node in level
            ]
            if len(members) > 1 or start in outgoing.get(start, ()):
                component_id = min(members)
                yield from ((node, component_id, len(members)) for node in members)


def _build_adjacency_lists(edges: Edges) -> tuple[AdjacencyList, AdjacencyList]:
    outgoing = defaultdict(list)
    incoming = defaultdict(list)
    for source, target in edges:
        outgoing[source].append(target)
        incoming[target].append(source)
    return outgoing, incoming


def _levels(
    start: int, neighbours: AdjacencyList, seen: set[int]
) -> Iterator[set[int]]:
    """Yield breadth-first levels from ``start``, skipping nodes in ``seen`` and adding visited nodes to it."""
    level = {start}
    while level:
        seen |= level
        yield level
        level = {
            neighbour
            for node in level
            for neighbour in neighbours.get(node, ())
            if neighbour not in seen
        }


def _dfs_postorder(outgoing: AdjacencyList) -> list[int]:
    """Return the nodes in depth-first postorder."""
    postorder, seen = [], set()
    stack = [(node, False) for node in outgoing]
    while stack:
        node, is_expanded = stack.pop()
        if is_expanded:
            postorder.append(node)
        elif node not in seen:
            seen.add(node)
            stack.append((node, True))
            stack.extend((neighbour, False) for neighbour in outgoing.get(node, ()))
    return postorder
