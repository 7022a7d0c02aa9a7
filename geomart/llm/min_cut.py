"""Binary labelling of the nodes of a small graph by minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections import Counter, deque
from collections.abc import Iterable, Sequence


def _find_augmenting_path(
    start: int, supply: list[int], residual: list[Counter], source_side: set[int]
) -> list[tuple[int, int]]:
    """Return the edges, in reverse order, of a shortest path to a node with residual capacity to the sink.

    If no path exists, later augmentations cannot create one, so all visited nodes are added to ``source_side`` and
    skipped by later searches.
    """
    parents, queue = {start: start}, deque([start])
    while queue:
        node = queue.popleft()
        if supply[node] < 0:
            path = []
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            return path
        for neighbor, capacity in residual[node].items():
            if capacity > 0 and neighbor not in parents and neighbor not in source_side:
                parents[neighbor] = node
                queue.append(neighbor)
    source_side.update(parents)
    return []


def compute_min_cut(
    terminals: Sequence[tuple[int, int]], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties resolve to the smallest source side.

    ``terminals`` holds each node's capacities from the source and to the sink. ``edges`` holds undirected edges as
    ``(u, v, capacity)``. The maximum flow is computed with augmenting paths; integer capacities keep it exact.
    """
    supply = [from_source - to_sink for from_source, to_sink in terminals]
    residual = [Counter() for _ in supply]
    for u, v, capacity in edges:
        residual[u][v] += capacity
        residual[v][u] += capacity
    source_side = set()
    for start in range(len(supply)):
        while supply[start] > 0 and (
            path := _find_augmenting_path(start, supply, residual, source_side)
        ):
            end = path[0][1]
            flow = min(
                supply[start],
                -supply[end],
                *(residual[tail][head] for tail, head in path),
            )
            supply[start] -= flow
            supply[end] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return [node in source_side for node in range(len(supply))]
