"""Minimum-cost binary graph labelling, solved as a minimum cut with Dinic's max-flow algorithm."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the node labels that minimise the total cost, breaking ties in favour of False.

    A label that disagrees with the sign of the node's score costs ``abs(score)``. Each edge
    ``(u, v, cost)`` adds ``cost`` if its endpoints have different labels.
    """
    source, sink = len(scores), len(scores) + 1
    residual: list[dict[int, int]] = [{} for _ in range(sink + 1)]

    def add_edge(u: int, v: int, capacity: int, reverse_capacity: int) -> None:
        residual[u][v] = residual[u].get(v, 0) + capacity
        residual[v][u] = residual[v].get(u, 0) + reverse_capacity

    for node, score in enumerate(scores):
        add_edge(*((source, node) if score > 0 else (node, sink)), abs(score), 0)
    for u, v, cost in edges:
        add_edge(u, v, cost, cost)

    while sink in (levels := _bfs_levels(residual, source)):
        _push_blocking_flow(residual, levels, source, sink)
    return [node in levels for node in range(source)]


def _bfs_levels(residual: list[dict[int, int]], source: int) -> dict[int, int]:
    levels, queue = {source: 0}, [source]
    for node in queue:
        for neighbor, capacity in residual[node].items():
            if capacity and neighbor not in levels:
                levels[neighbor] = levels[node] + 1
                queue.append(neighbor)
    return levels


def _push_blocking_flow(
    residual: list[dict[int, int]], levels: dict[int, int], source: int, sink: int
) -> None:
    """Push flow along augmenting paths in the level graph until none remain."""
    level_graph = {
        node: [
            neighbor for neighbor in residual[node] if levels.get(neighbor) == level + 1
        ]
        for node, level in levels.items()
    }
    path = [source]
    while path:
        node = path[-1]
        if node == sink:
            path_edges = list(zip(path, path[1:]))
            flow = min(residual[u][v] for u, v in path_edges)
            for u, v in path_edges:
                residual[u][v] -= flow
                residual[v][u] += flow
            del path[1:]
        elif not level_graph[node]:
            path.pop()
        elif residual[node][neighbor := level_graph[node][-1]] and (
            neighbor == sink or level_graph[neighbor]
        ):
            path.append(neighbor)
        else:
            level_graph[node].pop()
