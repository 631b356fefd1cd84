"""Minimum-cost binary labelling of a graph using max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def find_source_side(
    terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties go to the sink.

    A positive terminal capacity connects its node to the source, a negative one to the sink. Edges
    are undirected ``(node, node, capacity)`` tuples. Flow is pushed from each node in turn along
    shortest augmenting paths. When a search fails to reach the sink, all visited nodes are assigned
    to the source side and skipped by later searches, so long chains take near-linear time.
    """
    excess = list(terminals)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    is_source_side = [False] * len(excess)

    def find_augmenting_path(start: int) -> list[tuple[int, int]]:
        parents, queue = {start: start}, [start]
        for node in queue:
            if excess[node] < 0:
                path = []
                while node != start:
                    path.append((parents[node], node))
                    node = parents[node]
                return path
            for neighbour, capacity in residual[node].items():
                if (
                    capacity
                    and neighbour not in parents
                    and not is_source_side[neighbour]
                ):
                    parents[neighbour] = node
                    queue.append(neighbour)
        for node in queue:
            is_source_side[node] = True
        return []

    for start in range(len(excess)):
        while (
            excess[start] > 0
            and not is_source_side[start]
            and (path := find_augmenting_path(start))
        ):
            end = path[0][1]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return is_source_side
