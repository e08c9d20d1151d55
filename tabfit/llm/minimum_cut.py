"""Two labels for the nodes of a graph, by a minimum cut."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable


def best_labels(gains: list[int], edges: Iterable[tuple[int, int, int]]) -> list[bool]:
    """Choose a set of nodes with the largest sum of gains, less the weights of the edges between chosen and other nodes.

    This is the minimum cut between a source and a sink: a positive gain is the capacity from the source to the node, a negative
    one that from the node to the sink. A node whose gain outweighs all its edges keeps that side in some best cut, so it is
    settled at once and its edges become gains of its neighbours. Only the nodes that remain need a flow.
    """
    gains, near = list(gains), [{} for _ in gains]
    for i, j, weight in edges:
        if i != j and weight > 0:
            near[i][j] = near[j][i] = near[i].get(j, 0) + weight
    tied = [sum(weights.values()) for weights in near]
    chosen: list[bool | None] = [None] * len(gains)
    waiting = deque(range(len(gains)))
    while waiting:
        i = waiting.popleft()
        if chosen[i] is not None or abs(gains[i]) < tied[i]:
            continue
        chosen[i] = gains[i] > 0
        for j, weight in near[i].items():
            if chosen[j] is None:
                gains[j] += weight if chosen[i] else -weight
                tied[j] -= weight
                waiting.append(j)
    rest = [i for i, side in enumerate(chosen) if side is None]
    if rest:
        reached = _source_side(rest, gains, near, chosen)
        for i in rest:
            chosen[i] = i in reached
    return chosen


def _source_side(nodes: list[int], gains: list[int], near: list[dict[int, int]], chosen: list[bool | None]) -> set[int]:
    """Nodes that the source still reaches when no more can flow; flows follow shortest paths, level by level."""
    source, sink = -1, -2
    left: dict[int, dict[int, int]] = {i: {j: w for j, w in near[i].items() if chosen[j] is None} for i in nodes}
    left[source], left[sink] = {i: gains[i] for i in nodes if gains[i] > 0}, {}
    for i in nodes:
        left[i][source] = 0
        left[i][sink] = max(-gains[i], 0)
        left[sink][i] = 0
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            i = queue.popleft()
            for j, room in left[i].items():
                if room > 0 and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if sink not in level:
            return set(level)
        ways, at, path = {i: list(left[i]) for i in level}, dict.fromkeys(level, 0), [source]
        while path:
            i = path[-1]
            if i == sink:
                steps = list(zip(path, path[1:]))
                flow = min(left[a][b] for a, b in steps)
                for a, b in steps:
                    left[a][b] -= flow
                    left[b][a] = left[b].get(a, 0) + flow
                del path[next(n for n, (a, b) in enumerate(steps) if not left[a][b]) + 1 :]
                continue
            while at[i] < len(ways[i]) and not (left[i][ways[i][at[i]]] > 0 and level.get(ways[i][at[i]]) == level[i] + 1):
                at[i] += 1
            if at[i] < len(ways[i]):
                path.append(ways[i][at[i]])
            else:
                path.pop()
                if path:
                    at[path[-1]] += 1
