"""Binary labelling with smoothness penalties, solved exactly as a minimum cut (Greig, Porteous and Seheult, 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def min_cut_labels(
    scores: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labelling, breaking ties in favour of the fewest True labels.

    A positive score favours True. Labelling a node against its score costs the score's magnitude, which is the capacity
    of its edge from the source or to the sink. Giving the endpoints of an edge ``(a, b, weight)`` different labels
    costs ``weight``. Flow is pushed along shortest augmenting paths until none remain, and nodes still reachable from
    the source in the residual graph are labelled True.
    """
    excess = list(scores)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, weight in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + weight
    while True:
        queue = [node for node, amount in enumerate(excess) if amount > 0]
        parents: dict[int, int | None] = dict.fromkeys(queue)
        deficit_nodes = []
        for node in queue:
            for neighbour, capacity in residual[node].items():
                if capacity and neighbour not in parents:
                    parents[neighbour] = node
                    (deficit_nodes if excess[neighbour] < 0 else queue).append(
                        neighbour
                    )
        if not deficit_nodes:
            return [node in parents for node in range(len(excess))]
        for end in deficit_nodes:
            path, start = [], end
            while (parent := parents[start]) is not None:
                path.append((parent, start))
                start = parent
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
