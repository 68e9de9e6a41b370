"""Naive single-machine reference implementations of the operators, used to compute expected results."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import combinations, pairwise
from statistics import fmean, median

NEIGHBOUR_OFFSETS = [(1, 0), (0, 1), (-1, 1), (-1, 0), (0, -1), (1, -1)]


def make_cell_id(q: int, r: int) -> str:
    return f"g8:{q}:{r}"


def parse_axial(hex_id: str) -> tuple[int, int]:
    return tuple(map(int, hex_id.split(":")[1:]))


def neighbours(hex_id: str) -> list[str]:
    q, r = parse_axial(hex_id)
    return [make_cell_id(q + dq, r + dr) for dq, dr in NEIGHBOUR_OFFSETS]


def visits(pings: list[tuple]) -> list[tuple]:
    """Sessionise (device, timestamp, cell) pings into (device, visit number, cell, start, duration, next cell) rows."""
    trajectories = defaultdict(list)
    for device, timestamp_s, hex_id in pings:
        if device is not None and timestamp_s is not None and 0 <= timestamp_s < 4e9:
            trajectories[device].append((timestamp_s, hex_id))
    rows = []
    for device, path in trajectories.items():
        path.sort()
        boundaries = [
            ping
            for n, ping in enumerate(path)
            if n == 0 or ping[1] != path[n - 1][1] or ping[0] == path[-1][0]
        ]
        rows += [
            (device, n, a[1], a[0], b[0] - a[0], b[1])
            for n, (a, b) in enumerate(pairwise(boundaries), start=1)
        ]
    return rows


def profile(pings: list[tuple]) -> list[tuple]:
    devices = defaultdict(set)
    durations = defaultdict(list)
    for device, _, hex_id in pings:
        devices[hex_id].add(device)
    for visit in visits(pings):
        durations[visit[2]].append(visit[4])
    return [
        (c, len(ids), float(median(durations[c])) if durations[c] else None)
        for c, ids in devices.items()
    ]


def find_connected_zones(cells: set[str]) -> dict[str, str]:
    zone_by_cell = {}
    for start in sorted(cells):
        stack = [start]
        while stack:
            current = stack.pop()
            if current in cells and current not in zone_by_cell:
                zone_by_cell[current] = start
                stack += neighbours(current)
    return zone_by_cell


def spread(cells: set[str], labels: dict[str, float]) -> list[tuple]:
    assigned = {hex_id: (0, cost) for hex_id, cost in labels.items()}
    for ring in range(1, len(cells) + 1):
        neighbour_costs = {
            c: [assigned[n][1] for n in neighbours(c) if n in assigned]
            for c in cells - set(assigned)
        }
        if not any(neighbour_costs.values()):
            break
        assigned |= {
            c: (ring, fmean(costs)) for c, costs in neighbour_costs.items() if costs
        }
    return [(c, *assigned.get(c, (None, None))) for c in cells | set(labels)]


def page_rank(
    flows: list[tuple[str, str, float]], iterations: int = 20
) -> dict[str, float]:
    nodes = {endpoint for flow in flows for endpoint in flow[:2]}
    dangling_nodes = nodes - {origin for origin, _, _ in flows}
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        next_ranks = dict.fromkeys(
            nodes,
            (0.15 + 0.85 * sum(ranks[node] for node in dangling_nodes)) / len(nodes),
        )
        for origin, destination, weight in flows:
            next_ranks[destination] += 0.85 * ranks[origin] * weight
        ranks = next_ranks
    return ranks


def fold(name: str) -> str:
    return re.sub(
        "[^a-z0-9]", " ", name.encode("ascii", "ignore").decode().lower()
    ).strip()


def lcs_length(a: str, b: str) -> int:
    prev_row = [0] * (len(b) + 1)
    for char_a in a:
        row = [0]
        for j, char_b in enumerate(b):
            row.append(
                prev_row[j] + 1 if char_a == char_b else max(row[j], prev_row[j + 1])
            )
        prev_row = row
    return prev_row[-1]


def name_score(a: str, b: str) -> float:
    def ratio(x: str, y: str) -> float:
        return 200 * lcs_length(x, y) / (len(x) + len(y))

    shorter, longer = sorted((fold(a), fold(b)), key=len)
    if not shorter:
        return 0.0
    if len(longer) >= 1.5 * len(shorter):
        return 90.0 if shorter in longer and len(longer) <= 8 * len(shorter) else 0.0
    x, y = set(shorter.split()), set(longer.split())
    token_sets = [
        " ".join(sorted(x & y) + sorted(diff)) for diff in (set(), x - y, y - x)
    ]
    sorted_pairs = [
        [" ".join(sorted(name.split())) for name in (shorter, longer)],
        *combinations(token_sets, 2),
    ]
    return round(
        max(ratio(shorter, longer), *(0.95 * ratio(*pair) for pair in sorted_pairs)), 10
    )


def correct_name(
    name: str, dictionary: set[str], threshold: float
) -> tuple[str, float | None]:
    if name in dictionary:
        return name, 100.0
    neg_score, best = min(
        ((-name_score(name, candidate), candidate) for candidate in dictionary),
        default=(0, None),
    )
    return (best, -neg_score) if -neg_score >= threshold else (name, None)
