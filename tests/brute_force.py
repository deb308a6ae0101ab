"""Naive in-memory reference implementations of the jobs that cannot be expressed in SQL."""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Mapping

from caseload import dictionary
from caseload.functions.text import WHITESPACE


def connected_components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each vertex to the smallest vertex ID in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            vertex = frontier.pop()
            if vertex not in component_ids:
                component_ids[vertex] = start
                frontier.extend(neighbours[vertex])
    return component_ids


def find_hub_and_hops(
    successor: Mapping[Hashable, Hashable], node: Hashable
) -> tuple[Hashable, int]:
    path = []
    while node not in path:
        path.append(node)
        node = successor[node]
    hops = path.index(node)
    return min(path[hops:]), hops


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def identifier(raw: str | None) -> str | None:
    value = (raw or "").strip(WHITESPACE).lower()
    return value if value.strip("0") else None


def age_band(case) -> str:
    has_age_in_years = case.tp_idade == "3" and case.nu_idade_n is not None
    if case.tp_idade in ("1", "2") or (has_age_in_years and case.nu_idade_n < 17):
        return "pediatrico"
    return "adulto" if has_age_in_years and case.nu_idade_n < 60 else "idoso"


def bucket(case) -> str:
    count = sum(bool(case[flag]) for flag in dictionary.COMORBIDITIES)
    return str(count) if count < 3 else "3+"


def group_by(rows: Iterable, key) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups
