"""The attribute lattice: candidate dependencies level by level, and minimality pruning.

Only column names live here; the lattice is planning state on the driver, its
size set by the number of searched columns, never by the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

Candidate = tuple[tuple[str, ...], str]


def lattice_level(columns: Sequence[str], depth: int) -> list[Candidate]:
    """Every X -> B with |X| = depth, B a searched column outside X, X in column order."""
    out: list[Candidate] = []
    for rhs in columns:
        others = [c for c in columns if c != rhs]
        out.extend((lhs, rhs) for lhs in combinations(others, depth))
    return out


def all_candidates(columns: Sequence[str], max_lhs: int = 3) -> list[Candidate]:
    out: list[Candidate] = []
    for depth in range(1, max_lhs + 1):
        out.extend(lattice_level(columns, depth))
    return out


class Found:
    """Accepted determinants per dependent, for the subset test of minimality."""

    def __init__(self) -> None:
        self._by_rhs: dict[str, list[frozenset[str]]] = {}

    def add(self, lhs: Iterable[str], rhs: str) -> None:
        self._by_rhs.setdefault(rhs, []).append(frozenset(lhs))

    def covers(self, lhs: Iterable[str], rhs: str, proper: bool = False) -> bool:
        """True when an accepted Y -> rhs has Y a subset of lhs (a proper subset if asked)."""
        s = frozenset(lhs)
        for y in self._by_rhs.get(rhs, ()):
            if y <= s and (not proper or y != s):
                return True
        return False

    def prune(self, candidates: Iterable[Candidate]) -> list[Candidate]:
        return [(lhs, rhs) for lhs, rhs in candidates if not self.covers(lhs, rhs)]


def minimal(accepted: Iterable[Candidate]) -> list[Candidate]:
    """Accepted candidates that have no accepted proper subset with the same dependent."""
    acc = list(accepted)
    found = Found()
    for lhs, rhs in acc:
        found.add(lhs, rhs)
    return [(lhs, rhs) for lhs, rhs in acc if not found.covers(lhs, rhs, proper=True)]
